-- uses: tob_logistic_samples
WITH fold_input AS (SELECT *, 20 AS embargo FROM tob_logistic_samples)
SELECT *
FROM (
    -- include: folded_samples
)
