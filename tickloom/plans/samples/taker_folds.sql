-- uses: taker_samples
WITH fold_input AS (SELECT *, 10 AS embargo FROM taker_samples)
SELECT *
FROM (
    -- include: folded_samples
)
