-- uses: hourly_quotes, tob_features
WITH bar_input AS (
    SELECT *, '2025-03-04' AS part, 200 AS width, 2 AS horizon
    FROM hourly_quotes
    WHERE ts > TIMESTAMP '2025-03-03 23:59:59.800' AND ts < TIMESTAMP '2025-03-05'
)
SELECT * FROM tob_features WHERE date <> '2025-03-04'
UNION ALL
SELECT * EXCLUDE (part)
FROM (
    -- include: labelled_bars
)
WHERE date = part
