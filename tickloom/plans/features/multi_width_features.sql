-- uses: hourly_quotes
WITH bar_input AS (
    SELECT *, width || 'ms' AS part, 5 AS horizon
    FROM (SELECT *, unnest([100, 300, 2000]) AS width FROM hourly_quotes)
)
SELECT * RENAME (part AS resample, ret_far AS ret_5s, dir_far AS dir_5s)
FROM (
    -- include: labelled_bars
)
