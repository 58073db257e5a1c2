-- uses: hourly_quotes
WITH bar_input AS (SELECT *, '' AS part, 200 AS width, 2 AS horizon FROM hourly_quotes)
SELECT * EXCLUDE (part) RENAME (ret_far AS ret_2s, dir_far AS dir_2s)
FROM (
    -- include: labelled_bars
)
