-- uses: normalize_quote_schemas
WITH bar_input AS (
    SELECT *, source AS part, NULL::BIGINT AS u, 200 AS width, 2 AS horizon
    FROM normalize_quote_schemas
    WHERE source <> 'tob_ticks'
)
SELECT * RENAME (part AS source, ret_far AS ret_2s, dir_far AS dir_2s)
FROM (
    -- include: labelled_bars
)
