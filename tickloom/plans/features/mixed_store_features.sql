-- uses: hourly_quotes, normalize_quote_schemas
WITH bar_input AS (
    SELECT *, '' AS part, 200 AS width, 2 AS horizon
    FROM (
        FROM hourly_quotes
        UNION ALL BY NAME
        FROM normalize_quote_schemas WHERE source <> 'tob_ticks'
    )
),
counts AS (
    SELECT exchange, symbol, make_timestamp((epoch_us(ts) + 199999) // 200000 * 200000) AS ts,
           count(*) AS n_ticks
    FROM bar_input
    GROUP BY ALL
)
SELECT * EXCLUDE (part) RENAME (ret_far AS ret_2s, dir_far AS dir_2s)
FROM (
    -- include: labelled_bars
)
JOIN counts USING (exchange, symbol, ts)
