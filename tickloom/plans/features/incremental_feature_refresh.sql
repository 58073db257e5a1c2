-- uses: hourly_quotes, ingest_book_ticker, tob_features
WITH bar_input AS (
    SELECT *, '' AS part, 200 AS width, 2 AS horizon
    FROM (
        SELECT * FROM hourly_quotes
        UNION ALL
        SELECT exchange, symbol, epoch_ms(ts_recv_ms), u, bid_px, ask_px, bid_sz, ask_sz
        FROM ingest_book_ticker
    )
),
refreshed AS (
    SELECT * EXCLUDE (part) RENAME (ret_far AS ret_2s, dir_far AS dir_2s)
    FROM (
        -- include: labelled_bars
    )
)
SELECT r.*,
       CASE WHEN o.ts IS NULL THEN 'new'
            WHEN [r.bid, r.ask, r.bid_qty, r.ask_qty, r.ret_1s, r.ret_2s] IS DISTINCT FROM
                 [o.bid, o.ask, o.bid_qty, o.ask_qty, o.ret_1s, o.ret_2s] THEN 'changed'
            ELSE 'same'
       END AS change
FROM refreshed AS r
LEFT JOIN tob_features AS o ON (r.exchange, r.symbol, r.ts) = (o.exchange, o.symbol, o.ts)
