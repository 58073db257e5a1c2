-- uses: ingest_book_ticker
WITH bar_input AS (
    SELECT exchange, symbol, epoch_ms(ts_recv_ms) AS ts, u, bid_px AS bid, ask_px AS ask,
           bid_sz AS bid_qty, ask_sz AS ask_qty, '' AS part, 200 AS width, 2 AS horizon
    FROM ingest_book_ticker
)
SELECT exchange, symbol, ts, bid, ask, bid_qty, ask_qty, mid, spread_bps, imb, microprice, n_ticks
FROM (
    -- include: labelled_bars
)
JOIN (
    SELECT exchange, symbol, epoch_ms((ts_recv_ms + 199) // 200 * 200) AS ts, count(*) AS n_ticks
    FROM ingest_book_ticker
    GROUP BY ALL
) USING (exchange, symbol, ts)
