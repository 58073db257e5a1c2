-- uses: ingest_book_ticker
SELECT * EXCLUDE (is_new),
       CASE WHEN NOT is_new THEN 'kept'
            WHEN bool_and(is_new) OVER one_update THEN 'inserted'
            ELSE 'updated'
       END AS action
FROM (
    SELECT ts_recv_ms, exchange, symbol, u, bid_px, bid_sz, ask_px, ask_sz, false AS is_new
    FROM tob_ticks
    UNION ALL
    SELECT * EXCLUDE (date, hour), true FROM ingest_book_ticker
)
WINDOW one_update AS (
    PARTITION BY exchange, symbol, u,
                 CASE WHEN u IS NULL THEN [ts_recv_ms, bid_px, bid_sz, ask_px, ask_sz] END
)
QUALIFY row_number()
    OVER (one_update ORDER BY ts_recv_ms, bid_px, ask_px, bid_sz, ask_sz, is_new) = 1
