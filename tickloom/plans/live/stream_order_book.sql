-- uses: ingest_depth_diffs
SELECT exchange, symbol, side, price, size, ts_event_ms, u,
       row_number() OVER (PARTITION BY exchange, symbol, side
                          ORDER BY if(side = 'bid', -price, price)) AS level
FROM (
    SELECT * FROM ingest_depth_diffs
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, side, price
                               ORDER BY ts_event_ms DESC, u DESC NULLS LAST, size DESC) = 1
)
WHERE size > 0
