WITH days AS (
    SELECT exchange, symbol, strftime(ts, '%Y-%m-%d') AS date,
           count(*) FILTER (store = 'tob') AS tob_rows,
           count(*) FILTER (store = 'flat') AS flat_rows,
           count(*) FILTER (store = 'trade') AS trade_rows,
           count(*) FILTER (store = 'depth') AS depth_rows,
           (count(DISTINCT hour(ts)) FILTER (store = 'tob'))::INT AS tob_hours,
           CASE WHEN tob_rows > 0 THEN 'hourly' WHEN flat_rows > 0 THEN 'flat' END AS layout
    FROM (
        SELECT 'tob' AS store, exchange, symbol, epoch_ms(ts_recv_ms) AS ts FROM tob_ticks
        UNION ALL SELECT 'flat', exchange, symbol, ts FROM tob_flat
        UNION ALL SELECT 'trade', exchange, symbol, epoch_ms(ts_event_ms) FROM trade_ticks
        UNION ALL SELECT 'depth', exchange, symbol, epoch_ms(ts_event_ms) FROM depth_levels
    )
    GROUP BY 1, 2, 3
)
SELECT *, date IS NOT DISTINCT FROM
              max(date) FILTER (layout IS NOT NULL) OVER (PARTITION BY exchange, symbol)
                  AS is_latest
FROM days
