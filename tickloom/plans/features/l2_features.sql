-- uses: l2_best_quotes
WITH bars AS (
    SELECT exchange, symbol, epoch_ms((ts_event_ms - 1) // 1000 * 1000) AS bar, ts_event_ms,
           best_bid, best_ask, (best_bid + best_ask) / 2 AS mid, best_ask - best_bid AS spread,
           spread / nullif(mid, 0) * 1e4 AS spread_bps
    FROM l2_best_quotes
    WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, bar ORDER BY ts_event_ms DESC) = 1
)
SELECT * RENAME (bar AS ts),
       lead(mid, 1) OVER series AS mid_fwd_1,
       lead(mid, 5) OVER series AS mid_fwd_5,
       lead(mid, 30) OVER series AS mid_fwd_30,
       (mid_fwd_1 - mid) / nullif(mid, 0) AS ret_1s,
       (mid_fwd_5 - mid) / nullif(mid, 0) AS ret_5s,
       (mid_fwd_30 - mid) / nullif(mid, 0) AS ret_30s,
       coalesce(sign(ret_1s), 0)::INT AS dir_1s,
       coalesce(sign(ret_5s), 0)::INT AS dir_5s,
       coalesce(sign(ret_30s), 0)::INT AS dir_30s,
       strftime(bar, '%Y-%m-%d') AS date, strftime(bar, '%H') AS hour
FROM bars
WINDOW series AS (PARTITION BY exchange, symbol ORDER BY bar)
