WITH last_ticks AS (
    SELECT * FROM tob_ticks
    QUALIFY row_number() OVER (
        PARTITION BY exchange, symbol, ts_recv_ms
        ORDER BY u DESC NULLS LAST, bid_px DESC, ask_px DESC, bid_sz DESC, ask_sz DESC
    ) = 1
),
held AS (
    SELECT *, ts_recv_ms // 3600000 * 3600000 AS hour_ms,
           least(5000, coalesce(lead(ts_recv_ms) OVER series - ts_recv_ms, 0)) AS total_ms,
           least(total_ms, hour_ms + 3600000 - ts_recv_ms) AS this_hour_ms
    FROM last_ticks
    WINDOW series AS (PARTITION BY exchange, symbol ORDER BY ts_recv_ms)
)
SELECT exchange, symbol, epoch_ms(start_ms) AS hour_start, sum(ms)::BIGINT AS covered_ms,
       sum(ms * ((ask_px - bid_px) / ((bid_px + ask_px) / 2) * 1e4)) / sum(ms) AS avg_spread_bps,
       sum(ms * bid_px * bid_sz) / sum(ms) AS avg_bid_notional,
       sum(ms * ask_px * ask_sz) / sum(ms) AS avg_ask_notional
FROM (
    SELECT *, unnest([hour_ms, hour_ms + 3600000]) AS start_ms,
           unnest([this_hour_ms, total_ms - this_hour_ms]) AS ms
    FROM held
)
WHERE ms > 0 AND bid_px > 0 AND bid_px <= ask_px
GROUP BY ALL
