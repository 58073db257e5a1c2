SELECT exchange, symbol,
       strftime(epoch_ms(ts_recv_ms), '%Y-%m-%d') AS date,
       strftime(epoch_ms(ts_recv_ms), '%H') AS hour,
       count(*) AS ticks,
       count(*) - count(DISTINCT (ts_recv_ms, u, bid_px, bid_sz, ask_px, ask_sz)) AS repeats,
       count(*) FILTER (u IS NULL) AS null_ids,
       count(*) FILTER (bid_px > ask_px) AS crossed,
       count(*) FILTER (bid_px = ask_px) AS locked,
       count(*) FILTER (bid_px <= 0 OR ask_px <= 0) AS no_price,
       count(*) FILTER (bid_sz <= 0 OR ask_sz <= 0) AS no_size,
       count(*) FILTER (bid_px > 0 AND ask_px > 0
                        AND (ask_px - bid_px) / ((bid_px + ask_px) / 2) * 1e4 > 10) AS wide,
       count(*) FILTER (u < earlier_u) AS out_of_order
FROM (
    SELECT *, max(u) OVER (PARTITION BY exchange, symbol ORDER BY ts_recv_ms
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_u
    FROM tob_ticks
)
GROUP BY ALL
