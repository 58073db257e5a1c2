-- uses: l2_features, sound_ticks
SELECT exchange, symbol, date, count(*) AS n_bars, count(*) FILTER (spread < 0) AS n_crossed,
       count(*) FILTER (fresh) AS n_matched,
       count(*) FILTER (fresh AND best_bid = bid_px) AS n_same_bid,
       count(*) FILTER (fresh AND best_ask = ask_px) AS n_same_ask,
       avg(error_bps) FILTER (fresh) AS mean_error_bps,
       max(error_bps) FILTER (fresh) AS max_error_bps
FROM (
    SELECT f.*, bid_px, ask_px, ts_event_ms - ts_recv_ms <= 5000 AS fresh,
           abs(f.mid / q.mid - 1) * 1e4 AS error_bps
    FROM l2_features AS f
    ASOF LEFT JOIN sound_ticks AS q
        ON q.exchange = f.exchange AND q.symbol = f.symbol AND ts_recv_ms <= ts_event_ms
)
GROUP BY ALL
