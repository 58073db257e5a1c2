-- uses: gated_decisions, tob_features, sound_ticks
WITH orders AS (
    SELECT exchange, symbol, ts, epoch_ms(ts) AS ms, after_edge AS side,
           if(after_edge = 1, bid, ask) AS limit_px,
           greatest(if(after_edge = 1, bid_qty, ask_qty), 0) AS queue_qty
    FROM gated_decisions JOIN tob_features USING (exchange, symbol, ts)
    WHERE after_edge <> 0 AND bid > 0 AND bid <= ask
),
progress AS (
    SELECT o.exchange, o.symbol, ts, ts_trade_ms - ms AS elapsed,
           if(bool_or(side * price < side * limit_px) OVER so_far, 1,
              least(1, greatest(0, (sum(if(price = limit_px, qty, 0)) OVER so_far - queue_qty)
                                   * limit_px / 50))) AS filled
    FROM orders AS o
    JOIN trade_ticks AS t
        ON t.exchange = o.exchange AND t.symbol = o.symbol AND is_buyer_maker = (side = 1)
        AND ts_trade_ms > ms AND ts_trade_ms <= ms + 2000 AND price > 0 AND qty > 0
    WINDOW so_far AS (PARTITION BY o.exchange, o.symbol, ts ORDER BY ts_trade_ms)
),
fills AS (
    SELECT exchange, symbol, ts, ms, side, limit_px, queue_qty,
           coalesce(max(filled), 0) AS fill_share,
           min(elapsed) FILTER (filled >= 999999e-6) AS fill_ms
    FROM orders LEFT JOIN progress USING (exchange, symbol, ts)
    GROUP BY ALL
)
SELECT f.* EXCLUDE (ms),
       if(ms + 2000 - ts_recv_ms <= 5000, if(side = 1, bid_px, ask_px), NULL) AS exit_px,
       1e4 * side * (exit_px / limit_px - 1) - 6 AS net_bps,
       50 * fill_share * net_bps / 1e4 AS pnl_usdt
FROM fills AS f
ASOF LEFT JOIN sound_ticks AS q
    ON q.exchange = f.exchange AND q.symbol = f.symbol AND ts_recv_ms <= ms + 2000
