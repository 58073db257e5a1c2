SELECT exchange, symbol, ts_event_ms, epoch_ms(ts_event_ms) AS ts,
       last_value(max(price) FILTER (side = 'bid') IGNORE NULLS) OVER series AS best_bid,
       last_value(min(price) FILTER (side = 'ask') IGNORE NULLS) OVER series AS best_ask
FROM depth_levels
GROUP BY exchange, symbol, ts_event_ms
WINDOW series AS (PARTITION BY exchange, symbol ORDER BY ts_event_ms)
