-- uses: feed_messages
SELECT feed, exchange, symbol,
       lag(ts_recv_ms) OVER (PARTITION BY feed, exchange, symbol ORDER BY ts_recv_ms)
           AS last_seen_ms,
       ts_recv_ms AS resumed_ms, resumed_ms - last_seen_ms AS silence_ms
FROM feed_messages
QUALIFY silence_ms > 5000
