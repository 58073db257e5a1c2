-- The last tick of each millisecond among those that have prices and are not crossed.
SELECT exchange, symbol, ts_recv_ms, bid_px, ask_px, (bid_px + ask_px) / 2 AS mid
FROM tob_ticks
WHERE bid_px > 0 AND bid_px <= ask_px
QUALIFY row_number() OVER (
    PARTITION BY exchange, symbol, ts_recv_ms ORDER BY u DESC NULLS LAST, bid_px DESC, ask_px DESC
) = 1
