WITH sound AS (
    SELECT * FROM tob_ticks
    WHERE bid_px > 0 AND bid_px <= ask_px
    QUALIFY row_number() OVER (
        PARTITION BY exchange, symbol, ts_recv_ms
        ORDER BY u DESC NULLS LAST, bid_px DESC, ask_px DESC, bid_sz DESC, ask_sz DESC
    ) = 1
),
standing AS (
    SELECT p.*, bid_px, ask_px, bid_sz, ask_sz,
           max(bid_px) OVER instant AS best_bid, min(ask_px) OVER instant AS best_ask
    FROM (
        FROM (SELECT DISTINCT symbol, ts_recv_ms FROM sound)
        JOIN (SELECT DISTINCT symbol, exchange FROM sound) USING (symbol)
    ) AS p
    ASOF JOIN sound AS q
        ON q.exchange = p.exchange AND q.symbol = p.symbol AND q.ts_recv_ms <= p.ts_recv_ms
    WHERE p.ts_recv_ms - q.ts_recv_ms <= 5000
    WINDOW instant AS (PARTITION BY p.symbol, p.ts_recv_ms)
)
SELECT symbol, ts_recv_ms, count(*)::INT AS n_exchanges, best_bid, best_ask,
       sum(bid_sz) FILTER (bid_px = best_bid) AS bid_qty,
       sum(ask_sz) FILTER (ask_px = best_ask) AS ask_qty,
       min(exchange) FILTER (bid_px = best_bid) AS bid_exchange,
       min(exchange) FILTER (ask_px = best_ask) AS ask_exchange,
       (best_ask - best_bid) / ((best_bid + best_ask) / 2) * 1e4 AS spread_bps,
       spread_bps < -10 AS beats_fees
FROM standing
GROUP BY symbol, ts_recv_ms, best_bid, best_ask
