-- uses: tob_features
WITH following AS (
    SELECT f.exchange, f.symbol, f.ts, ts_trade_ms - epoch_ms(f.ts) AS wait_ms,
           sum(if(is_buyer_maker, notional_usdt, 0)) OVER so_far AS sold,
           sum(if(NOT is_buyer_maker, notional_usdt, 0)) OVER so_far AS bought
    FROM tob_features AS f
    LEFT JOIN trade_ticks AS t
        ON t.exchange = f.exchange AND t.symbol = f.symbol
        AND ts_trade_ms > epoch_ms(f.ts) AND ts_trade_ms <= epoch_ms(f.ts) + 2000
    WINDOW so_far AS (PARTITION BY f.exchange, f.symbol, f.ts ORDER BY ts_trade_ms)
)
SELECT exchange, symbol, ts,
       last(sold ORDER BY wait_ms) AS bid_notional, last(bought ORDER BY wait_ms) AS ask_notional,
       min(wait_ms) FILTER (sold >= 49.999999) AS bid_fill_ms,
       min(wait_ms) FILTER (bought >= 49.999999) AS ask_fill_ms
FROM following
GROUP BY ALL
