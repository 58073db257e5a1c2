WITH buckets AS (
    SELECT exchange, symbol, epoch_ms((ts_trade_ms - 1) // 200 * 200) AS ts,
           sum(if(is_buyer_maker, notional_usdt, 0)) AS b,
           sum(if(is_buyer_maker, 0, notional_usdt)) AS a
    FROM trade_ticks
    GROUP BY ALL
)
SELECT exchange, symbol, ts, b AS hit_bid_notional, a AS hit_ask_notional,
       if(count(*) OVER w1 = 5, sum(b) OVER w1, NULL) AS hit_bid_notional_fwd1s,
       if(count(*) OVER w1 = 5, sum(a) OVER w1, NULL) AS hit_ask_notional_fwd1s,
       if(count(*) OVER w2 = 10, sum(b) OVER w2, NULL) AS hit_bid_notional_fwd2s,
       if(count(*) OVER w2 = 10, sum(a) OVER w2, NULL) AS hit_ask_notional_fwd2s,
       if(count(*) OVER w5 = 25, sum(b) OVER w5, NULL) AS hit_bid_notional_fwd5s,
       if(count(*) OVER w5 = 25, sum(a) OVER w5, NULL) AS hit_ask_notional_fwd5s
FROM buckets
WINDOW series AS (PARTITION BY exchange, symbol ORDER BY ts),
       w1 AS (series ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING),
       w2 AS (series ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING),
       w5 AS (series ROWS BETWEEN CURRENT ROW AND 24 FOLLOWING)
