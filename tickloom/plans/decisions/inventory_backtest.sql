-- uses: tob_features, opinions
WITH RECURSIVE signals AS MATERIALIZED (
    SELECT exchange, symbol, ts, side, if(side = 1, ask, bid) AS price, mid,
           50 / first(mid) OVER series AS lot, row_number() OVER series AS place
    FROM tob_features JOIN opinions USING (exchange, symbol, ts)
    WHERE confidence >= 6e-1 AND bid > 0 AND bid <= ask
    WINDOW series AS (PARTITION BY exchange, symbol ORDER BY ts)
),
walked AS (
    SELECT *, true AS executed, side AS position FROM signals WHERE place = 1
    UNION ALL
    SELECT s.*, abs(w.position + s.side) <= 5, least(5, greatest(-5, w.position + s.side))
    FROM walked AS w
    JOIN signals AS s ON s.exchange = w.exchange AND s.symbol = w.symbol AND s.place = w.place + 1
)
SELECT exchange, symbol, ts, side, price, executed, position,
       if(executed, lot * price * 5e-4, 0) AS fee_usdt,
       -sum(if(executed, side * lot * price, 0) + fee_usdt)
           OVER (PARTITION BY exchange, symbol ORDER BY ts) AS cash_usdt,
       cash_usdt + position * lot * mid AS equity_usdt
FROM walked
