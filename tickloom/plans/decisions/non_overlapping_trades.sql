-- uses: trade_cost_ledger
WITH RECURSIVE candidates AS (
    SELECT exchange, symbol, ts, side, one_way_net_bps AS net_bps,
           row_number() OVER series AS place,
           count(*) OVER (series RANGE BETWEEN 1 FOLLOWING AND 1999 FOLLOWING) AS skipped
    FROM trade_cost_ledger
    WINDOW series AS (PARTITION BY exchange, symbol ORDER BY epoch_ms(ts))
),
taken AS (
    SELECT *, 1::BIGINT AS trade_no FROM candidates WHERE place = 1
    UNION ALL
    SELECT c.*, t.trade_no + 1
    FROM taken AS t
    JOIN candidates AS c
        ON c.exchange = t.exchange AND c.symbol = t.symbol AND c.place = t.place + t.skipped + 1
)
SELECT exchange, symbol, ts, trade_no, side, net_bps, skipped FROM taken
