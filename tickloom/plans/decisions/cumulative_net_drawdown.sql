-- uses: trade_cost_ledger
SELECT *, greatest(0, max(cum_net_bps) OVER series) AS peak_bps,
       peak_bps - cum_net_bps AS drawdown_bps
FROM (
    SELECT exchange, symbol, ts, row_number() OVER trades AS trade_no, one_way_net_bps AS net_bps,
           sum(one_way_net_bps) OVER trades AS cum_net_bps
    FROM trade_cost_ledger
    WINDOW trades AS (PARTITION BY exchange, symbol ORDER BY ts)
)
WINDOW series AS (PARTITION BY exchange, symbol ORDER BY ts)
