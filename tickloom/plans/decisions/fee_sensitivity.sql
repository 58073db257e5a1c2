-- uses: trade_cost_ledger
SELECT exchange, symbol, cost_model, taker_fee_bps, count(*) AS n_trades,
       avg(net + legs * (5 - taker_fee_bps)) AS avg_net_bps,
       avg((net + legs * (5 - taker_fee_bps) > 1e-9)::INT) AS win_rate,
       5 + avg(net / legs) AS break_even_fee_bps
FROM (
    SELECT *, unnest([1e0, 2.5e0, 5e0, 7.5e0]) AS taker_fee_bps
    FROM (
        SELECT exchange, symbol, unnest(['one_way', 'round_trip', 'maker']) AS cost_model,
               unnest([1, 2, 1]) AS legs,
               unnest([one_way_net_bps, round_trip_net_bps, maker_net_bps]) AS net
        FROM trade_cost_ledger
    )
)
WHERE net IS NOT NULL
GROUP BY ALL
