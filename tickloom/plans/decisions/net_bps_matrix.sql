-- uses: scored_taker_sweep, scored_maker_sweep
SELECT exchange, symbol, mode, coalesce(fill_usdt, 0) AS fill_usdt, thr,
       max(avg_net_bps) FILTER (edge = 0) AS edge_000,
       max(avg_net_bps) FILTER (edge = 1e-2) AS edge_001,
       max(avg_net_bps) FILTER (edge = 2e-2) AS edge_002,
       max(avg_net_bps) FILTER (edge = 5e-2) AS edge_005,
       max(avg_net_bps) FILTER (edge = 10e-2) AS edge_010
FROM (SELECT * FROM scored_maker_sweep UNION ALL BY NAME SELECT * FROM scored_taker_sweep)
GROUP BY ALL
