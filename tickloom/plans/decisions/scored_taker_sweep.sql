-- uses: taker_folds, opinions
WITH decided AS (
    SELECT *, 0 AS fill_usdt, confidence >= thr AND abs(micro_edge_bps) >= edge AS trades,
           dir_2s AS label, 1e4 * ret_2s * side AS gross, 5 + 0.5 * spread_bps AS cost
    FROM (
        SELECT *, unnest([0e0, 5e-2, 10e-2]) AS edge
        FROM (SELECT *, unnest([60e-2, 65e-2, 70e-2]) AS thr FROM taker_folds)
    )
    LEFT JOIN opinions USING (exchange, symbol, ts)
)
SELECT exchange, symbol, 'taker' AS mode, thr, edge, avg(hit) AS hit, avg(trade_rate) AS trade_rate,
       avg(avg_gross_bps) AS avg_gross_bps, avg(avg_net_bps) AS avg_net_bps,
       '200ms' AS resample, 2 AS fwd_secs, n_samples, count(*)::INT AS n_folds
FROM (
    -- include: fold_metrics
)
GROUP BY ALL
