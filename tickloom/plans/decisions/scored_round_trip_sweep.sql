-- uses: logistic_folds, opinions
WITH decided AS (
    SELECT *, 0 AS edge, 0 AS fill_usdt, confidence >= thr AS trades, dir_1s AS label,
           1e4 * ret_1s * side AS gross, 0.5 * spread_bps + 0.5 * exit_spread_bps + 10 AS cost
    FROM (SELECT *, unnest([55e-2, 60e-2, 65e-2, 70e-2]) AS thr FROM logistic_folds)
    LEFT JOIN opinions USING (exchange, symbol, ts)
),
folds AS (
    -- include: fold_metrics
)
SELECT * EXCLUDE (n_samples, edge, fill_usdt) FROM folds
UNION ALL
SELECT exchange, symbol, thr, 0, sum(n_rows)::BIGINT, sum(n_trades)::BIGINT, avg(hit),
       avg(trade_rate), avg(avg_gross_bps), avg(avg_net_bps), sum(total_net_bps)
FROM folds
GROUP BY exchange, symbol, thr
