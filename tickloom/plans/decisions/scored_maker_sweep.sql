-- uses: maker_samples, opinions
WITH fold_input AS (SELECT *, 10 AS embargo FROM maker_samples),
folded AS (
    -- include: folded_samples
),
decided AS (
    SELECT *, dir_2s AS label, 1e4 * ret_2s * side AS gross, 0.5 * exit_spread_bps + 6 AS cost,
           confidence >= thr AND abs(micro_edge_bps) >= edge
           AND if(side = 1, hit_bid_notional_fwd2s, hit_ask_notional_fwd2s) >= fill_usdt AS trades
    FROM (
        SELECT *, unnest([25, 50, 100]) AS fill_usdt
        FROM (
            SELECT *, unnest([0e0, 1e-2, 2e-2]) AS edge
            FROM (SELECT *, unnest([60e-2, 65e-2, 70e-2]) AS thr FROM folded)
        )
    )
    LEFT JOIN opinions USING (exchange, symbol, ts)
)
SELECT exchange, symbol, 'maker' AS mode, thr, edge, fill_usdt,
       avg(hit) AS hit, avg(trade_rate) AS trade_rate, avg(avg_gross_bps) AS avg_gross_bps,
       if(count(avg_net_bps) = count(*), avg(avg_net_bps), NULL) AS avg_net_bps,
       '200ms' AS resample, 2 AS fwd_secs, n_samples, count(*)::INT AS n_folds
FROM (
    -- include: fold_metrics
)
GROUP BY ALL
