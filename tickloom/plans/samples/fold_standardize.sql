-- uses: baseline_samples
WITH fold_input AS (SELECT *, 10 AS embargo FROM baseline_samples),
folded AS (
    -- include: folded_samples
),
cells AS (
    SELECT *, unnest([ret_lag1, ret_lag2, ret_lag5, spread_bps, d_spread_bps]) AS value,
           unnest([1, 2, 3, 4, 5]) AS feature
    FROM folded
),
scaling AS (
    SELECT exchange, symbol, trained AS fold, feature, avg(value) AS mean,
           if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM (SELECT *, unnest(train_folds) AS trained FROM cells)
    GROUP BY ALL
)
SELECT exchange, symbol, ts, fold, n_train,
       z[1] AS z_ret_lag1, z[2] AS z_ret_lag2, z[3] AS z_ret_lag5,
       z[4] AS z_spread_bps, z[5] AS z_d_spread_bps
FROM (
    SELECT exchange, symbol, ts, fold, n_train, list((value - mean) / scale ORDER BY feature) AS z
    FROM cells JOIN scaling USING (exchange, symbol, fold, feature)
    GROUP BY ALL
)
