-- The rows of the classifier comparison for the model that only knows class shares.
-- uses: taker_folds
WITH shares AS (
    SELECT exchange, symbol, fold, count(*) FILTER (dir_2s = 1) / count(*) AS p_up,
           count(*) FILTER (dir_2s = 0) / count(*) AS p_flat,
           count(*) FILTER (dir_2s = -1) / count(*) AS p_down
    FROM (SELECT exchange, symbol, dir_2s, unnest(train_folds) AS fold FROM taker_folds)
    GROUP BY ALL
),
decided AS (
    SELECT *, CASE WHEN greatest(p_up, p_down) >= 0.60 THEN if(p_up >= p_down, 1, -1) END AS side
    FROM taker_folds JOIN shares USING (exchange, symbol, fold)
)
SELECT exchange, symbol, 'prior' AS model, fold, n_train, count(*) AS n_test,
       count(*) FILTER (dir_2s <> 0) AS n_moved,
       count(*) FILTER (dir_2s * (p_up - p_down) > 0) AS n_right,
       avg((p_up - (dir_2s = 1)::INT) ** 2 + (p_flat - (dir_2s = 0)::INT) ** 2
           + (p_down - (dir_2s = -1)::INT) ** 2) AS brier,
       count(side) AS n_trades, avg((side = dir_2s)::INT) AS hit,
       coalesce(avg(1e4 * ret_2s * side - (5 + 0.5 * spread_bps)), 0) AS avg_net_bps
FROM decided
GROUP BY ALL
