-- uses: taker_folds, opinions
WITH decided AS (
    SELECT *, unnest(list_append(train_folds, fold)) AS used_by,
           if(confidence >= thr AND abs(micro_edge_bps) >= edge,
              1e4 * ret_2s * side - (5 + 0.5 * spread_bps), NULL) AS net
    FROM (
        SELECT *, unnest([0e0, 5e-2, 10e-2]) AS edge
        FROM (SELECT *, unnest(range(50, 100, 5)) / 1e2 AS thr FROM taker_folds)
    )
    LEFT JOIN opinions USING (exchange, symbol, ts)
),
best AS (
    SELECT exchange, symbol, used_by, thr, edge,
           count(net) FILTER (fold <> used_by) AS train_trades,
           coalesce(sum(net) FILTER (fold <> used_by), 0) AS train_net_bps,
           count(net) FILTER (fold = used_by) AS test_trades,
           coalesce(sum(net) FILTER (fold = used_by), 0) AS test_net_bps
    FROM decided
    GROUP BY 1, 2, 3, 4, 5
    HAVING bool_or(fold <> used_by)
    QUALIFY train_net_bps >= max(train_net_bps) OVER (PARTITION BY exchange, symbol, used_by) - 1e-6
)
SELECT * RENAME (used_by AS fold)
FROM best
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, used_by ORDER BY thr DESC, edge DESC) = 1
