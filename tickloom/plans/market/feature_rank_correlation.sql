-- uses: tob_features
WITH flow_input AS (SELECT * FROM tob_features),
derived AS (
    -- include: order_flow_columns
),
pairs AS (
    SELECT exchange, symbol, horizon_rows, y, unnest(['imb', 'micro_edge_bps', 'ofi']) AS feature,
           unnest([imb, micro_edge_bps, ofi]) AS x
    FROM (
        SELECT *, lead(mid, horizon_rows)
            OVER (PARTITION BY exchange, symbol, horizon_rows ORDER BY ts)
                      / nullif(mid, 0) - 1 AS y
        FROM (SELECT *, unnest([1, 5, 10, 25]) AS horizon_rows FROM derived)
    )
),
ranked AS (
    SELECT *, (rank() OVER (alike ORDER BY x) + count(*) OVER (alike ORDER BY x)) / 2 AS x_rank,
           (rank() OVER (alike ORDER BY y) + count(*) OVER (alike ORDER BY y)) / 2 AS y_rank
    FROM (SELECT *, x IS NOT NULL AND y IS NOT NULL AS complete FROM pairs)
    WINDOW alike AS (PARTITION BY exchange, symbol, feature, horizon_rows, complete)
)
SELECT exchange, symbol, feature, horizon_rows, count(*) FILTER (complete) AS n_pairs,
       nullif(corr(x_rank, y_rank) FILTER (complete), 'NaN') AS rank_corr
FROM ranked
GROUP BY ALL
