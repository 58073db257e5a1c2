-- uses: claims
SELECT exchange, symbol, side,
       count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (outcome = 0) AS n_negative,
       (sum(mean_rank * outcome) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc,
       avg(share_above) FILTER (outcome = 1) AS average_precision
FROM (
    SELECT *, (rank() OVER (scores ORDER BY p) + count(*) OVER (scores ORDER BY p)) / 2
        AS mean_rank,
           avg(outcome) OVER (scores ORDER BY p DESC) AS share_above
    FROM claims
    WINDOW scores AS (PARTITION BY exchange, symbol, side)
)
GROUP BY 1, 2, 3
