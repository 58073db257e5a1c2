-- uses: tob_features
SELECT decile, count(*) AS n_bars, min(imb) AS min_imb, max(imb) AS max_imb,
       avg(greatest(-50, least(50, ret_2s * 1e4))) AS avg_ret_bps,
       avg((dir_2s = 1)::INT) AS up_share, avg((dir_2s = -1)::INT) AS down_share
FROM (
    SELECT *, (ntile(10) OVER (ORDER BY imb, exchange, symbol, ts))::INT AS decile
    FROM tob_features
    WHERE ret_2s IS NOT NULL
)
GROUP BY ALL
