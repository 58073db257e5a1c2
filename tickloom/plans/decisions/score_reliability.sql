-- uses: claims
SELECT side, least(9, floor(p * 10))::INT AS bin, count(*) AS n_samples, avg(p) AS mean_p,
       avg(outcome) AS observed_rate, avg((p - outcome) ** 2) AS brier
FROM claims
GROUP BY ALL
