-- uses: tob_logistic_samples
SELECT exchange, symbol, strftime(ts, '%Y-%m-%d') AS date, count(*) AS n_samples,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y) ** 2, NULL) AS r2
FROM (SELECT *, ofi_s10 AS x, ret_1s * 1e4 AS y FROM tob_logistic_samples)
GROUP BY 1, 2, 3
