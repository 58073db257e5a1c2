-- uses: l2_features
SELECT *
FROM (
    SELECT exchange, symbol, ts,
           mid / nullif(lag(mid, 1) OVER series, 0) - 1 AS ret_lag1,
           mid / nullif(lag(mid, 2) OVER series, 0) - 1 AS ret_lag2,
           mid / nullif(lag(mid, 5) OVER series, 0) - 1 AS ret_lag5,
           cleaned AS spread_bps, cleaned - lag(cleaned) OVER series AS d_spread_bps,
           dir_1s, if(abs(ret_1s * 1e4) > 50, 0, ret_1s) AS ret_1s,
           lead(cleaned) OVER series AS exit_spread_bps
    FROM (SELECT *, if(abs(spread_bps) > 15, 15, spread_bps) AS cleaned FROM l2_features)
    WINDOW series AS (PARTITION BY exchange, symbol ORDER BY ts)
)
WHERE COLUMNS(*) IS NOT NULL
