-- uses: tob_features
WITH flow_input AS (SELECT * FROM tob_features)
SELECT *
FROM (
    SELECT exchange, symbol, ts, imb, ofi, micro_edge_bps, d_imb, d_capped_spread AS d_spread_bps,
           ofi_s3, ofi_s10, spread_bps, ret_mid_lag1, ret_mid_lag2, ret_micro_lag1, dir_1s,
           if(abs(ret_1s) > 5e-3, 5e-3 * sign(ret_1s), ret_1s) AS ret_1s,
           spread_in_1s AS exit_spread_bps
    FROM (
        -- include: order_flow_columns
    )
)
WHERE COLUMNS(*) IS NOT NULL
