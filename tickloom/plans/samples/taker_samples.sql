-- uses: tob_features
WITH flow_input AS (SELECT * FROM tob_features)
SELECT *
FROM (
    SELECT exchange, symbol, ts, imb, 0e0 AS ofi_s3, 0e0 AS ofi_s10, micro_edge_bps, d_imb,
           d_raw_spread AS d_spread_bps, spread_bps, ret_mid_lag1, ret_mid_lag2, ret_micro_lag1,
           dir_2s, ret_2s
    FROM (
        -- include: order_flow_columns
    )
)
WHERE COLUMNS(*) IS NOT NULL
