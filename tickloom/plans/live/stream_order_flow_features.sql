-- uses: tob_features
WITH flow_input AS (SELECT * FROM tob_features)
SELECT exchange, symbol, ts, imb, ofi, micro_edge_bps, d_imb, d_capped_spread AS d_spread_bps,
       ofi_s3, ofi_s10, spread_bps, ret_mid_lag1, ret_mid_lag2, ret_micro_lag1
FROM (
    -- include: order_flow_columns
)
