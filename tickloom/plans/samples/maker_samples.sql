-- uses: tob_trade_features
WITH flow_input AS (SELECT * FROM tob_trade_features)
SELECT *, lead(spread_bps, 10) OVER (PARTITION BY exchange, symbol ORDER BY ts) AS exit_spread_bps
FROM (
    SELECT exchange, symbol, ts, imb, ofi, micro_edge_bps, d_imb, d_raw_spread AS d_spread_bps,
           ofi_s3, ofi_s10, spread_bps, ret_mid_lag1, ret_mid_lag2, ret_micro_lag1, dir_2s, ret_2s,
           hit_bid_notional_fwd2s, hit_ask_notional_fwd2s
    FROM (
        -- include: order_flow_columns
    )
)
WHERE COLUMNS(*) IS NOT NULL
