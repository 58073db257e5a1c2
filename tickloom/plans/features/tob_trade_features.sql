-- uses: tob_features, trade_flow_buckets
SELECT f.* REPLACE (coalesce(spread_bps, 0) AS spread_bps, coalesce(ret_1s, 0) AS ret_1s,
                    coalesce(ret_2s, 0) AS ret_2s),
       coalesce(COLUMNS('^hit_.*'), 0)
FROM tob_features AS f
LEFT JOIN trade_flow_buckets USING (exchange, symbol, ts)
