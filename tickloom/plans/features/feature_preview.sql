-- uses: tob_features
SELECT exchange, symbol,
       row_number() OVER (PARTITION BY exchange, symbol ORDER BY ts) - 1 AS row_no,
       ts, mid, spread_bps, imb, microprice, ret_2s
FROM tob_features
QUALIFY row_no < 10
