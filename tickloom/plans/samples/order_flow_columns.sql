-- The relation flow_input, a table of bars, with every column that a model derives from it.
WITH stepwise AS (
    SELECT * REPLACE (capped AS spread_bps),
           coalesce((bid_qty - lag(bid_qty) OVER series) - (ask_qty - lag(ask_qty) OVER series), 0)
               AS ofi,
           (microprice - mid) / nullif(mid, 0) * 1e4 AS micro_edge_bps,
           imb - lag(imb) OVER series AS d_imb,
           spread_bps - lag(spread_bps) OVER series AS d_raw_spread,
           capped - lag(capped) OVER series AS d_capped_spread,
           mid / nullif(lag(mid, 1) OVER series, 0) - 1 AS ret_mid_lag1,
           mid / nullif(lag(mid, 2) OVER series, 0) - 1 AS ret_mid_lag2,
           microprice / nullif(lag(microprice) OVER series, 0) - 1 AS ret_micro_lag1,
           lead(capped, 5) OVER series AS spread_in_1s
    FROM (
        SELECT *, if(abs(spread_bps) > 10, 10 * sign(spread_bps), spread_bps) AS capped
        FROM flow_input
    )
    WINDOW series AS (PARTITION BY exchange, symbol ORDER BY ts)
)
SELECT *, sum(ofi) OVER (series ROWS 2 PRECEDING) AS ofi_s3,
       sum(ofi) OVER (series ROWS 9 PRECEDING) AS ofi_s10
FROM stepwise
WINDOW series AS (PARTITION BY exchange, symbol ORDER BY ts)
