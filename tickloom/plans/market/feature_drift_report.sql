-- uses: tob_logistic_samples, ingest_book_ticker
WITH bar_input AS (
    SELECT exchange, symbol, epoch_ms(ts_recv_ms) AS ts, u, bid_px AS bid, ask_px AS ask,
           bid_sz AS bid_qty, ask_sz AS ask_qty, '' AS part, 200 AS width, 2 AS horizon
    FROM ingest_book_ticker
),
flow_input AS (
    -- include: labelled_bars
),
both_sets AS (
    SELECT exchange, symbol, is_live, imb, ofi, micro_edge_bps, d_imb, d_spread_bps,
           round(ofi_s3, 6) AS ofi_s3, round(ofi_s10, 6) AS ofi_s10, spread_bps, ret_mid_lag1,
           ret_mid_lag2, ret_micro_lag1
    FROM (
        SELECT *, false AS is_live FROM tob_logistic_samples
        UNION ALL BY NAME
        SELECT *, d_capped_spread AS d_spread_bps, true AS is_live
        FROM (
            -- include: order_flow_columns
        )
    )
),
stacked AS (
    UNPIVOT (FROM both_sets WHERE COLUMNS(*) IS NOT NULL)
    ON COLUMNS(* EXCLUDE (exchange, symbol, is_live)) INTO NAME feature VALUE x
),
sets AS (
    SELECT exchange, symbol, feature, count(*) FILTER (NOT is_live) AS n_train,
           count(*) FILTER (is_live) AS n_live, list(x ORDER BY x) FILTER (NOT is_live) AS train
    FROM stacked
    GROUP BY ALL
),
placed AS (
    SELECT *, len(list_filter(edges, lambda edge: edge < x)) AS bin,
           count(*) FILTER (NOT is_live) OVER up_to / n_train
               - count(*) FILTER (is_live) OVER up_to / n_live AS gap
    FROM stacked
    JOIN (
        SELECT * EXCLUDE (train), [train[(k * n_train + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM sets WHERE n_train > 0 AND n_live > 0
    ) USING (exchange, symbol, feature)
    WINDOW up_to AS (PARTITION BY exchange, symbol, feature ORDER BY x)
),
bins AS (
    SELECT exchange, symbol, feature, n_train, n_live, max(abs(gap)) AS gap,
           greatest(count(*) FILTER (NOT is_live) / n_train, 1e-4) AS t,
           greatest(count(*) FILTER (is_live) / n_live, 1e-4) AS l
    FROM placed
    GROUP BY exchange, symbol, feature, n_train, n_live, bin
)
SELECT exchange, symbol, feature, n_train, n_live, max(gap) AS ks, sum((l - t) * ln(l / t)) AS psi
FROM bins
GROUP BY ALL
