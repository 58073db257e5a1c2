-- uses: order_book_snapshots
WITH sides AS (
    SELECT exchange, symbol, ts, side, arg_min(price, level) AS best,
           arg_max(price, level) AS deepest,
           sum(size) FILTER (level = 1) AS s1, sum(size) FILTER (level <= 5) AS s5, sum(size) AS s10
    FROM order_book_snapshots
    GROUP BY ALL
)
SELECT exchange, symbol, ts, (b.best + a.best) / 2 AS mid,
       (a.best - b.best) / nullif(mid, 0) * 1e4 AS spread_bps,
       (b.s1 - a.s1) / (b.s1 + a.s1 + 1e-9) AS imb_1,
       (b.s5 - a.s5) / (b.s5 + a.s5 + 1e-9) AS imb_5,
       (b.s10 - a.s10) / (b.s10 + a.s10 + 1e-9) AS imb_10,
       b.s10 / nullif(abs(b.deepest - b.best) / nullif(mid, 0) * 1e4, 0) AS bid_slope,
       a.s10 / nullif(abs(a.deepest - a.best) / nullif(mid, 0) * 1e4, 0) AS ask_slope
FROM sides AS b JOIN sides AS a USING (exchange, symbol, ts)
WHERE b.side = 'bid' AND a.side = 'ask'
