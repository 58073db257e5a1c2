-- What an intake of the quote and trade feeds holds, per series and date.
-- uses: ingest_book_ticker, ingest_agg_trades
WITH trade_ticks AS (FROM ingest_agg_trades),
bar_input AS (
    SELECT exchange, symbol, epoch_ms(ts_recv_ms) AS ts, u, bid_px AS bid, ask_px AS ask,
           bid_sz AS bid_qty, ask_sz AS ask_qty, '' AS part, 200 AS width, 2 AS horizon
    FROM ingest_book_ticker
),
bars AS (
    -- include: labelled_bars
),
flow AS (
    -- include: trade_flow_buckets
)
SELECT exchange, symbol, date, count(is_tick) AS n_ticks, count(is_trade) AS n_trades,
       count(dir_far) AS n_bars, count(*) FILTER (dir_far = 1) AS n_up,
       count(*) FILTER (dir_far = -1) AS n_down,
       coalesce(sum(hit_bid_notional_fwd5s), 0) AS bid_fwd_sum,
       coalesce(sum(hit_ask_notional_fwd5s), 0) AS ask_fwd_sum
FROM (
    SELECT exchange, symbol, date, true AS is_tick FROM ingest_book_ticker
    UNION ALL BY NAME
    SELECT exchange, symbol, date, true AS is_trade FROM trade_ticks
    UNION ALL BY NAME
    FROM bars LEFT JOIN flow USING (exchange, symbol, ts)
)
GROUP BY ALL
