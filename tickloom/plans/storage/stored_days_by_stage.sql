-- uses: ingest_book_ticker, tick_backfill_merge
-- What a quote store holds at each stage of its life. How many files that takes is left open.
WITH shards AS (
    SELECT unnest(['initial', 'ingested']) AS stage, * FROM tob_ticks
    UNION ALL BY NAME
    SELECT 'ingested' AS stage, * FROM ingest_book_ticker
    UNION ALL BY NAME
    SELECT unnest(['merged', 'compacted']) AS stage, * FROM tick_backfill_merge
),
quotes AS (
    SELECT stage, exchange, symbol, 'hourly' AS layout, epoch_ms(ts_recv_ms) AS ts, u,
           bid_px AS bid, ask_px AS ask
    FROM shards
    UNION ALL
    SELECT unnest(['initial', 'ingested', 'merged', 'compacted']), exchange, symbol, 'flat', ts,
           NULL, bid, ask
    FROM tob_flat
),
days AS (
    SELECT stage, exchange, symbol, strftime(ts, '%Y-%m-%d') AS date, layout, count(*) AS n_rows,
           count(DISTINCT u) AS n_ids, min(ts) AS first_ts, max(ts) AS last_ts,
           sum(bid) AS bid_sum, sum(ask) AS ask_sum
    FROM quotes
    GROUP BY ALL
)
SELECT * FROM days QUALIFY layout = max(layout) OVER (PARTITION BY stage, exchange, symbol, date)
