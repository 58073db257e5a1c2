-- uses: hourly_quotes
SELECT 'tob_ticks' AS source, * EXCLUDE (u) FROM hourly_quotes
UNION ALL
SELECT 'tob_flat', exchange, symbol, ts, bid, ask, bid_qty, ask_qty FROM tob_flat
UNION ALL
SELECT 'tob_text', exchange, symbol,
       CASE WHEN regexp_full_match(
                event_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(event_time AS TIMESTAMP)
       END,
       CASE WHEN isfinite(try_cast(best_bid AS DOUBLE)) THEN best_bid::DOUBLE END,
       CASE WHEN isfinite(try_cast(best_ask AS DOUBLE)) THEN best_ask::DOUBLE END,
       bid_size, ask_size
FROM tob_text
UNION ALL
SELECT 'tob_nanos', exchange, symbol, make_timestamp((ts_ns + 999) // 1000), b, a, 0, 0
FROM tob_nanos
