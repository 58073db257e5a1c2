-- uses: depth_messages
SELECT ts_event_ms, exchange, symbol, side,
       try_cast(entry ->> 0 AS DOUBLE) AS price, try_cast(entry ->> 1 AS DOUBLE) AS size, u, pu,
       strftime(epoch_ms(ts_event_ms), '%Y-%m-%d') AS date,
       strftime(epoch_ms(ts_event_ms), '%H') AS hour
FROM (
    SELECT *, 'bid' AS side, unnest(json_extract(doc, '$.b[*]')) AS entry FROM depth_messages
    UNION ALL
    SELECT *, 'ask', unnest(json_extract(doc, '$.a[*]')) FROM depth_messages
)
WHERE accepted AND json_array_length(entry) = 2 AND isfinite(price) AND isfinite(size)
