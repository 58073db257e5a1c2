-- uses: feed_messages
SELECT *, coalesce(isfinite(price) AND isfinite(qty) AND ts_event_ms + ts_trade_ms IS NOT NULL
                   AND is_buyer_maker IS NOT NULL, false) AS accepted
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(doc ->> 'a', '-?\d+') THEN try_cast(doc ->> 'a' AS BIGINT)
           END AS trade_id,
           CASE WHEN regexp_full_match(doc ->> 'E', '\d{1,13}') THEN (doc ->> 'E')::BIGINT
           END AS ts_event_ms,
           CASE WHEN regexp_full_match(doc ->> 'T', '\d{1,13}') THEN (doc ->> 'T')::BIGINT
           END AS ts_trade_ms,
           try_cast(doc ->> 'p' AS DOUBLE) AS price, try_cast(doc ->> 'q' AS DOUBLE) AS qty,
           CASE WHEN json_type(doc, 'm') = 'BOOLEAN' THEN (doc ->> 'm') = 'true'
           END AS is_buyer_maker,
           list_count(doc ->> ['p', 'q', 'T', 'E', 'm']) = 5 AS recognized
    FROM feed_messages
    WHERE feed = 'trade'
)
