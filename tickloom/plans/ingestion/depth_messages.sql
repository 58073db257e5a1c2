-- uses: feed_messages
SELECT *, coalesce(recognized AND ts_event_ms IS NOT NULL, false) AS accepted
FROM (
    SELECT *,
           CASE WHEN (doc ->> 'E') IS NULL THEN ts_recv_ms
                WHEN regexp_full_match(doc ->> 'E', '\d{1,13}') THEN (doc ->> 'E')::BIGINT
           END AS ts_event_ms,
           CASE WHEN regexp_full_match(doc ->> 'u', '-?\d+') THEN try_cast(doc ->> 'u' AS BIGINT)
           END AS u,
           CASE WHEN regexp_full_match(doc ->> 'U', '-?\d+') THEN try_cast(doc ->> 'U' AS BIGINT)
           END AS pu,
           (doc ->> 'e') = 'depthUpdate' AS recognized
    FROM feed_messages
    WHERE feed = 'depth'
)
