-- uses: feed_messages
SELECT *, coalesce(isfinite(bid_px) AND isfinite(bid_sz) AND isfinite(ask_px) AND isfinite(ask_sz),
                   false) AS accepted
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(doc ->> 'u', '-?\d+') THEN try_cast(doc ->> 'u' AS BIGINT)
           END AS u,
           try_cast(doc ->> 'b' AS DOUBLE) AS bid_px, try_cast(doc ->> 'B' AS DOUBLE) AS bid_sz,
           try_cast(doc ->> 'a' AS DOUBLE) AS ask_px, try_cast(doc ->> 'A' AS DOUBLE) AS ask_sz,
           list_count(doc ->> ['b', 'B', 'a', 'A']) = 4 AS recognized
    FROM feed_messages
    WHERE feed = 'ticker'
)
