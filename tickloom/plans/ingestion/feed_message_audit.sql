-- uses: ticker_messages, trade_messages, depth_messages
SELECT feed, exchange, symbol,
       CASE WHEN coalesce(value, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN accepted THEN 'accepted'
            WHEN recognized THEN 'bad_field'
            ELSE 'other_type'
       END AS verdict,
       count(*) AS messages, min(ts_recv_ms) AS first_ms, max(ts_recv_ms) AS last_ms
FROM (
    SELECT * FROM ticker_messages
    UNION ALL BY NAME SELECT * FROM trade_messages
    UNION ALL BY NAME SELECT * FROM depth_messages
)
GROUP BY ALL
