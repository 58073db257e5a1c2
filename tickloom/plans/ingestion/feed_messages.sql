-- Every raw message, with doc holding its JSON if it is one valid object.
SELECT feed, ts_recv_ms, exchange, upper(symbol) AS symbol, value,
       CASE WHEN json_valid(value) THEN
           CASE WHEN json_type(value::JSON) = 'OBJECT' THEN value::JSON END
       END AS doc
FROM (
    SELECT 'ticker' AS feed, * FROM ticker_feed
    UNION ALL BY NAME SELECT 'trade' AS feed, * FROM trade_feed
    UNION ALL BY NAME SELECT 'depth' AS feed, * FROM depth_feed
)
