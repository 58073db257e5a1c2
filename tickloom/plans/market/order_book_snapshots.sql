WITH changes AS (SELECT * FROM depth_levels WHERE u IS NOT NULL AND pu IS NOT NULL),
messages AS (
    SELECT *, row_number() OVER series AS place, count(*) FILTER (after_gap) OVER series AS book
    FROM (
        SELECT *, pu > lag(u) OVER (PARTITION BY exchange, symbol ORDER BY ts_event_ms, u, pu) + 1
                      AS after_gap
        FROM (SELECT DISTINCT exchange, symbol, ts_event_ms, u, pu FROM changes)
    )
    WINDOW series AS (PARTITION BY exchange, symbol ORDER BY ts_event_ms, u, pu)
),
seconds AS (
    SELECT exchange, symbol, epoch_ms((ts_event_ms + 999) // 1000 * 1000) AS ts,
           max(place) AS last_place, max(book) AS book
    FROM messages
    GROUP BY ALL
),
standing AS (
    SELECT exchange, symbol, ts, side, price, max([place, size])[2] AS size
    FROM changes
    JOIN messages USING (exchange, symbol, ts_event_ms, u, pu)
    JOIN seconds USING (exchange, symbol, book)
    WHERE place <= last_place
    GROUP BY ALL
)
SELECT exchange, symbol, ts, side,
       (row_number() OVER (PARTITION BY exchange, symbol, ts, side
                           ORDER BY if(side = 'bid', -price, price)))::INT AS level,
       price, size
FROM standing
WHERE size > 0
QUALIFY level <= 10
