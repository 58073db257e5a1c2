WITH gaps AS (
    SELECT exchange, symbol, ts_recv_ms, count(*) AS n,
           ts_recv_ms - lag(ts_recv_ms) OVER (PARTITION BY exchange, symbol ORDER BY ts_recv_ms)
               AS gap
    FROM tob_ticks
    GROUP BY 1, 2, 3
),
sessions AS (
    SELECT exchange, symbol, session_no, min(ts_recv_ms) AS start_ms, max(ts_recv_ms) AS end_ms,
           sum(n)::BIGINT AS ticks, max(gap) FILTER (gap > 5000) AS gap_before_ms
    FROM (
        SELECT *, count(*) FILTER (gap IS NULL OR gap > 5000)
                      OVER (PARTITION BY exchange, symbol ORDER BY ts_recv_ms) AS session_no
        FROM gaps
    )
    GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM trade_ticks AS t
    WHERE t.exchange = s.exchange AND t.symbol = s.symbol
        AND ts_trade_ms BETWEEN start_ms AND end_ms
) AS trades
FROM sessions AS s
