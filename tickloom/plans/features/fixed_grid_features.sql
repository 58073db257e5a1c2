-- uses: tob_features
WITH grid AS (
    SELECT exchange, symbol, ts + to_milliseconds(age_ms) AS ts, age_ms,
           mid, spread_bps, imb, microprice
    FROM (
        SELECT *, unnest(range(0, 5001, 200)) AS age_ms
        FROM (
            SELECT *, lead(ts) OVER (PARTITION BY exchange, symbol ORDER BY ts) AS next_ts
            FROM tob_features
        )
    ) AS bar
    WHERE age_ms = 0 OR bar.ts + to_milliseconds(age_ms) < next_ts
)
SELECT g.*, later.mid / nullif(g.mid, 0) - 1 AS ret_2s, coalesce(sign(ret_2s), 0)::INT AS dir_2s
FROM grid AS g
LEFT JOIN grid AS later
    ON later.exchange = g.exchange AND later.symbol = g.symbol
    AND later.ts = g.ts + INTERVAL 2 SECOND
