-- uses: tob_features
WITH kept AS (SELECT exchange, symbol, ts, mid FROM tob_features WHERE 0 < bid AND bid <= ask),
paths AS (
    SELECT a.exchange, a.symbol, a.ts, b.ts AS later, (b.mid / a.mid - 1) * 1e4 AS move
    FROM kept AS a JOIN kept AS b USING (exchange, symbol)
    WHERE b.ts > a.ts AND b.ts <= a.ts + INTERVAL 30 SECOND
),
exits AS (
    SELECT exchange, symbol, ts,
           CASE WHEN move >= 10 THEN 1 WHEN move <= -10 THEN -1
                WHEN later >= ts + INTERVAL 25 SECOND THEN 0
           END AS label,
           later AS exit_ts, move AS move_bps
    FROM paths
    WINDOW path AS (PARTITION BY exchange, symbol, ts)
    QUALIFY later = coalesce(min(later) FILTER (abs(move) >= 10) OVER path, max(later) OVER path)
),
held AS (
    SELECT exchange, symbol, ts, 1 / count(*) OVER (PARTITION BY exchange, symbol, later) AS part
    FROM paths JOIN exits USING (exchange, symbol, ts)
    WHERE label IS NOT NULL AND later <= exit_ts
)
SELECT exchange, symbol, ts, label, exit_ts, move_bps, avg(part) AS uniqueness
FROM kept LEFT JOIN exits USING (exchange, symbol, ts) LEFT JOIN held USING (exchange, symbol, ts)
GROUP BY ALL
