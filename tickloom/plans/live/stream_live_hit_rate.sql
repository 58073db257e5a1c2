-- uses: tob_features, opinions
SELECT exchange, symbol, date_trunc('minute', ts) AS minute_start, count(*) AS n_signals,
       count(gross) AS n_settled, count(*) FILTER (gross > 0) AS n_hits, avg(gross) AS avg_gross_bps
FROM (
    SELECT s.exchange, s.symbol, s.ts,
           CASE WHEN closing.ts > s.ts AND opening.mid > 0 AND closing.mid > 0
                THEN 1e4 * (closing.mid / opening.mid - 1) * side
           END AS gross
    FROM opinions AS s
    LEFT JOIN tob_features AS opening USING (exchange, symbol, ts)
    ASOF LEFT JOIN tob_features AS closing
        ON closing.exchange = s.exchange AND closing.symbol = s.symbol
        AND closing.ts <= s.ts + INTERVAL 2 SECOND
    WHERE confidence >= 6e-1
)
GROUP BY ALL
