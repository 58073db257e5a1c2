-- uses: tob_features
WITH spans AS (
    SELECT *, epoch_ms(lead(ts, 10) OVER (PARTITION BY exchange, symbol ORDER BY ts)) - epoch_ms(ts)
                  AS span
    FROM tob_features
)
SELECT s.exchange, s.symbol, s.date, count(*) AS n_bars,
       count(*) FILTER (s.dir_2s = 1) AS n_up, count(*) FILTER (s.dir_2s = 0) AS n_flat,
       count(*) FILTER (s.dir_2s = -1) AS n_down, count(*) FILTER (span = 2000) AS n_on_time,
       list(span ORDER BY span)[(count(*) + 1) // 2] AS median_span_ms, max(span) AS max_span_ms,
       count(*) FILTER (sign(later.mid / s.mid - 1) <> s.dir_2s) AS n_disagree
FROM spans AS s
ASOF JOIN tob_features AS later
    ON later.exchange = s.exchange AND later.symbol = s.symbol
    AND later.ts <= s.ts + INTERVAL 2 SECOND
WHERE s.ret_2s IS NOT NULL
GROUP BY 1, 2, 3
