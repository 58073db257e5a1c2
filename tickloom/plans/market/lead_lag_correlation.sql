-- uses: sound_ticks
WITH leader AS (
    SELECT exchange, symbol FROM tob_ticks
    GROUP BY ALL ORDER BY count(*) DESC, exchange, symbol LIMIT 1
),
mids AS (
    SELECT exchange, symbol, (ts_recv_ms + 999) // 1000 AS t, arg_max(mid, ts_recv_ms) AS mid
    FROM sound_ticks
    GROUP BY ALL
),
moves AS (
    SELECT m.exchange, m.symbol, m.t, m.mid / earlier.mid - 1 AS ret
    FROM mids AS m
    JOIN mids AS earlier
        ON earlier.exchange = m.exchange AND earlier.symbol = m.symbol AND earlier.t = m.t - 1
)
SELECT other.exchange, other.symbol, lag_s, count(*) AS n_pairs,
       nullif(corr(other.ret, led.ret), 'NaN') AS corr
FROM (
    SELECT *, unnest(range(-3, 4))::INT AS lag_s
    FROM moves ANTI JOIN leader USING (exchange, symbol)
) AS other
JOIN (SELECT * FROM moves SEMI JOIN leader USING (exchange, symbol)) AS led
    ON led.t = other.t - lag_s
GROUP BY ALL
