-- uses: opinions, sound_ticks
WITH quoted AS (
    SELECT s.exchange, s.symbol, ts, side, delay_ms, mid,
           (ask_px - bid_px) / mid * 1e4 AS spread_bps
    FROM (SELECT *, unnest([0, 50, 200, 500, 1000, 2000]) AS delay_ms FROM opinions) AS s
    ASOF JOIN sound_ticks AS q
        ON q.exchange = s.exchange AND q.symbol = s.symbol AND ts_recv_ms <= epoch_ms(ts) + delay_ms
    WHERE confidence >= 6e-1 AND epoch_ms(ts) + delay_ms - ts_recv_ms <= 5000
    QUALIFY count(*) OVER (PARTITION BY s.exchange, s.symbol, ts) = 6
),
trades AS (
    SELECT exchange, symbol, opening.delay_ms,
           1e4 * (closing.mid / opening.mid - 1) * side AS gross,
           (opening.spread_bps + closing.spread_bps) / 2 + 10 AS cost
    FROM quoted AS opening JOIN quoted AS closing USING (exchange, symbol, ts, side)
    WHERE opening.delay_ms < 2000 AND closing.delay_ms = 2000
)
SELECT exchange, symbol, delay_ms, count(*) AS n_trades, avg((gross > 0)::INT) AS hit,
       avg(gross) AS avg_gross_bps, avg(gross - cost) AS avg_net_bps
FROM trades
GROUP BY ALL
