-- uses: sound_ticks
SELECT exchange, symbol, is_buyer_maker, horizon_s, count(*) AS n_trades,
       count(markout) AS n_marked,
       avg(markout) AS avg_markout_bps,
       sum(markout * notional_usdt) / sum(notional_usdt) FILTER (markout IS NOT NULL)
           AS weighted_markout_bps
FROM (
    SELECT t.*,
           CASE WHEN ts_trade_ms + 1000 * horizon_s - ts_recv_ms <= 5000
                     AND price > 0 AND notional_usdt > 0
                THEN if(is_buyer_maker, 1, -1) * (mid - price) / price * 1e4
           END AS markout
    FROM (SELECT *, unnest([1, 5, 30]) AS horizon_s FROM trade_ticks) AS t
    ASOF LEFT JOIN sound_ticks AS q
        ON q.exchange = t.exchange AND q.symbol = t.symbol
        AND ts_recv_ms <= ts_trade_ms + 1000 * horizon_s
)
GROUP BY ALL
