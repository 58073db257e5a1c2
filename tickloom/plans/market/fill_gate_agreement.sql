-- uses: tob_trade_features, clock_time_fill_proxy
SELECT exchange, symbol, side, fill_usdt, count(*) AS n_bars,
       count(*) FILTER (by_rows >= fill_usdt AND by_clock >= fill_usdt) AS n_both,
       count(*) FILTER (by_rows >= fill_usdt AND by_clock < fill_usdt) AS n_gate_only,
       count(*) FILTER (by_rows < fill_usdt AND by_clock >= fill_usdt) AS n_clock_only
FROM (
    SELECT *, unnest([25, 50, 100]) AS fill_usdt
    FROM (
        SELECT exchange, symbol, unnest(['bid', 'ask']) AS side,
               unnest([hit_bid_notional_fwd2s, hit_ask_notional_fwd2s]) AS by_rows,
               unnest([bid_notional, ask_notional]) + 1e-6 AS by_clock
        FROM tob_trade_features JOIN clock_time_fill_proxy USING (exchange, symbol, ts)
    )
)
GROUP BY ALL
