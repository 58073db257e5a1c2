-- uses: stream_tob_bars, stream_trade_flow
SELECT exchange, symbol, ts, mid, coalesce(spread_bps, 0) AS spread_bps, imb,
       coalesce(n_trades, 0) AS n_trades, coalesce(COLUMNS('^hit_.*'), 0)
FROM stream_tob_bars
LEFT JOIN stream_trade_flow USING (exchange, symbol, ts)
