-- uses: sound_ticks
SELECT t.exchange, t.symbol, ts_trade_ms, price, qty, if(is_buyer_maker, -1, 1) AS side,
       if(ts_trade_ms - ts_recv_ms <= 5000, bid_px, NULL) AS bid,
       if(ts_trade_ms - ts_recv_ms <= 5000, ask_px, NULL) AS ask,
       if(ts_trade_ms - ts_recv_ms <= 5000, ts_trade_ms - ts_recv_ms, NULL) AS quote_age_ms,
       2 * side * (price - (bid + ask) / 2) / mid * 1e4 AS effective_spread_bps
FROM trade_ticks AS t
ASOF LEFT JOIN sound_ticks AS q
    ON q.exchange = t.exchange AND q.symbol = t.symbol AND ts_recv_ms <= ts_trade_ms
