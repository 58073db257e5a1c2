-- uses: trade_messages
SELECT ts_event_ms, ts_trade_ms, price, qty, is_buyer_maker, price * qty AS notional_usdt,
       exchange, symbol,
       strftime(epoch_ms(ts_event_ms), '%Y-%m-%d') AS date,
       strftime(epoch_ms(ts_event_ms), '%H') AS hour
FROM trade_messages
WHERE accepted
