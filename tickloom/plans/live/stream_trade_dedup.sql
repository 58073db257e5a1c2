-- uses: trade_messages
SELECT DISTINCT exchange, symbol, trade_id, ts_event_ms, ts_trade_ms, price, qty, is_buyer_maker,
       price * qty AS notional_usdt
FROM trade_messages
WHERE accepted
