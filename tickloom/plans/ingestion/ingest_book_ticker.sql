-- uses: ticker_messages
SELECT ts_recv_ms, exchange, symbol, u, bid_px, bid_sz, ask_px, ask_sz,
       strftime(epoch_ms(ts_recv_ms), '%Y-%m-%d') AS date,
       strftime(epoch_ms(ts_recv_ms), '%H') AS hour
FROM ticker_messages
WHERE accepted
