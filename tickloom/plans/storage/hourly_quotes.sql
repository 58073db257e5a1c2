-- The stored quote ticks under the normalized column names.
SELECT exchange, symbol, epoch_ms(ts_recv_ms) AS ts, u,
       bid_px AS bid, ask_px AS ask, bid_sz AS bid_qty, ask_sz AS ask_qty
FROM tob_ticks
