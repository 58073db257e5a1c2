SELECT exchange, symbol, epoch_ms((ts_trade_ms - 1) // 60000 * 60000) AS ts,
       first(price ORDER BY ts_trade_ms, ts_event_ms, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY ts_trade_ms, ts_event_ms, price) AS close,
       count(*) AS n_trades, sum(qty) AS volume, sum(notional_usdt) / nullif(sum(qty), 0) AS vwap,
       sum(if(is_buyer_maker, notional_usdt, 0)) AS hit_bid_notional,
       sum(if(is_buyer_maker, 0, notional_usdt)) AS hit_ask_notional
FROM trade_ticks
GROUP BY ALL
