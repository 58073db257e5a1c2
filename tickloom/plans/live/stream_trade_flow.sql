-- uses: ingest_agg_trades
SELECT exchange, symbol, epoch_ms((ts_trade_ms - 1) // 200 * 200) AS ts, count(*) AS n_trades,
       sum(if(is_buyer_maker, notional_usdt, 0)) AS hit_bid_notional,
       sum(if(is_buyer_maker, 0, notional_usdt)) AS hit_ask_notional
FROM ingest_agg_trades
GROUP BY ALL
