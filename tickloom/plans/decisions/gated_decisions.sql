-- uses: tob_trade_features, opinions
SELECT exchange, symbol, ts, coalesce(p_up, 0) AS p_up, coalesce(p_down, 0) AS p_down,
       if(confidence >= 6e-1, side, 0) AS signal,
       if(abs((microprice - mid) / nullif(mid, 0) * 1e4) >= 1e-2, signal, 0) AS after_edge,
       CASE WHEN after_edge = 1 AND hit_bid_notional_fwd2s < 50 THEN 0
            WHEN after_edge = -1 AND hit_ask_notional_fwd2s < 50 THEN 0
            ELSE after_edge
       END AS after_fill
FROM tob_trade_features
LEFT JOIN opinions USING (exchange, symbol, ts)
