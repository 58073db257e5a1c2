-- Metrics per cell and fold of the relation decided: samples with a cell, whether they trade in
-- it, their side, label, gross result and cost.
SELECT exchange, symbol, n_samples, thr, edge, fill_usdt, fold,
       count(*) AS n_rows, count(*) FILTER (trades) AS n_trades,
       avg((side = label)::INT) FILTER (trades) AS hit, n_trades / n_rows AS trade_rate,
       if(n_trades = 0, 0, avg(gross) FILTER (trades)) AS avg_gross_bps,
       if(n_trades = 0, 0, avg(gross - cost) FILTER (trades)) AS avg_net_bps,
       coalesce(sum(gross - cost) FILTER (trades), 0) AS total_net_bps
FROM decided
WHERE n_train > 0
GROUP BY 1, 2, 3, 4, 5, 6, 7
