-- uses: maker_samples, opinions
SELECT exchange, symbol, ts, side, side = dir_2s AS is_hit, 1e4 * ret_2s * side AS gross_bps,
       gross_bps - (5 + 0.5 * spread_bps) AS one_way_net_bps,
       gross_bps - (0.5 * spread_bps + 0.5 * exit_spread_bps + 10) AS round_trip_net_bps,
       gross_bps - (0.5 * exit_spread_bps + 6) AS maker_net_bps
FROM maker_samples JOIN opinions USING (exchange, symbol, ts)
WHERE confidence >= 6e-1
