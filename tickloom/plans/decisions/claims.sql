-- uses: taker_samples
SELECT *
FROM (
    SELECT exchange, symbol, unnest(['up', 'down']) AS side, unnest([p_up, p_down]) AS p,
           unnest([dir_2s = 1, dir_2s = -1])::INT AS outcome
    FROM taker_samples JOIN (SELECT DISTINCT * FROM signal_scores) USING (exchange, symbol, ts)
)
WHERE p IS NOT NULL
