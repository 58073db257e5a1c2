-- Each logged score once, with a missing probability as 0.
SELECT *, greatest(p_up, p_down) AS confidence, if(p_up >= p_down, 1, -1) AS side
FROM (
    SELECT DISTINCT exchange, symbol, ts, coalesce(p_up, 0) AS p_up, coalesce(p_down, 0) AS p_down
    FROM signal_scores
)
