SELECT *, lag(u) OVER series AS prev_u, lag(ts_event_ms) OVER series AS prev_event_ms,
       pu - prev_u - 1 AS missing_ids, if(missing_ids > 0, 'gap', 'overlap') AS kind
FROM (SELECT DISTINCT exchange, symbol, ts_event_ms, u, pu FROM depth_levels)
WHERE u IS NOT NULL AND pu IS NOT NULL
WINDOW series AS (PARTITION BY exchange, symbol ORDER BY ts_event_ms, u, pu)
QUALIFY missing_ids <> 0
