-- Bars and labels of the relation bar_input: normalized quotes with a part, which keeps groups of
-- rows apart, a bar width in milliseconds and a horizon in seconds.
WITH last_ticks AS (
    SELECT part, exchange, symbol, bid, ask, bid_qty, ask_qty,
           make_timestamp((epoch_us(ts) + width * 1000 - 1) // (width * 1000) * width * 1000)
               AS bar,
           greatest(1, 1000 // width) AS near, greatest(1, 1000 // width * horizon) AS far
    FROM bar_input
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY part, exchange, symbol, bar
        ORDER BY ts DESC, u DESC NULLS LAST, bid DESC NULLS LAST, ask DESC NULLS LAST,
                 bid_qty DESC NULLS LAST, ask_qty DESC NULLS LAST
    ) = 1
)
SELECT part, exchange, symbol, bar AS ts, bid, ask, bid_qty, ask_qty,
       (bid + ask) / 2 AS mid,
       (ask - bid) / nullif(mid, 0) * 1e4 AS spread_bps,
       (bid_qty - ask_qty) / nullif(bid_qty + ask_qty + 1e-9, 0) AS imb,
       (ask * bid_qty + bid * ask_qty) / nullif(bid_qty + ask_qty + 1e-9, 0) AS microprice,
       lead(mid, near) OVER series / nullif(mid, 0) - 1 AS ret_1s,
       coalesce(sign(ret_1s), 0)::INT AS dir_1s,
       lead(mid, far) OVER series / nullif(mid, 0) - 1 AS ret_far,
       coalesce(sign(ret_far), 0)::INT AS dir_far,
       strftime(bar, '%Y-%m-%d') AS date
FROM last_ticks
WINDOW series AS (PARTITION BY part, exchange, symbol ORDER BY bar)
