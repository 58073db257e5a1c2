"""Explicit input schemas. Any extra columns in a file are ignored."""

# One row per received message: the collector's receive time, the subscription and the raw payload.
FEED = "ts_recv_ms bigint, exchange string, symbol string, value string"

QUOTE_TICKS = (
    "ts_recv_ms bigint, exchange string, symbol string, u bigint, "
    "bid_px double, bid_sz double, ask_px double, ask_sz double"
)

TRADE_TICKS = (
    "ts_event_ms bigint, ts_trade_ms bigint, price double, qty double, "
    "is_buyer_maker boolean, notional_usdt double, exchange string, symbol string"
)

# ``u`` and ``pu`` are the last and the first update id of the level's message.
DEPTH_LEVELS = (
    "ts_event_ms bigint, exchange string, symbol string, side string, "
    "price double, size double, u bigint, pu bigint"
)

# ``ts`` is the end time of the scored bar, in UTC.
SIGNAL_SCORES = (
    "ts timestamp_ntz, exchange string, symbol string, p_up double, p_down double"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of one of these flat DDL schemas."""
    return [column.split()[0] for column in schema.split(",")]
