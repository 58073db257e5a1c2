"""Normalize quotes from different recorders to a common schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tickloom.functions import parsing
from tickloom.functions.clock import assume_utc, ceil_div
from tickloom.settings import SERIES

# Source column names for each normalized column, in priority order.
COLUMN_ALIASES = {
    "ts": (
        "ts",
        "ts_ms",
        "ts_recv_ms",
        "timestamp_ms",
        "event_time_ms",
        "event_ms",
        "e",
        "t",
        "time_ms",
        "event_time",
        "timestamp",
        "time",
        "recv_ts_ms",
        "ws_ts_ms",
        "ts_ns",
        "timestamp_ns",
    ),
    "u": ("u",),
    "bid": ("bid", "best_bid", "b", "bid_px"),
    "ask": ("ask", "best_ask", "a", "ask_px"),
    "bid_qty": ("bid_qty", "bq", "bid_size", "best_bid_qty", "bidsz", "bid_sz"),
    "ask_qty": ("ask_qty", "aq", "ask_size", "best_ask_qty", "asksz", "ask_sz"),
}
_REQUIRED_COLUMNS = ("ts", "bid", "ask")


def normalize_quotes(
    raw_quotes: DataFrame, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Return ``exchange, symbol, ts, u, bid, ask, bid_qty, ask_qty`` and any ``extra_columns``.

    Each column is read from its first matching alias, ignoring case. Unparseable strings become
    null. A missing size column defaults to 0 and a missing update id to null; a missing time, bid
    or ask column raises ``ValueError``.
    """
    resolved = resolve_aliases(raw_quotes)
    update_id = F.col(resolved["u"].name) if "u" in resolved else F.lit(None)
    numeric_columns = [
        (_as_double(resolved[name]) if name in resolved else F.lit(0.0)).alias(name)
        for name in ("bid", "ask", "bid_qty", "ask_qty")
    ]
    return raw_quotes.select(
        *SERIES,
        as_timestamp(resolved["ts"]).alias("ts"),
        update_id.try_cast("long").alias("u"),
        *numeric_columns,
        *extra_columns,
    )


def filter_time_range(raw_quotes: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Filter to ``[start_ms, end_ms)``, with predicate pushdown for integer time columns."""
    field = resolve_aliases(raw_quotes)["ts"]
    if isinstance(field.dataType, IntegralType):
        time = F.col(field.name)
        units_per_ms = 1_000_000 if _is_nanosecond_field(field) else 1
    else:
        time = F.unix_millis(as_timestamp(field))
        units_per_ms = 1
    return raw_quotes.filter(
        (time >= start_ms * units_per_ms) & (time < end_ms * units_per_ms)
    )


def as_timestamp(field: StructField) -> Column:
    """Convert a time column of any supported type to a timestamp.

    Nanoseconds are rounded up to microseconds, which keeps a tick in its right-closed bucket.
    """
    column = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        return column
    if isinstance(field.dataType, TimestampNTZType):
        return assume_utc(column)
    if isinstance(field.dataType, StringType):
        return parsing.parse_utc_timestamp(column)
    if _is_nanosecond_field(field):
        return F.timestamp_micros(ceil_div(column.cast("long"), 1000))
    return F.timestamp_millis(column.cast("long"))


def resolve_aliases(raw_quotes: DataFrame) -> dict[str, StructField]:
    """Map each normalized column name to the source field of its first matching alias."""
    fields = {field.name.lower(): field for field in raw_quotes.schema}
    resolved = {}
    for target, aliases in COLUMN_ALIASES.items():
        matches = [fields[alias] for alias in aliases if alias in fields]
        if matches:
            resolved[target] = matches[0]
        elif target in _REQUIRED_COLUMNS:
            raise ValueError(
                f"no {target} column: expected one of {list(aliases)}, found {raw_quotes.columns}"
            )
    return resolved


def _is_nanosecond_field(field: StructField) -> bool:
    return field.name.lower().endswith("_ns")


def _as_double(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return parsing.finite_number(column)
    return column.cast("double")
