"""Price, spread and return expressions. Division by zero yields null, and nulls propagate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BPS = 1e4

# Added to the total size so that an empty book has an imbalance of 0 instead of null.
SIZE_EPSILON = 1e-9


def mid(bid: Column, ask: Column) -> Column:
    """Return the midpoint of the bid and ask."""
    return (bid + ask) / 2.0


def spread_bps(bid: Column, ask: Column) -> Column:
    """Return the spread in basis points of the mid price; negative for a crossed quote."""
    return F.try_divide(ask - bid, mid(bid, ask)) * BPS


def imbalance(bid_qty: Column, ask_qty: Column) -> Column:
    """Return the order book imbalance, from -1 (ask size only) to 1 (bid size only)."""
    return F.try_divide(bid_qty - ask_qty, bid_qty + ask_qty + SIZE_EPSILON)


def microprice(bid: Column, ask: Column, bid_qty: Column, ask_qty: Column) -> Column:
    """Return the size-weighted mid price, which is closer to the side with less size."""
    return F.try_divide(ask * bid_qty + bid * ask_qty, bid_qty + ask_qty + SIZE_EPSILON)


def is_valid_quote(bid: Column, ask: Column) -> Column:
    """Check that a quote has positive prices and is not crossed."""
    return (bid > 0) & (bid <= ask)


def simple_return(end_price: Column, start_price: Column) -> Column:
    """Return ``end_price / start_price - 1``."""
    return F.try_divide(end_price, start_price) - 1.0


def relative_change(value: Column, baseline: Column) -> Column:
    """Return ``(value - baseline) / baseline``, which equals `simple_return` up to rounding error."""
    return F.try_divide(value - baseline, baseline)


def micro_edge_bps() -> Column:
    """Return the deviation of a bar's microprice from its mid price, in basis points."""
    return relative_change(F.col("microprice"), F.col("mid")) * BPS


def direction(change: Column) -> Column:
    """Return 1 for a positive change, -1 for a negative one, and 0 for zero or null."""
    return F.when(change > 0, 1).when(change < 0, -1).otherwise(0)


def clip_symmetric(value: Column, bound: float) -> Column:
    """Clip ``value`` to ``[-bound, bound]``."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def replace_outlier(
    value: Column, magnitude: Column, bound: float, replacement: float
) -> Column:
    """Replace ``value`` with ``replacement`` where ``magnitude`` is outside ``[-bound, bound]``."""
    return F.when(F.abs(magnitude) > bound, replacement).otherwise(value)
