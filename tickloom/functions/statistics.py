"""Predicates, aggregates and ntile helpers that handle constant, small or empty input."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.clock import truncating_div


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all of the columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def share(condition: Column) -> Column:
    """Return the fraction of rows matching ``condition``."""
    return F.avg(condition.cast("double"))


def is_non_constant(value: Column | str) -> Column:
    """Check that a group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), corr)


def ntile_start(tile: Column | int, n_rows: Column, n_tiles: int) -> Column:
    """Return the first row position of the 1-based ``tile`` among ``n_tiles`` near-equal tiles.

    The first ``n_rows % n_tiles`` tiles get one extra row. Tile ``n_tiles + 1`` starts at ``n_rows``.
    """
    n_preceding = F.lit(tile - 1)
    return n_preceding * truncating_div(n_rows, n_tiles) + F.least(
        n_preceding, n_rows % n_tiles
    )


def ntile_of_position(position: Column, n_rows: Column, n_tiles: int) -> Column:
    """Return the tile containing the 0-based ``position``, like ``ntile`` but without a window."""
    base_size = truncating_div(n_rows, n_tiles)
    large_tile_index = truncating_div(position, base_size + 1)
    small_tile_index = truncating_div(
        position - n_rows % n_tiles, F.greatest(base_size, F.lit(1))
    )
    return F.greatest(large_tile_index, small_tile_index).cast("int") + 1
