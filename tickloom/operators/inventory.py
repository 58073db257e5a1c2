"""Simulate a taker account per series, subject to a position limit.

Whether a signal is executed depends on all earlier signals, but no task processes a whole series.
Any sequence of signals maps a position ``p`` to ``p + shift``, clamped between the results for the
minimum and maximum starting positions. These *position updates* compose, so they are computed with
a prefix scan within each time block, followed by a scan over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import prices, trading
from tickloom.functions.clock import floor_div
from tickloom.operators.execution import filter_valid_quotes
from tickloom.operators.ordered import (
    BAR_BLOCK_MS,
    OrderedFrame,
    RunningAggregate,
    running_sum,
)
from tickloom.settings import SERIES, SIGNAL_THRESHOLD, Fees
from tickloom.sources.workspace import materialize

_UPDATE_COLUMNS = ("shift", "low", "high")
_PRIOR_UPDATE_COLUMNS = tuple(f"earlier_{name}" for name in _UPDATE_COLUMNS)


def simulate_taker_account(
    scored_bars: DataFrame,
    threshold: float = SIGNAL_THRESHOLD,
    lot_usdt: float = 50.0,
    max_lots: int = 5,
    fees: Fees = Fees(),
    block_ms: int = BAR_BLOCK_MS,
) -> DataFrame:
    """Return position, cash and equity after each confident signal on a bar with a valid quote.

    Each signal buys one lot at the ask or sells one at the bid, unless the absolute position would
    exceed ``max_lots``. The lot size is ``lot_usdt`` divided by the mid at the series' first
    signal. Equity is marked to the mid.
    """
    side = F.col("side")
    price = F.col("price")
    executed = F.col("executed")
    bars_with_side = filter_valid_quotes(scored_bars).withColumn(
        "side", trading.signal(threshold)
    )
    fill_price = F.when(side == 1, F.col("ask")).otherwise(F.col("bid")).alias("price")
    # Pass timestamps as integers, because Arrow would attach the session time zone to them.
    ts_micros = F.unix_micros("ts").alias("ts")
    signals = bars_with_side.filter(side != 0).select(
        *SERIES, ts_micros, side, fill_price, "mid"
    )
    positions = _with_positions(signals, max_lots, block_ms).withColumn(
        "ts", F.timestamp_micros("ts")
    )

    fee = F.when(executed, price * fees.taker_bps / prices.BPS).otherwise(0.0)
    aggregates = {
        "spent": running_sum(F.when(executed, side * price + fee)),
        "opening": RunningAggregate(F.struct("ts", "mid"), F.min, F.least),
    }
    lot_size = lot_usdt / F.col("opening.mid")
    cash = -lot_size * F.col("spent")
    accounts = (
        OrderedFrame.by_time(positions, block_ms=block_ms).running(aggregates).rows()
    )
    return accounts.select(
        *SERIES,
        "ts",
        side,
        price,
        executed,
        "position",
        (lot_size * fee).alias("fee_usdt"),
        cash.alias("cash_usdt"),
        (cash + F.col("position") * lot_size * F.col("mid")).alias("equity_usdt"),
    )


def _with_positions(signals: DataFrame, max_lots: int, block_ms: int) -> DataFrame:
    """Add ``executed`` and the ``position`` after each signal. ``ts`` is in microseconds."""
    side = F.col("side")
    block_keys = [*SERIES, "block"]
    updates = signals.withColumn(
        "block", floor_div(F.col("ts"), 1000 * block_ms)
    ).withColumns({"shift": side, "low": F.lit(-max_lots), "high": F.lit(max_lots)})
    row_prefixes = materialize(_with_prior_updates(updates, block_keys, "ts", max_lots))
    low, high = (
        _apply_position_update(
            _apply_position_update(F.lit(bound), _PRIOR_UPDATE_COLUMNS), _UPDATE_COLUMNS
        )
        for bound in (-max_lots, max_lots)
    )
    block_updates = row_prefixes.groupBy(*block_keys).agg(
        F.sum(side).alias("shift"),
        F.max_by(low, "ts").alias("low"),
        F.max_by(high, "ts").alias("high"),
    )
    block_prefixes = _with_prior_updates(block_updates, SERIES, "block", max_lots)
    start_positions = materialize(
        block_prefixes.select(
            *block_keys,
            _apply_position_update(F.lit(0), _PRIOR_UPDATE_COLUMNS).alias("start"),
        )
    )
    position_before = _apply_position_update(F.col("start"), _PRIOR_UPDATE_COLUMNS)
    position_after = _apply_position_update(position_before, _UPDATE_COLUMNS).cast(
        "int"
    )
    return row_prefixes.join(start_positions, block_keys).select(
        *signals.columns,
        (position_after != position_before).alias("executed"),
        position_after.alias("position"),
    )


def _apply_position_update(position: Column, update_columns: Sequence[str]) -> Column:
    shift, low, high = map(F.col, update_columns)
    return F.least(F.greatest(position + shift, low), high)


def _with_prior_updates(
    updates: DataFrame, keys: Sequence[str], order_column: str, max_lots: int
) -> DataFrame:
    """Add the composed position update of all preceding rows with the same ``keys``."""

    def compose_updates(
        first: tuple[int, ...], second: tuple[int, ...]
    ) -> tuple[int, ...]:
        shift, low, high = second
        return first[0] + shift, *(
            min(max(bound + shift, low), high) for bound in first[1:]
        )

    def scan_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(order_column)
        row_updates = zip(*(group[name][:-1].to_pylist() for name in _UPDATE_COLUMNS))
        prior_updates = zip(
            *accumulate(row_updates, compose_updates, initial=(0, -max_lots, max_lots))
        )
        return pa.table(
            [*group.columns, *map(pa.array, prior_updates)],
            [*group.column_names, *_PRIOR_UPDATE_COLUMNS],
        )

    fields = [
        updates.schema.toNullable().toDDL(),
        *(f"{name} bigint" for name in _PRIOR_UPDATE_COLUMNS),
    ]
    return updates.groupBy(*keys).applyInArrow(scan_group, ", ".join(fields))
