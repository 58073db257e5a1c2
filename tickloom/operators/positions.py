"""Select non-overlapping trades so that each series has at most one open position.

Whether a trade is taken depends on all earlier trades, but no task processes a whole series. The
only state that affects a time block's selection is how many of its leading trades are blocked by
an open position, and that count is small. Each block is therefore evaluated for every possible
count, the state is propagated through one summary row per block, and each block then selects its
trades using its actual initial state.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_div
from tickloom.operators.ordered import TICK_BLOCK_MS, OrderedFrame
from tickloom.settings import SERIES, BarSpec
from tickloom.sources.workspace import materialize

_BLOCK_STATE_SCHEMA = (
    "exchange string, symbol string, block bigint, blocked bigint, taken_before bigint"
)


def select_non_overlapping_trades(
    results: DataFrame, spec: BarSpec = BarSpec(), block_ms: int = TICK_BLOCK_MS
) -> DataFrame:
    """Greedily select trades at least one horizon apart, starting with each series' first trade.

    ``results`` must have ``side`` and ``net_bps``, and at most one row per bar. ``skipped`` counts
    the trades blocked during each selected trade's holding period.
    """

    def count_blocked(frame: DataFrame, window: WindowSpec) -> DataFrame:
        holding_window = window.rangeBetween(1, spec.horizon_ms - 1)
        return frame.withColumn("skipped", F.count("*").over(holding_window))

    ordered = OrderedFrame.by_time(results, block_ms=block_ms)
    with_skip_counts = ordered.over_clock(
        count_blocked, ahead_ms=spec.horizon_ms
    ).rows()
    trade = F.struct("ts", "side", "net_bps", "skipped")
    blocks = materialize(
        with_skip_counts.groupBy(
            *SERIES, floor_div(F.unix_millis("ts"), block_ms).alias("block")
        ).agg(F.sort_array(F.collect_list(trade)).alias("trades"))
    )

    max_blocked = (spec.horizon_ms - 1) // spec.width_ms
    outcomes = F.transform(F.sequence(F.lit(0), F.lit(max_blocked)), _summarize_block)
    block_states = (
        blocks.select(*SERIES, "block", outcomes.alias("outcomes"))
        .groupBy(*SERIES)
        .applyInPandas(_propagate_block_state, _BLOCK_STATE_SCHEMA)
    )
    taken_trades = blocks.join(block_states, [*SERIES, "block"]).select(
        *SERIES,
        "taken_before",
        F.posexplode(_collect_taken_trades(F.col("blocked"))).alias(
            "position", "trade"
        ),
    )
    return taken_trades.select(
        *SERIES,
        "trade.ts",
        (F.col("taken_before") + F.col("position") + 1).alias("trade_no"),
        "trade.side",
        "trade.net_bps",
        "trade.skipped",
    )


def _fold_block_trades(blocked: Column, initial_value: Column, merge) -> Column:
    """Fold over a block's trades, accumulating those that are not blocked into ``taken``."""

    def make_state(remaining_blocked: Column, taken: Column) -> Column:
        return F.struct(
            remaining_blocked.cast("long").alias("blocked"), taken.alias("taken")
        )

    def update_state(acc: Column, trade: Column) -> Column:
        skipped_state = make_state(acc["blocked"] - 1, acc["taken"])
        taken_state = make_state(trade["skipped"], merge(acc["taken"], trade))
        return F.when(acc["blocked"] > 0, skipped_state).otherwise(taken_state)

    return F.aggregate("trades", make_state(blocked, initial_value), update_state)


def _summarize_block(blocked: Column) -> Column:
    return _fold_block_trades(blocked, F.lit(0), lambda count, _: count + 1)


def _collect_taken_trades(blocked: Column) -> Column:
    return _fold_block_trades(blocked, F.slice("trades", 1, 0), F.array_append)["taken"]


def _propagate_block_state(summaries: pd.DataFrame) -> pd.DataFrame:
    summaries = summaries.sort_values("block")
    blocked, taken_before = [0], [0]
    for outcomes in summaries.pop("outcomes"):
        outcome = outcomes[blocked[-1]]
        blocked.append(outcome["blocked"])
        taken_before.append(taken_before[-1] + outcome["taken"])
    return summaries.assign(blocked=blocked[:-1], taken_before=taken_before[:-1])
