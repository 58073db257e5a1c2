"""Reconstruct order books from level updates without replaying a whole series in one task.

Each update gives a level a *lifetime*: the validity interval, in seconds, until its next update or
until a sequence gap resets the book. The book at a given second is the set of lifetimes that cover
it. To find the top levels without expanding every level to every second, time is split into
*blocks* of several minutes. The blocks that a lifetime fully covers are decomposed into aligned
*spans* of 1, 8, 64, ... blocks, and only the top levels of each span are kept. A block then needs
only the top levels of its enclosing spans and the lifetimes that start or stop within it. The
result is exact, and the cost scales with updates plus seconds rather than their product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions import prices
from tickloom.functions.clock import DAY_MS, SECOND_MS, ceil_div, floor_div
from tickloom.operators.depth import when_side, with_previous_message
from tickloom.operators.frames import cogroup_by_keys
from tickloom.operators.ordered import OrderedFrame, forward_fill, running_max
from tickloom.settings import SERIES
from tickloom.sources.workspace import materialize

# Level updates compress so well that tasks sized by shuffle bytes would each sort millions of rows.
TASK_CHANGES = 300_000

_BOOK_SIDE_KEY = (*SERIES, "side")
_QUOTE_COLUMNS = (*_BOOK_SIDE_KEY, "price", "size")
_BLOCK_SECONDS = 1024
_FAN_OUT = 8
_SPAN_SECONDS = tuple(_BLOCK_SECONDS * _FAN_OUT**tier for tier in range(4))

# Number of lifetimes compared with a block's seconds in one vectorized step.
_LIFETIMES_PER_CHUNK = 256


def build_book_snapshots(levels: DataFrame, depth: int = 10) -> DataFrame:
    """Return the top ``depth`` levels per side at the end of every second that has a message.

    Messages are applied in order of event time and update ids. A sequence gap clears the book
    before the next message is applied. Rows without update ids are ignored.
    """
    parallelism = levels.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, math.ceil(levels.count() / TASK_CHANGES))
    seconds = _get_active_seconds(levels, n_tasks)
    lifetimes = materialize(
        _compute_level_lifetimes(levels, _with_book_end(seconds), n_tasks)
    )
    block_keys = ["block", *SERIES]
    block_id = floor_div(F.col("second"), _BLOCK_SECONDS).alias("block")
    snapshot_times = seconds.select(block_id, *SERIES, "second")
    candidates = _select_candidate_levels(
        lifetimes, snapshot_times.select(*block_keys).distinct(), depth
    )

    def build_block_snapshots(quotes: pa.Table, block_times: pa.Table) -> pa.Table:
        quotes = quotes.sort_by("remoteness")
        times = np.sort(block_times["second"].to_numpy())
        starts = quotes["start"].to_numpy()
        stops = quotes["stop"].to_numpy()
        top_levels = [np.empty((3, 0), np.int64)]
        for side in quotes["side"].unique():
            row_indices = np.flatnonzero(
                pc.is_in(quotes["side"], pa.array([side], side.type)).to_numpy()
            )
            top_levels += _iter_top_levels(row_indices, starts, stops, times, depth)
        row_idx, second, level = np.hstack(top_levels)
        selected = (
            quotes.select(_QUOTE_COLUMNS)
            .take(row_idx)
            .append_column("second", pa.array(second))
        )
        return selected.append_column("level", pa.array(level, pa.int32()))

    schema = StructType(list(candidates.select(*_QUOTE_COLUMNS).schema))
    schema = schema.add("second", "long").add("level", "integer")
    books = cogroup_by_keys(
        candidates, snapshot_times, block_keys, n_tasks
    ).applyInArrow(build_block_snapshots, schema)
    ts = F.timestamp_seconds("second").alias("ts")
    return books.select(*SERIES, ts, "side", "level", "price", "size")


def compute_depth_pressure(
    snapshots: DataFrame, depths: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute mid, spread, depth imbalance and slope (size per basis point) for two-sided books."""
    price, size = F.col("price"), F.col("size")

    def cumulative_size(side: str, depth: int) -> Column:
        return F.sum(when_side(side, F.when(F.col("level") <= depth, size)))

    def slope(side: str) -> Column:
        price_range = F.max(when_side(side, price)) - F.min(when_side(side, price))
        return F.try_divide(
            F.sum(when_side(side, size)), F.try_divide(price_range, mid) * prices.BPS
        )

    bid = F.max(when_side("bid", price))
    ask = F.min(when_side("ask", price))
    mid = prices.mid(bid, ask)
    books = snapshots.groupBy(*SERIES, "ts").agg(
        mid.alias("mid"),
        prices.spread_bps(bid, ask).alias("spread_bps"),
        *(
            prices.imbalance(
                cumulative_size("bid", n), cumulative_size("ask", n)
            ).alias(f"imb_{n}")
            for n in depths
        ),
        slope("bid").alias("bid_slope"),
        slope("ask").alias("ask_slope"),
    )
    return books.filter(F.col("mid").isNotNull())


def rank_levels(book: DataFrame) -> DataFrame:
    """Rank each side's levels, starting from 1 at the best price, for a book of any depth."""
    ordered = OrderedFrame.by_value(
        book.select("*", _price_sort_key()), _BOOK_SIDE_KEY, ["remoteness"]
    )
    return ordered.numbered("level", first=1).rows().drop("remoteness")


def _price_sort_key() -> Column:
    """Negate bid prices so that the best price sorts first on both sides."""
    price = F.col("price")
    return F.when(F.col("side") == "bid", -price).otherwise(price).alias("remoteness")


def _event_second() -> Column:
    return ceil_div(F.col("ts_event_ms"), SECOND_MS).alias("second")


def _message_sort_key() -> Column:
    return F.struct("ts_event_ms", "u", "pu").alias("message")


def _get_active_seconds(levels: DataFrame, n_tasks: int) -> DataFrame:
    """Return each second with a message; ``reset`` is its last message following a sequence gap."""
    after_gap = F.col("pu") > F.col("prev_u") + 1
    messages = with_previous_message(levels, n_tasks).select("*", _event_second())
    seconds = messages.repartition(n_tasks, "second", *SERIES).groupBy(
        "second", *SERIES
    )
    return materialize(
        seconds.agg(F.max(F.when(after_gap, _message_sort_key())).alias("reset"))
    )


def _with_book_end(seconds: DataFrame) -> DataFrame:
    """Add ``book_end``: the next second with a reset, or the series' last second plus one."""
    second = F.col("second")
    lookahead_aggregates = {
        "next_reset": forward_fill(F.when(F.col("reset").isNotNull(), second)),
        "last_second": running_max(second),
    }
    descending = OrderedFrame.by_time(
        seconds, at_ms=-second * SECOND_MS, block_ms=DAY_MS
    )
    book_end = F.coalesce("next_reset", F.col("last_second") + 1, second + 1)
    return (
        descending.running(lookahead_aggregates, include_current=False)
        .rows()
        .withColumn("book_end", book_end)
    )


def _compute_level_lifetimes(
    levels: DataFrame, seconds: DataFrame, n_tasks: int
) -> DataFrame:
    """Return each level's end-of-second sizes with their validity intervals ``[start, stop)``."""
    level_keys = ["price", *_BOOK_SIDE_KEY]

    def with_next_change(frame: DataFrame, window: WindowSpec) -> DataFrame:
        return frame.withColumn("next_change", F.lead("second").over(window))

    level_hash = F.xxhash64(*level_keys).alias("lot")
    at_ms = F.col("second") * SECOND_MS
    updates = levels.dropna(subset=["u", "pu"]).select("*", _event_second(), level_hash)
    ordered = OrderedFrame.by_time(
        updates, ["lot", *level_keys], at_ms, DAY_MS, n_tasks
    )
    return (
        ordered.merged(
            ["second"], F.max(F.struct(_message_sort_key(), "size")).alias("change")
        )
        .over_rows(with_next_change, ahead=1)
        .rows()
        .filter(F.col("change.size") > 0)
        .repartition(n_tasks, "second", *SERIES)
        .join(seconds.repartition(n_tasks, "second", *SERIES), ["second", *SERIES])
        .filter(F.col("reset").isNull() | (F.col("change.message") >= F.col("reset")))
        .select(
            *level_keys,
            "change.size",
            F.col("second").alias("start"),
            F.least("next_change", "book_end").alias("stop"),
        )
    )


def _select_candidate_levels(
    lifetimes: DataFrame, blocks: DataFrame, depth: int
) -> DataFrame:
    """Select each block's partially overlapping lifetimes and its enclosing spans' top levels."""
    start = F.col("start")
    stop = F.col("stop")
    block_start = F.col("block") * _BLOCK_SECONDS
    boundary_blocks = F.array(
        floor_div(start, _BLOCK_SECONDS), floor_div(stop - 1, _BLOCK_SECONDS)
    )
    partial_overlaps = lifetimes.withColumn(
        "block", F.explode(F.array_distinct(boundary_blocks))
    ).filter((start > block_start) | (stop < block_start + _BLOCK_SECONDS))
    span_keys = ["span", "length", *SERIES]
    rank = F.row_number().over(
        Window.partitionBy(*span_keys, "side").orderBy(_price_sort_key())
    )
    top_per_span = (
        _split_into_aligned_spans(lifetimes)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= depth)
    )
    enclosing_spans = blocks.withColumn("length", F.explode(F.lit(list(_SPAN_SECONDS))))
    enclosing_spans = enclosing_spans.withColumn(
        "span", F.floor(block_start / F.col("length"))
    )
    full_overlaps = enclosing_spans.join(top_per_span, span_keys)
    columns = ["block", *_QUOTE_COLUMNS, _price_sort_key(), "start", "stop"]
    return partial_overlaps.select(*columns).union(full_overlaps.select(*columns))


def _iter_top_levels(
    row_indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    seconds: np.ndarray,
    depth: int,
) -> Iterator[np.ndarray]:
    """Yield (row index, second, level) arrays for each second's first ``depth`` active lifetimes."""
    level_counts = np.zeros(len(seconds), np.int32)
    for offset in range(0, len(row_indices), _LIFETIMES_PER_CHUNK):
        chunk = row_indices[offset : offset + _LIFETIMES_PER_CHUNK]
        is_active = (starts[chunk] <= seconds[:, None]) & (
            seconds[:, None] < stops[chunk]
        )
        level = level_counts[:, None] + is_active.cumsum(axis=1, dtype=np.int32)
        second_idx, row_idx = (is_active & (level <= depth)).nonzero()
        yield np.array(
            [chunk[row_idx], seconds[second_idx], level[second_idx, row_idx]]
        )
        needs_levels = level[:, -1] < depth
        seconds = seconds[needs_levels]
        level_counts = level[needs_levels, -1]


def _split_into_aligned_spans(lifetimes: DataFrame) -> DataFrame:
    """Decompose each lifetime's fully covered blocks into the longest aligned spans that fit."""
    start = F.col("start")
    stop = F.col("stop")
    length = F.col("length")
    first_span = F.ceil(start / length)
    end_span = F.floor(stop / length)
    parent_length = length * _FAN_OUT
    covered_from = F.ceil(start / parent_length) * _FAN_OUT
    covered_to = F.floor(stop / parent_length) * _FAN_OUT
    has_parent_span = (covered_from < covered_to) & (length < _SPAN_SECONDS[-1])

    def half_open_range(low: Column, high: Column) -> Column:
        return F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array())

    edge_spans = F.concat(
        half_open_range(first_span, covered_from), half_open_range(covered_to, end_span)
    )
    return (
        lifetimes.withColumn("length", F.explode(F.lit(list(_SPAN_SECONDS))))
        .filter(length <= stop - start)
        .withColumn(
            "span",
            F.explode(
                F.when(has_parent_span, edge_spans).otherwise(
                    half_open_range(first_span, end_span)
                )
            ),
        )
    )
