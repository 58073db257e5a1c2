"""Skew-resistant window operations that distribute each series across tasks.

``Window.partitionBy("exchange", "symbol")`` sends a busy symbol's entire history to one core, and
adding the date to the key would reset lags and running totals at midnight. Instead, each series is
split into blocks of bounded size that are windowed independently. Dependencies across block
boundaries are resolved separately, using a few rows per block:

* `OrderedFrame.over_rows` handles lags, leads and row-based window frames;
* `OrderedFrame.over_clock` handles range frames in milliseconds;
* `OrderedFrame.running` handles unbounded running sums, minima, maxima and forward fills.

All three return exactly the same results as a window over the whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR_MS, MINUTE_MS, floor_div
from tickloom.operators.frames import broadcast_if_small, left_join_lookup
from tickloom.settings import SERIES
from tickloom.sources.workspace import materialize

# An hour has 18,000 bars of 200 ms, and ten minutes have 600,000 distinct milliseconds.
BAR_BLOCK_MS = HOUR_MS
TICK_BLOCK_MS = 10 * MINUTE_MS

# The ordering column of `OrderedFrame.by_time`, in epoch milliseconds.
AT_MS = "_at_ms"
_BLOCK_COLUMN = "_block"

# Block id for the window partition that holds a series' boundary rows; no real block uses it.
_BOUNDARY_SENTINEL = -(2**62)

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a series.

    ``combine`` merges the aggregate of all preceding blocks with the current block's partial
    result. ``overall`` names an optional column for the aggregate over the whole series.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False
    overall: str | None = None


def running_sum(value: Column, overall: str | None = None) -> RunningAggregate:
    """Define a running sum, which is 0 before the first value."""

    def add(prior: Column, current: Column) -> Column:
        return F.coalesce(prior, F.lit(0)) + F.coalesce(current, F.lit(0))

    return RunningAggregate(value, F.sum, add, overall=overall)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(value, F.max, F.greatest)


def forward_fill(value: Column) -> RunningAggregate:
    """Define a forward fill with the latest non-null value."""
    return RunningAggregate(
        value,
        aggregate=lambda column: F.last(column, ignorenulls=True),
        combine=lambda prior, current: F.coalesce(current, prior),
        depends_on_order=True,
    )


@dataclass(frozen=True)
class OrderedFrame:
    """A DataFrame grouped by ``keys``, ordered by ``order`` and split into consecutive blocks.

    `over_rows` repartitions the blocks into ``n_tasks`` partitions; if it is unset, Spark sizes
    partitions by bytes. Repartitioning ignores floating-point keys, so add their hash as a key.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    block_ms: int | None = None
    n_tasks: int | None = None
    is_dealt: bool = False

    @classmethod
    def by_time(
        cls,
        frame: DataFrame,
        keys: Sequence[str] = SERIES,
        at_ms: Column | None = None,
        block_ms: int = BAR_BLOCK_MS,
        n_tasks: int | None = None,
    ) -> OrderedFrame:
        """Order by ``at_ms`` (derived from ``ts`` by default), in blocks of a fixed duration.

        Pre-aggregate to a few rows per key and timestamp so that the duration bounds block size.
        """
        at_ms = F.unix_millis("ts") if at_ms is None else at_ms
        # A non-nullable block id avoids an inferred null filter on one side of the join in
        # `running`, which would prevent the two sides from reusing their common subplan.
        block_id = F.coalesce(floor_div(at_ms, block_ms), F.lit(0))
        with_blocks = frame.withColumns({AT_MS: at_ms, _BLOCK_COLUMN: block_id})
        return cls(with_blocks, tuple(keys), (AT_MS,), block_ms, n_tasks)

    @classmethod
    def by_value(
        cls,
        frame: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_tasks: int | None = None,
    ) -> OrderedFrame:
        """Order by columns of any distribution, using range partitions as evenly sized blocks.

        Range boundaries are sampled, so the frame is materialized to keep them stable.
        """
        partitioned = frame.repartitionByRange(
            *([n_tasks] if n_tasks else []), *keys, *order
        )
        with_blocks = materialize(
            partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        )
        return cls(with_blocks, tuple(keys), tuple(order), n_tasks=n_tasks)

    def rows(self) -> DataFrame:
        """Return the result as a DataFrame without the internal columns."""
        return self.frame.drop(_BLOCK_COLUMN, AT_MS)

    def transform(self, change: Callable[[DataFrame], DataFrame]) -> OrderedFrame:
        """Filter rows or add columns between window operations, preserving block assignments."""
        return replace(self, frame=change(self.frame))

    def merged(self, by: Sequence[str], *aggregates: Column) -> OrderedFrame:
        """Aggregate to one row per key, time and ``by``, and append ``by`` to the sort order.

        A subsequent `over_rows` reuses the shuffle. Without ``aggregates``, this returns the
        distinct values of the grouping columns.
        """
        order = (*self.order, *by)
        partitioned = self._dealt(self.frame, _BLOCK_COLUMN)
        group_keys = [*self.keys, _BLOCK_COLUMN, *order]
        aggregated = (
            partitioned.groupBy(group_keys).agg(*aggregates)
            if aggregates
            else partitioned[group_keys].distinct()
        )
        return replace(self, frame=aggregated, order=order, is_dealt=True)

    def over_rows(
        self, compute: WindowTransform, behind: int = 0, ahead: int = 0
    ) -> OrderedFrame:
        """Apply ``compute(frame, window)``, limited to row offsets from ``-behind`` to ``ahead``.

        Interior rows are computed within their block. The rest are computed in the series' boundary
        partition, an extra window partition that holds a copy of the first and last
        ``behind + ahead`` rows of every block. This also handles offsets that span several short
        blocks.
        """
        block_window = self._within_block()
        whole_block = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number = F.row_number().over(block_window)
        partitioned = (
            self.frame if self.is_dealt else self._dealt(self.frame, _BLOCK_COLUMN)
        )
        with_offsets = partitioned.withColumns(
            {
                "_before": row_number - 1,
                "_after": F.count("*").over(whole_block) - row_number,
            }
        )
        rows_before = F.col("_before")
        rows_after = F.col("_after")
        boundary_id = F.lit(_BOUNDARY_SENTINEL)
        partition_ids = (
            F.when(rows_before + rows_after < behind + ahead, F.array(boundary_id))
            .when(
                F.least(rows_before, rows_after) < behind + ahead,
                F.array(boundary_id, _BLOCK_COLUMN),
            )
            .otherwise(F.array(_BLOCK_COLUMN))
        )
        computed = compute(
            self._dealt(
                with_offsets.withColumn("_place", F.explode(partition_ids)), "_place"
            ),
            Window.partitionBy(*self.keys, "_place").orderBy(*self.order),
        )
        is_interior = (rows_before >= behind) & (rows_after >= ahead)
        deduplicated = computed.filter(is_interior == (F.col("_place") != boundary_id))
        return replace(
            self, frame=deduplicated.drop("_before", "_after", "_place"), is_dealt=False
        )

    def over_clock(
        self, compute: WindowTransform, behind_ms: int = 0, ahead_ms: int = 0
    ) -> OrderedFrame:
        """Apply ``compute(frame, window)``, limited to offsets from ``-behind_ms`` to ``ahead_ms``.

        Rows near a boundary are replicated to neighbouring blocks. Range frames use milliseconds.
        """
        if self.block_ms is None:
            raise ValueError("clock frames need rows that are ordered by time")

        def block_at(offset_ms: int) -> Column:
            return floor_div(F.col(AT_MS) + offset_ms, self.block_ms)

        target_blocks = F.explode(F.sequence(block_at(-ahead_ms), block_at(behind_ms)))
        computed = compute(
            self.frame.withColumn(_BLOCK_COLUMN, target_blocks), self._within_block()
        )
        return replace(self, frame=computed.filter(F.col(_BLOCK_COLUMN) == block_at(0)))

    def running(
        self, columns: dict[str, RunningAggregate], include_current: bool = True
    ) -> OrderedFrame:
        """Add running aggregates computed from the start of each series.

        The frame is read twice, once for block summaries, so materialize expensive inputs first.
        """
        block_keys = [*self.keys, _BLOCK_COLUMN]
        series_window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        prior_blocks = series_window.rowsBetween(Window.unboundedPreceding, -1)
        all_blocks = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_end = Window.currentRow if include_current else -1
        running_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, window_end
        )

        summaries = []
        prefix_columns = []
        local_columns = {}
        combined_columns = {}
        for name, agg in columns.items():
            summary = F.col(f"_summary_{name}")
            prefix_name = f"_earlier_{name}"
            summaries.append(self._summarize(agg).alias(f"_summary_{name}"))
            prefix_columns.append(
                agg.aggregate(summary).over(prior_blocks).alias(prefix_name)
            )
            if agg.overall:
                prefix_columns.append(
                    agg.aggregate(summary).over(all_blocks).alias(agg.overall)
                )
            local_columns[name] = agg.aggregate(agg.value).over(running_window)
            combined_columns[name] = agg.combine(F.col(prefix_name), F.col(name))

        block_prefixes = (
            self.frame.groupBy(*block_keys)
            .agg(*summaries)
            .select(*block_keys, *prefix_columns)
        )
        joined = (
            self.frame.withColumns(local_columns)
            .join(block_prefixes, block_keys)
            .withColumns(combined_columns)
        )
        return replace(
            self, frame=joined.drop(*(f"_earlier_{name}" for name in columns))
        )

    def numbered(
        self, name: str, first: int = 0, count: str | None = None
    ) -> OrderedFrame:
        """Number each series' rows from ``first``, optionally adding its row count as ``count``."""
        counted = self.running({name: running_sum(F.lit(1), overall=count)})
        return counted.transform(
            lambda frame: frame.withColumn(name, F.col(name) + (first - 1))
        )

    def numbered_once(self, name: str, count: str) -> DataFrame:
        """Number rows like `numbered`, materialized so each use only joins per-block offsets."""
        block_keys = [*self.keys, _BLOCK_COLUMN]
        block_size = F.col("count")
        row_index = F.row_number().over(self._within_block()) - 1
        indexed = materialize(self.frame.withColumn(name, row_index).drop(AT_MS))
        series_window = Window.partitionBy(*self.keys)
        block_offset = (
            F.sum(block_size).over(series_window.orderBy(_BLOCK_COLUMN)) - block_size
        ).alias("_earlier")
        block_counts = indexed.groupBy(*block_keys).count()
        offsets = materialize(
            block_counts.select(
                *block_keys,
                block_offset,
                F.sum(block_size).over(series_window).alias(count),
            )
        )
        joined = left_join_lookup(indexed, broadcast_if_small(offsets), block_keys)
        return joined.withColumn(name, F.col(name) + F.col("_earlier")).drop(
            _BLOCK_COLUMN, "_earlier"
        )

    def _dealt(self, frame: DataFrame, block: str) -> DataFrame:
        if not self.n_tasks:
            return frame
        # Spark normalizes floating-point window keys, so repartitioning by their raw values would
        # trigger a second shuffle, with partitions sized by bytes.
        dtypes = dict(frame.dtypes)
        non_float_keys = [
            key for key in self.keys if dtypes[key] not in ("float", "double")
        ]
        return frame.repartition(self.n_tasks, *non_float_keys, block)

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(*self.order)

    def _summarize(self, agg: RunningAggregate) -> Column:
        if not agg.depends_on_order:
            return agg.aggregate(agg.value)
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        return F.max_by(agg.value, F.when(agg.value.isNotNull(), sort_key))
