"""Best quotes and labelled bars derived directly from order book updates.

The book is not reconstructed: the best price at a timestamp is the best among that timestamp's
updates, including removals. Filter on ``size > 0`` first to exclude removals, or see `order_book`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import prices
from tickloom.functions.clock import bucket_start, date_hour_partition_columns
from tickloom.operators.bars import preview
from tickloom.operators.ordered import TICK_BLOCK_MS, OrderedFrame, forward_fill
from tickloom.settings import DEPTH_BARS, SERIES

# Markout horizons, in bars.
MARKOUT_ROWS = (1, 5, 30)


def when_side(side: str, value: Column) -> Column:
    """Return ``value`` for rows on the given side (``bid`` or ``ask``), otherwise null."""
    return F.when(F.col("side") == side, value)


def get_best_quotes(levels: DataFrame) -> DataFrame:
    """Return the best bid and ask at each event time, forward-filling a missing side."""
    quotes = levels.groupBy(*SERIES, "ts_event_ms").agg(
        F.max(when_side("bid", F.col("price"))).alias("best_bid"),
        F.min(when_side("ask", F.col("price"))).alias("best_ask"),
    )
    ordered = OrderedFrame.by_time(
        quotes, at_ms=F.col("ts_event_ms"), block_ms=TICK_BLOCK_MS
    )
    ts = F.timestamp_millis("ts_event_ms").alias("ts")
    return (
        _forward_fill_sides(ordered)
        .rows()
        .select(*SERIES, "ts_event_ms", ts, "best_bid", "best_ask")
    )


def build_depth_bars(
    levels: DataFrame, width_ms: int = DEPTH_BARS.width_ms
) -> DataFrame:
    """Build bars over ``(ts, ts + width]`` with the last best quotes, once both sides are known."""
    return (
        _build_ordered_bars(levels, width_ms)
        .rows()
        .withColumns(date_hour_partition_columns("ts"))
    )


def depth_features(
    levels: DataFrame,
    width_ms: int = DEPTH_BARS.width_ms,
    horizons: Sequence[int] = MARKOUT_ROWS,
) -> DataFrame:
    """Build depth bars labelled with the mid, return and direction ``horizons`` bars ahead."""

    def with_forward_mids(bars: DataFrame, window: WindowSpec) -> DataFrame:
        return bars.withColumns(
            {f"mid_fwd_{h}": F.lead("mid", h).over(window) for h in horizons}
        )

    returns = {
        h: prices.relative_change(F.col(f"mid_fwd_{h}"), F.col("mid")) for h in horizons
    }
    bars = (
        _build_ordered_bars(levels, width_ms)
        .over_rows(with_forward_mids, ahead=max(horizons))
        .rows()
    )
    return bars.withColumns(
        {f"ret_{h}s": change for h, change in returns.items()}
        | {f"dir_{h}s": prices.direction(change) for h, change in returns.items()}
        | date_hour_partition_columns("ts")
    )


def preview_markouts(features: DataFrame, n_rows: int = 8) -> DataFrame:
    """Preview the mid, spread and returns for the first rows of each `depth_features` series."""
    return_columns = [f"ret_{horizon}s" for horizon in MARKOUT_ROWS]
    return preview(features, DEPTH_BARS, n_rows, ["mid", "spread_bps", *return_columns])


def with_previous_message(levels: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Return the depth messages that have update ids, adding ``prev_u`` and ``prev_event_ms``.

    If ``n_tasks`` is set, messages are partitioned by time block, which avoids sampling and
    materialization.
    """
    sort_keys = ("ts_event_ms", "u", "pu")

    def with_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "prev_u": F.lag("u").over(window),
                "prev_event_ms": F.lag("ts_event_ms").over(window),
            }
        )

    messages = levels.dropna(subset=["u", "pu"]).select(*SERIES, *sort_keys)
    if n_tasks:
        partitioned = OrderedFrame.by_time(
            messages, SERIES, F.col("ts_event_ms"), TICK_BLOCK_MS, n_tasks
        )
        ordered = partitioned.merged(sort_keys)
    else:
        ordered = OrderedFrame.by_value(messages.distinct(), SERIES, sort_keys)
    return ordered.over_rows(with_lag_columns, behind=1).rows()


def find_sequence_gaps(levels: DataFrame) -> DataFrame:
    """Find messages whose first update id is not consecutive with the previous message's last."""
    missing_ids = F.col("pu") - F.col("prev_u") - 1
    kind = F.when(missing_ids > 0, "gap").otherwise("overlap")
    out_of_sequence = with_previous_message(levels).filter(missing_ids != 0)
    return out_of_sequence.withColumns({"missing_ids": missing_ids, "kind": kind})


def _build_ordered_bars(levels: DataFrame, width_ms: int) -> OrderedFrame:
    # Take each side's latest quote per bucket first, so the forward fill runs on bars, not events.
    event_ms = F.col("ts_event_ms")
    price = F.col("price")
    bucket = bucket_start(F.timestamp_millis(event_ms), width_ms).alias("ts")
    buckets = levels.groupBy(bucket, *SERIES).agg(
        F.max(event_ms).alias("ts_event_ms"),
        F.max(when_side("bid", F.struct(event_ms, price)))["price"].alias("best_bid"),
        F.min(when_side("ask", F.struct(-event_ms, price)))["price"].alias("best_ask"),
    )
    return _forward_fill_sides(OrderedFrame.by_time(buckets)).transform(
        _filter_two_sided
    )


def _forward_fill_sides(quotes: OrderedFrame) -> OrderedFrame:
    return quotes.running(
        {name: forward_fill(F.col(name)) for name in ("best_bid", "best_ask")}
    )


def _filter_two_sided(bars: DataFrame) -> DataFrame:
    bid, ask = F.col("best_bid"), F.col("best_ask")
    metrics = {
        "mid": prices.mid(bid, ask),
        "spread": ask - bid,
        "spread_bps": prices.spread_bps(bid, ask),
    }
    return bars.filter(bid.isNotNull() & ask.isNotNull()).withColumns(metrics)
