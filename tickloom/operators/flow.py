"""Aggressor trade flow: notional traded per side, and forward sums for quote bars.

Trade buckets are ``(ts, ts + width]``, so the flow joined to a quote bar is forward-looking. It is
a fill proxy for resting orders and would introduce look-ahead bias if used as a model feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE_MS, bucket_start
from tickloom.functions.statistics import sum_if
from tickloom.functions.trading import forward_notional_column
from tickloom.operators.bars import preview
from tickloom.operators.frames import BAR_KEY, left_join_lookup
from tickloom.operators.ordered import AT_MS, TICK_BLOCK_MS, OrderedFrame
from tickloom.settings import MAKER_GATES, SERIES, BarSpec

BOOK_SIDES = ("bid", "ask")

# Floating-point tolerance for sums of decimal amounts that should reach a target exactly.
_SUM_TOLERANCE = 1e-6


def trade_bucket(width_ms: int) -> Column:
    """Return the start of a trade's bucket as ``ts``, based on trade time."""
    return bucket_start(F.timestamp_millis("ts_trade_ms"), width_ms).alias("ts")


def side_notional_aggs() -> list[Column]:
    """Return aggregate expressions for the notional sold into the bid and bought from the ask."""
    is_sell = F.col("is_buyer_maker")
    return [
        sum_if(is_sell, "notional_usdt").alias("hit_bid_notional"),
        sum_if(~is_sell, "notional_usdt").alias("hit_ask_notional"),
    ]


def aggregate_flow_buckets(trades: DataFrame, width_ms: int = 200) -> DataFrame:
    """Aggregate the trade count and per-side notional for each non-empty bucket."""
    buckets = trades.groupBy(*SERIES, trade_bucket(width_ms))
    return buckets.agg(F.count("*").alias("n_trades"), *side_notional_aggs())


def compute_forward_flow(trades: DataFrame, spec: BarSpec = BarSpec()) -> DataFrame:
    """Aggregate trades into buckets and apply `with_forward_sums`."""
    return with_forward_sums(
        aggregate_flow_buckets(trades, spec.width_ms).drop("n_trades"), spec
    )


def get_forward_spans(spec: BarSpec) -> dict[int, int]:
    """Map each span (1 s, the horizon, 5 s) to the number of following buckets in its window."""
    return {
        seconds: spec.rows(seconds) - 1 for seconds in sorted({1, spec.horizon_s, 5})
    }


def with_forward_sums(buckets: DataFrame, spec: BarSpec = BarSpec()) -> DataFrame:
    """Add forward notional sums over 1 s, the horizon and 5 s, measured in non-empty buckets.

    Each window starts at the current bucket. The sum is null if the window is incomplete.
    """
    spans = get_forward_spans(spec)

    def with_window_sums(df: DataFrame, window: WindowSpec) -> DataFrame:
        sums = {}
        for seconds, n_following in spans.items():
            is_complete = F.lead(AT_MS, n_following).over(window).isNotNull()
            for side in BOOK_SIDES:
                total = F.sum(f"hit_{side}_notional").over(
                    window.rowsBetween(0, n_following)
                )
                sums[forward_notional_column(side, seconds)] = F.when(
                    is_complete, total
                )
        return df.withColumns(sums)

    return (
        OrderedFrame.by_time(buckets)
        .over_rows(with_window_sums, ahead=max(spans.values()))
        .rows()
    )


def attach_flow(bars: DataFrame, flow: DataFrame) -> DataFrame:
    """Left join `with_forward_sums` output to bars, filling null or unmatched flow with 0."""
    return left_join_lookup(bars, flow, BAR_KEY).fillna(
        0.0, flow.drop(*BAR_KEY).columns
    )


def with_flow(
    bars: DataFrame, trades: DataFrame, spec: BarSpec = BarSpec()
) -> DataFrame:
    """Add the trade flow from `compute_forward_flow` to bars."""
    return attach_flow(bars, compute_forward_flow(trades, spec))


def trade_features(
    features: DataFrame, trades: DataFrame, spec: BarSpec = BarSpec()
) -> DataFrame:
    """Build the maker feature table: quote features and trade flow, with numeric nulls set to 0."""
    return with_flow(features, trades, spec).fillna(0.0)


def preview_flow(
    features: DataFrame, spec: BarSpec = BarSpec(), n_rows: int = 8
) -> DataFrame:
    """Preview book features and forward flow for the first rows of each `trade_features` series."""
    bucket_columns = [f"hit_{side}_notional" for side in BOOK_SIDES]
    spans = sorted({1, spec.horizon_s})
    forward_columns = [
        forward_notional_column(side, seconds)
        for seconds in spans
        for side in BOOK_SIDES
    ]
    return preview(
        features,
        spec,
        n_rows,
        ["spread_bps", "imb", "microprice", *bucket_columns, *forward_columns],
    )


def candles(trades: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Aggregate trades into OHLCV candles with VWAP and notional per aggressor side."""
    sort_key = F.struct("ts_trade_ms", "ts_event_ms", "price")
    summary = trades.groupBy(trade_bucket(width_ms), *SERIES).agg(
        F.min(sort_key)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(sort_key)["price"].alias("close"),
        F.count("*").alias("n_trades"),
        F.sum("qty").alias("volume"),
        F.try_divide(F.sum("notional_usdt"), F.sum("qty")).alias("vwap"),
        *side_notional_aggs(),
    )
    return summary.select(*SERIES, *summary.drop(*SERIES).columns)


def compute_clock_fill_proxy(
    bars: DataFrame,
    trades: DataFrame,
    spec: BarSpec = BarSpec(),
    fill_usdt: float = 50.0,
) -> DataFrame:
    """Compute notional traded within the horizon and time to fill ``fill_usdt``, per bar and side.

    Trades are pre-aggregated per millisecond and collected into one array per bucket. This bounds
    the array each bar reads regardless of trade volume, and avoids shuffling a trade once for
    every bar that precedes it.
    """
    trade_totals = trades.groupBy(*SERIES, "ts_trade_ms").agg(*side_notional_aggs())
    totals_struct = F.struct(
        "ts_trade_ms", "hit_bid_notional", "hit_ask_notional"
    ).alias("instant")
    events = trade_totals.select(
        *SERIES, trade_bucket(spec.width_ms), totals_struct
    ).unionByName(bars.select(*SERIES, "ts"), allowMissingColumns=True)
    buckets = events.groupBy(*BAR_KEY).agg(
        F.sort_array(F.collect_list("instant")).alias("instants"),
        F.bool_or(F.col("instant").isNull()).alias("is_bar"),
    )

    def collect_forward_trades(df: DataFrame, window: WindowSpec) -> DataFrame:
        bucket_arrays = F.collect_list("instants").over(
            window.rangeBetween(0, spec.horizon_ms - 1)
        )
        return df.withColumn("instants", F.flatten(bucket_arrays))

    ordered = OrderedFrame.by_time(buckets, block_ms=TICK_BLOCK_MS)
    bars_with_trades = (
        ordered.over_clock(collect_forward_trades, ahead_ms=spec.horizon_ms)
        .rows()
        .filter("is_bar")
    )
    fills = bars_with_trades.withColumns(
        {side: _accumulate_fill(side, spec, fill_usdt) for side in BOOK_SIDES}
    )
    return fills.select(
        *SERIES,
        "ts",
        *(F.col(side)["notional"].alias(f"{side}_notional") for side in BOOK_SIDES),
        *(F.col(side)["wait_ms"].alias(f"{side}_fill_ms") for side in BOOK_SIDES),
    )


def compute_fill_gate_agreement(
    bars: DataFrame,
    trades: DataFrame,
    spec: BarSpec = BarSpec(),
    fills_usdt: Sequence[int] = MAKER_GATES.fills,
) -> DataFrame:
    """Compare the maker fill gate with the time-based fill proxy, per series, side and order size.

    The gate sums a fixed number of non-empty buckets. When trades are sparse, its window extends
    past the horizon and counts fills that occur too late (``n_gate_only``). It also misses fills
    for any bar without a matching trade bucket (``n_clock_only``).
    """
    orders = [
        F.struct(
            F.lit(side).alias("side"),
            F.lit(size).alias("fill_usdt"),
            (F.col(forward_notional_column(side, spec.horizon_s)) >= size).alias(
                "by_gate"
            ),
            (F.col(f"{side}_notional") >= size - _SUM_TOLERANCE).alias("by_clock"),
        )
        for side in BOOK_SIDES
        for size in fills_usdt
    ]
    joined = with_flow(compute_clock_fill_proxy(bars, trades, spec), trades, spec)
    by_gate = F.col("by_gate")
    by_clock = F.col("by_clock")
    return (
        joined.select(*SERIES, F.inline(F.array(*orders)))
        .groupBy(*SERIES, "side", "fill_usdt")
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(by_gate & by_clock).alias("n_both"),
            F.count_if(by_gate & ~by_clock).alias("n_gate_only"),
            F.count_if(~by_gate & by_clock).alias("n_clock_only"),
        )
    )


def _accumulate_fill(side: str, spec: BarSpec, fill_usdt: float) -> Column:
    def make_state(notional: Column, wait_ms: Column) -> Column:
        return F.struct(notional.alias("notional"), wait_ms.alias("wait_ms"))

    def update_state(acc: Column, totals: Column) -> Column:
        elapsed_ms = totals["ts_trade_ms"] - F.unix_millis("ts")
        notional = acc["notional"] + totals[f"hit_{side}_notional"]
        wait_ms = F.coalesce(
            acc["wait_ms"], F.when(notional >= fill_usdt - _SUM_TOLERANCE, elapsed_ms)
        )
        return F.when(
            elapsed_ms <= spec.horizon_ms, make_state(notional, wait_ms)
        ).otherwise(acc)

    return F.aggregate(
        "instants", make_state(F.lit(0.0), F.lit(None).cast("long")), update_state
    )
