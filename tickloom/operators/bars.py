"""Top-of-book bars and their forward labels.

A bar is timestamped at the right edge of its bucket ``(ts - width, ts]`` and holds the bucket's
last tick. Empty buckets produce no bar, and horizons are counted in bars, across gaps and dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import prices
from tickloom.functions.clock import bucket_end, add_millis, utc_date
from tickloom.operators.ordered import AT_MS, OrderedFrame
from tickloom.settings import SERIES, STALE_THRESHOLD_MS, BarSpec

QUOTE_COLUMNS = ("bid", "ask", "bid_qty", "ask_qty")
METRIC_COLUMNS = ("mid", "spread_bps", "imb", "microprice")

# Identify a bar's source tick. Stored with the bar to decide whether a late tick supersedes it.
PROVENANCE_COLUMNS = ("tick_ts", "tick_u")


def sortable_tick() -> Column:
    """Return a normalized quote as a struct that sorts by arrival: time, update id, then values."""
    return F.struct(
        F.col("ts").alias("tick_ts"), F.col("u").alias("tick_u"), *QUOTE_COLUMNS
    )


def get_last_ticks(
    quotes: DataFrame, width_ms: int, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return one row per non-empty bucket, with its last ``tick`` and tick count ``n_ticks``."""
    return (
        quotes.filter(F.col("ts").isNotNull())
        .select(
            *keys, bucket_end("ts", width_ms).alias("ts"), sortable_tick().alias("tick")
        )
        # This is a sort-based aggregation, which is fastest with a high-cardinality leading key.
        .groupBy("ts", *keys)
        .agg(F.max("tick").alias("tick"), F.count("*").alias("n_ticks"))
    )


def with_quote_metrics(buckets: DataFrame) -> DataFrame:
    """Expand the ``tick`` struct from `get_last_ticks` into columns and add derived quote metrics."""
    bid, ask, bid_qty, ask_qty = (F.col(f"tick.{name}") for name in QUOTE_COLUMNS)
    return buckets.select(
        "*",
        "tick.*",
        prices.mid(bid, ask).alias("mid"),
        prices.spread_bps(bid, ask).alias("spread_bps"),
        prices.imbalance(bid_qty, ask_qty).alias("imb"),
        prices.microprice(bid, ask, bid_qty, ask_qty).alias("microprice"),
    )


def build_quote_bars(
    quotes: DataFrame, width_ms: int = 200, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Resample normalized quotes to bars with mid, spread, imbalance and microprice."""
    bars = with_quote_metrics(get_last_ticks(quotes, width_ms, keys))
    return bars.select(
        *keys, "ts", *QUOTE_COLUMNS, *METRIC_COLUMNS, *PROVENANCE_COLUMNS
    )


def bars_to_ticks(bars: DataFrame) -> DataFrame:
    """Convert bars back to normalized quotes, for resampling with new ticks or to a wider bar."""
    return bars.select(
        *SERIES,
        F.col("tick_ts").alias("ts"),
        F.col("tick_u").alias("u"),
        *QUOTE_COLUMNS,
    )


def with_label(bars: DataFrame, window: WindowSpec, spec: BarSpec) -> DataFrame:
    """Add the forward return and direction for ``spec``'s horizon, unless already present."""
    if spec.return_column in bars.columns:
        return bars
    future_mid = F.lead("mid", spec.horizon_rows).over(window)
    returns = bars.withColumn(
        spec.return_column, prices.simple_return(future_mid, F.col("mid"))
    )
    return returns.withColumn(
        spec.label_column, prices.direction(F.col(spec.return_column))
    )


def label_bars(
    bars: DataFrame, spec: BarSpec = BarSpec(), keys: Sequence[str] = SERIES
) -> DataFrame:
    """Add returns and directions one second and one horizon ahead, and the bar's ``date``."""

    def add_labels(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_label(
            with_label(df, window, BarSpec(spec.width_ms, 1)), window, spec
        )

    labelled = OrderedFrame.by_time(bars, keys).over_rows(
        add_labels, ahead=spec.horizon_rows
    )
    return labelled.rows().withColumn("date", utc_date("ts"))


def quote_features(
    quotes: DataFrame, spec: BarSpec = BarSpec(), keys: Sequence[str] = SERIES
) -> DataFrame:
    """Build the feature table of labelled bars from normalized quotes."""
    return label_bars(build_quote_bars(quotes, spec.width_ms, keys), spec, keys)


def preview(
    bars: DataFrame,
    spec: BarSpec = BarSpec(),
    n_rows: int = 10,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n_rows`` labelled bars of each series, numbered by ``row_no``.

    ``columns`` defaults to the quote metrics and the forward return.

    Each task emits only its earliest bars per series, so the window processes few rows.
    """
    window = Window.partitionBy(*SERIES).orderBy("ts")
    earliest_bars = bars.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= n_rows + spec.horizon_rows
    )
    labelled = with_label(earliest_bars, window, spec).withColumn(
        "row_no", F.col("rank").cast("long") - 1
    )
    return labelled.filter(F.col("row_no") < n_rows).select(
        *SERIES, "row_no", "ts", *(columns or (*METRIC_COLUMNS, spec.return_column))
    )


def resample_to_fixed_grid(
    bars: DataFrame, spec: BarSpec = BarSpec(), max_age_ms: int = STALE_THRESHOLD_MS
) -> DataFrame:
    """Forward-fill bars for up to ``max_age_ms`` and label them using a time-based horizon.

    The return is null where the grid has no row exactly one horizon later.
    """
    fill_and_label = partial(_fill_and_label, spec=spec, max_age_ms=max_age_ms)
    # The row one horizon ahead is filled from a later bar, whose successor determines where the fill ends.
    lookahead_rows = spec.horizon_ms // spec.width_ms + 1
    grid = OrderedFrame.by_time(bars.select(*SERIES, "ts", *METRIC_COLUMNS)).over_rows(
        fill_and_label, ahead=lookahead_rows
    )
    return grid.rows().select(
        *SERIES,
        add_millis("ts", F.col("age_ms")).alias("ts"),
        "age_ms",
        *METRIC_COLUMNS,
        spec.return_column,
        prices.direction(F.col(spec.return_column)).alias(spec.label_column),
    )


def _fill_and_label(
    bars: DataFrame, window: WindowSpec, spec: BarSpec, max_age_ms: int
) -> DataFrame:
    gap_ms = F.lead(AT_MS).over(window) - F.col(AT_MS) - spec.width_ms
    fill_limit_ms = F.least(F.coalesce(gap_ms, F.lit(0)), F.lit(max_age_ms))
    future_mid = F.first("mid").over(
        window.rangeBetween(spec.horizon_ms, spec.horizon_ms)
    )
    return (
        bars.withColumn("oldest", fill_limit_ms)
        .withColumn(
            "age_ms", F.explode(F.sequence(F.lit(0), "oldest", F.lit(spec.width_ms)))
        )
        .withColumn(AT_MS, F.col(AT_MS) + F.col("age_ms"))
        .withColumn(spec.return_column, prices.simple_return(future_mid, F.col("mid")))
    )
