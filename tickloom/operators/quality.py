"""Data coverage reports and quality checks for ticks and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import prices
from tickloom.functions.clock import (
    HOUR_MS,
    date_hour_partition_columns,
    epoch_day,
    format_epoch_day,
    floor_to,
    hour_of_day,
)
from tickloom.functions.statistics import sum_if
from tickloom.operators.bars import with_label
from tickloom.operators.frames import tagged_union
from tickloom.operators.ordered import (
    AT_MS,
    TICK_BLOCK_MS,
    OrderedFrame,
    running_max,
    running_sum,
)
from tickloom.settings import SERIES, STALE_THRESHOLD_MS, BarSpec
from tickloom.sources.workspace import materialize


def build_date_catalog(
    hourly_quotes: DataFrame,
    flat_quotes: DataFrame,
    trades: DataFrame,
    levels: DataFrame,
) -> DataFrame:
    """Report row counts per series, date and store, the quote layout to use and the latest quote date.

    ``hourly_quotes`` and ``flat_quotes`` must be normalized.
    """
    event_ts = F.timestamp_millis("ts_event_ms").alias("ts")
    stores = {
        "tob": hourly_quotes.select(*SERIES, "ts"),
        "flat": flat_quotes.select(*SERIES, "ts"),
        "trade": trades.select(*SERIES, event_ts),
        "depth": levels.select(*SERIES, event_ts),
    }
    store = F.col("store")
    hour_bit = F.when(
        store == "tob", F.call_function("shiftleft", F.lit(1), hour_of_day("ts"))
    )
    by_date = tagged_union(stores, "store").groupBy(
        *SERIES, epoch_day("ts").alias("date")
    )
    daily_counts = by_date.agg(
        *(F.count_if(store == name).alias(f"{name}_rows") for name in stores),
        F.bit_count(F.bit_or(hour_bit.otherwise(0))).alias("tob_hours"),
    )
    layout = F.when(F.col("tob_rows") > 0, "hourly").when(
        F.col("flat_rows") > 0, "flat"
    )
    latest_date = F.max(F.when(layout.isNotNull(), F.col("date"))).over(
        Window.partitionBy(*SERIES)
    )
    catalog = daily_counts.withColumns(
        {"layout": layout, "is_latest": latest_date.eqNullSafe(F.col("date"))}
    )
    return catalog.withColumn("date", format_epoch_day("date"))


def compute_quote_quality(ticks: DataFrame, wide_spread_bps: float = 10.0) -> DataFrame:
    """Count duplicate, anomalous and out-of-order quote ticks per series and hour."""
    bid, ask = F.col("bid_px"), F.col("ask_px")
    checks = {
        "null_ids": F.col("u").isNull(),
        "crossed": bid > ask,
        "locked": bid == ask,
        "no_price": F.least(bid, ask) <= 0,
        "no_size": F.least("bid_sz", "ask_sz") <= 0,
        "wide": (F.least(bid, ask) > 0)
        & (prices.spread_bps(bid, ask) > wide_spread_bps),
        "out_of_order": F.col("u") < F.col("earlier_u"),
    }
    join_keys = ["ts_recv_ms", *SERIES]
    distinct_ticks = ticks.groupBy(
        *join_keys, "u", bid, "bid_sz", ask, "ask_sz"
    ).count()
    hour_start = F.timestamp_millis(floor_to(F.col("ts_recv_ms"), HOUR_MS)).alias("ts")
    hourly_counts = (
        distinct_ticks.join(_find_out_of_order_timestamps(ticks), join_keys, "left")
        .groupBy(*SERIES, hour_start)
        .agg(
            F.sum("count").alias("ticks"),
            F.sum(F.col("count") - 1).alias("repeats"),
            *(
                sum_if(condition, "count").alias(name)
                for name, condition in checks.items()
            ),
        )
    )
    report = hourly_counts.withColumns(date_hour_partition_columns("ts"))
    return report.select(*SERIES, "date", "hour", "ticks", "repeats", *checks)


def sessionize_ticks(
    ticks: DataFrame, trades: DataFrame, gap_ms: int = STALE_THRESHOLD_MS
) -> DataFrame:
    """Split quote ticks into sessions at gaps longer than ``gap_ms`` and count trades per session.

    Ticks are pre-aggregated into buckets of ``gap_ms``. A session cannot split or skip a bucket,
    so sessionization runs on the buckets and trades are matched to sessions with an equi-join.
    """
    recv_ms = F.col("ts_recv_ms")
    bucket = F.col("slot")
    buckets = ticks.groupBy(*SERIES, floor_to(recv_ms, gap_ms).alias("slot")).agg(
        F.min(recv_ms).alias("first_ms"),
        F.max(recv_ms).alias("last_ms"),
        F.count("*").alias("ticks"),
    )

    def add_gaps(df: DataFrame, window: WindowSpec) -> DataFrame:
        gap_before = F.col("first_ms") - F.lag("last_ms").over(window)
        gap_after = F.lead("first_ms").over(window) - F.col("last_ms")
        return df.withColumns({"gap_before": gap_before, "gap_after": gap_after})

    with_gaps = OrderedFrame.by_time(buckets, at_ms=bucket).over_rows(
        add_gaps, behind=1, ahead=1
    )
    continues_prev = F.col("gap_before") <= gap_ms
    continues_next = F.col("gap_after") <= gap_ms
    start_flag = F.when(continues_prev, 0).otherwise(1)
    sessionized = (
        with_gaps.transform(materialize)
        .running({"session_no": running_sum(start_flag)})
        .rows()
    )

    trade_ms = F.col("ts_trade_ms")
    trade_counts = (
        trades.groupBy(*SERIES, trade_ms)
        .count()
        .withColumn("slot", floor_to(trade_ms, gap_ms))
    )
    in_session = (continues_prev | (trade_ms >= F.col("first_ms"))) & (
        continues_next | (trade_ms <= F.col("last_ms"))
    )
    return (
        sessionized.join(trade_counts, ["slot", *SERIES], "left")
        .groupBy(*sessionized.columns)
        .agg(sum_if(in_session, "count").alias("trades"))
        .groupBy(*SERIES, "session_no")
        .agg(
            F.min("first_ms").alias("start_ms"),
            F.max("last_ms").alias("end_ms"),
            F.sum("ticks").alias("ticks"),
            F.min_by("gap_before", bucket).alias("gap_before_ms"),
            F.sum("trades").alias("trades"),
        )
    )


def audit_labels(bars: DataFrame, spec: BarSpec = BarSpec()) -> DataFrame:
    """Report class balance and compare row-based with time-based horizons, per series and date."""

    def add_horizon_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        span_ms = F.lead(AT_MS, spec.horizon_rows).over(window) - F.col(AT_MS)
        clock_mid = F.last("mid").over(window.rangeBetween(0, spec.horizon_ms))
        with_horizons = df.withColumns({"span_ms": span_ms, "clock_mid": clock_mid})
        return with_label(with_horizons, window, spec)

    lookahead_rows = max(spec.horizon_rows, spec.horizon_ms // spec.width_ms)
    labelled = (
        OrderedFrame.by_time(bars)
        .over_rows(add_horizon_columns, ahead=lookahead_rows)
        .rows()
    )
    label = F.col(spec.label_column)
    clock_label = prices.direction(
        prices.simple_return(F.col("clock_mid"), F.col("mid"))
    )
    median_span = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY span_ms)").cast(
        "long"
    )
    return (
        labelled.filter(F.col(spec.return_column).isNotNull())
        .groupBy(*SERIES, epoch_day("ts").alias("date"))
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(label == 1).alias("n_up"),
            F.count_if(label == 0).alias("n_flat"),
            F.count_if(label == -1).alias("n_down"),
            F.count_if(F.col("span_ms") == spec.horizon_ms).alias("n_on_time"),
            median_span.alias("median_span_ms"),
            F.max("span_ms").alias("max_span_ms"),
            F.count_if(clock_label != label).alias("n_disagree"),
        )
        .withColumn("date", format_epoch_day("date"))
    )


def _find_out_of_order_timestamps(ticks: DataFrame) -> DataFrame:
    """Find receive timestamps with an update ID below ``earlier_u``, the highest ID seen earlier."""
    id_ranges = (
        ticks.filter(F.col("u").isNotNull())
        .groupBy(*SERIES, "ts_recv_ms")
        .agg(F.min("u").alias("least_u"), F.max("u").alias("greatest_u"))
    )
    ordered = OrderedFrame.by_time(
        id_ranges, at_ms=F.col("ts_recv_ms"), block_ms=TICK_BLOCK_MS
    )
    # Reference both columns so the block summaries can reuse the rows' scan and shuffle.
    max_id = running_max(F.greatest("least_u", "greatest_u"))
    with_prev_max = ordered.running({"earlier_u": max_id}, include_current=False)
    out_of_order = with_prev_max.rows().filter(F.col("least_u") < F.col("earlier_u"))
    return out_of_order.select(*SERIES, "ts_recv_ms", "earlier_u")
