"""Streaming outage detection for each feed subscription."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, floor_to, utc_date
from tickloom.operators.frames import tagged_union
from tickloom.operators.ordered import OrderedFrame
from tickloom.settings import SERIES, STALE_THRESHOLD_MS
from tickloom.sources.store import ParquetStore
from tickloom.streaming.job import StreamJob
from tickloom.streaming.upsert import upsert_with_lookback

_SUBSCRIPTION_COLUMNS = ("feed", *SERIES)
_PARTITION_COLUMNS = (*_SUBSCRIPTION_COLUMNS, "date")

_ACTIVITY_SESSION_SCHEMA = (
    "resumed_ms bigint, until_ms bigint, last_seen_ms bigint, silence_ms bigint, "
    "feed string, exchange string, symbol string, date string"
)


def live_outages(
    feeds: Mapping[str, DataFrame], root: str, gap_ms: int = STALE_THRESHOLD_MS
) -> StreamJob:
    """Create a job that detects gaps longer than ``gap_ms`` between messages of any content.

    The table stores one row per activity session within a day, along with the preceding gap. A late
    message can add, extend or merge sessions, which splits, shortens or removes an outage.
    """
    received_ms = F.col("ts_recv_ms")
    arrivals = tagged_union(feeds, "feed").select(
        "feed", "exchange", F.upper("symbol").alias("symbol"), received_ms
    )
    store = ParquetStore(
        arrivals.sparkSession,
        root,
        _PARTITION_COLUMNS,
        ("resumed_ms",),
        _ACTIVITY_SESSION_SCHEMA,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # A ``gap_ms`` bucket can't contain an outage, so only its first and last message matter.
        date = utc_date(F.timestamp_millis(received_ms)).alias("date")
        buckets = batch_df.groupBy(
            *_SUBSCRIPTION_COLUMNS, date, floor_to(received_ms, gap_ms).alias("slot")
        )
        spans = buckets.agg(
            F.min(received_ms).alias("resumed_ms"), F.max(received_ms).alias("until_ms")
        )
        upsert_with_lookback(
            store,
            spans.drop("slot"),
            _SUBSCRIPTION_COLUMNS,
            lambda df: _sessionize_spans(df, gap_ms),
            1,
        )

    def view(df: DataFrame) -> DataFrame:
        outages = df.filter(F.col("silence_ms") > gap_ms)
        return outages.select(
            *_SUBSCRIPTION_COLUMNS, "last_seen_ms", "resumed_ms", "silence_ms"
        )

    return StreamJob.for_each_batch(arrivals, store, process_batch, view)


def _sessionize_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    def with_preceding_gap(df: DataFrame, window: WindowSpec) -> DataFrame:
        last_seen_ms = F.lag("until_ms").over(window)
        return df.withColumns(
            {
                "last_seen_ms": last_seen_ms,
                "silence_ms": F.col("resumed_ms") - last_seen_ms,
            }
        )

    day_window = Window.partitionBy(*_PARTITION_COLUMNS).orderBy("resumed_ms")
    max_prior_end_ms = F.max("until_ms").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        spans.withColumn("is_break", F.col("resumed_ms") - max_prior_end_ms > gap_ms)
        .withColumn("stretch", F.count_if("is_break").over(day_window))
        .groupBy(*_PARTITION_COLUMNS, "stretch")
        .agg(
            F.min("resumed_ms").alias("resumed_ms"), F.max("until_ms").alias("until_ms")
        )
        .drop("stretch")
    )
    ordered = OrderedFrame.by_time(
        sessions, _SUBSCRIPTION_COLUMNS, F.col("resumed_ms"), block_ms=DAY_MS
    )
    return ordered.over_rows(with_preceding_gap, behind=1).rows()
