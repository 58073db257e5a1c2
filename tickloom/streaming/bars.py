"""Streaming quote bars, trade flow and order books, updated as late data arrives."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import bucket_end, date_hour_partition_columns
from tickloom.operators.bars import (
    METRIC_COLUMNS,
    QUOTE_COLUMNS,
    sortable_tick,
    with_quote_metrics,
)
from tickloom.operators.flow import trade_bucket
from tickloom.operators.order_book import rank_levels
from tickloom.settings import SERIES
from tickloom.sources.store import HOURLY_PARTITION_COLUMNS, ParquetStore
from tickloom.streaming.job import StreamJob
from tickloom.streaming.upsert import Aggregators, upsert_aggregates, with_batch_id

_BAR_AGGREGATORS = {"tick": F.max, "n_ticks": F.sum}
_FLOW_AGGREGATORS = {
    "n_trades": F.sum,
    "hit_bid_notional": F.sum,
    "hit_ask_notional": F.sum,
}

# Ratio between the upper and lower bound of each order book price band.
_BAND_RATIO = 1.02
_BAND_KEY_COLUMNS = (*SERIES, "side", "band")


def live_bars(quotes: DataFrame, root: str, width_ms: int = 200) -> StreamJob:
    """Create a job that aggregates normalized quotes into bars with tick counts."""

    def view(df: DataFrame) -> DataFrame:
        return with_quote_metrics(df).select(
            *SERIES, "ts", *QUOTE_COLUMNS, *METRIC_COLUMNS, "n_ticks"
        )

    return _create_aggregation_job(
        to_single_tick_bars(quotes, width_ms),
        root,
        HOURLY_PARTITION_COLUMNS,
        ["ts"],
        _BAR_AGGREGATORS,
        view,
    )


def live_flow(trades: DataFrame, root: str, width_ms: int = 200) -> StreamJob:
    """Create a job that aggregates trade count and per-side notional by time bucket."""

    def view(df: DataFrame) -> DataFrame:
        return df.select(*SERIES, "ts", *_FLOW_AGGREGATORS)

    return _create_aggregation_job(
        _to_single_trade_buckets(trades, width_ms),
        root,
        HOURLY_PARTITION_COLUMNS,
        ["ts"],
        _FLOW_AGGREGATORS,
        view,
    )


def live_bars_with_flow(
    quotes: DataFrame, trades: DataFrame, root: str, width_ms: int = 200
) -> StreamJob:
    """Create a job that combines quote bars with the trade flow that follows them.

    Both streams upsert into the same row, so neither blocks the other. The view only includes rows
    with at least one quote.
    """
    events = to_single_tick_bars(quotes, width_ms).unionByName(
        _to_single_trade_buckets(trades, width_ms), allowMissingColumns=True
    )

    def view(df: DataFrame) -> DataFrame:
        bars = with_quote_metrics(df.filter(F.col("n_ticks") > 0))
        return bars.select(
            *SERIES, "ts", "mid", "spread_bps", "imb", *_FLOW_AGGREGATORS
        ).fillna(0)

    return _create_aggregation_job(
        events,
        root,
        HOURLY_PARTITION_COLUMNS,
        ["ts"],
        _BAR_AGGREGATORS | _FLOW_AGGREGATORS,
        view,
    )


def live_book(levels: DataFrame, root: str) -> StreamJob:
    """Create a job that tracks the latest size at each price level, ranked from the best price.

    A removed level is kept as a tombstone with size 0, so an out-of-order update can't restore it.
    Each side is partitioned by price band, and a batch rewrites only the bands that it changes.
    """
    change = F.struct("ts_event_ms", "u", "size").alias("change")

    def view(df: DataFrame) -> DataFrame:
        active_levels = df.filter(F.col("change.size") > 0).select(
            *SERIES, "side", "price", "change.*"
        )
        columns = [*SERIES, "side", "price", "size", "ts_event_ms", "u", "level"]
        return rank_levels(active_levels).select(*columns)

    band = F.coalesce(
        F.floor(F.log(_BAND_RATIO, "price")).cast("string"), F.lit("none")
    )
    changes = levels.select(*SERIES, "side", band.alias("band"), "price", change)
    return _create_aggregation_job(
        changes, root, _BAND_KEY_COLUMNS, ["price"], {"change": F.max}, view
    )


def to_single_tick_bars(quotes: DataFrame, width_ms: int) -> DataFrame:
    """Convert each quote to a single-tick bar with hourly partition columns, ready to aggregate."""
    return quotes.select(
        *SERIES,
        bucket_end("ts", width_ms).alias("ts"),
        sortable_tick().alias("tick"),
        F.lit(1).cast("long").alias("n_ticks"),
    ).withColumns(date_hour_partition_columns("ts"))


def _to_single_trade_buckets(trades: DataFrame, width_ms: int) -> DataFrame:
    is_taker_sell = F.col("is_buyer_maker")
    notional = F.col("notional_usdt")
    return trades.select(
        *SERIES,
        trade_bucket(width_ms),
        F.lit(1).cast("long").alias("n_trades"),
        F.when(is_taker_sell, notional).otherwise(0.0).alias("hit_bid_notional"),
        F.when(~is_taker_sell, notional).otherwise(0.0).alias("hit_ask_notional"),
    ).withColumns(date_hour_partition_columns("ts"))


def _create_aggregation_job(
    stream: DataFrame,
    root: str,
    partition_columns: tuple[str, ...],
    key_columns: Sequence[str],
    aggregators: Aggregators,
    view: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    store = ParquetStore(
        stream.sparkSession,
        root,
        partition_columns,
        tuple(key_columns),
        with_batch_id(stream).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_aggregates(store, batch_df, batch_id, key_columns, aggregators)

    return StreamJob.for_each_batch(stream, store, process_batch, view)
