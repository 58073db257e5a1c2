"""Decode raw message streams and append them to the hourly partitioned tick stores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.operators import feeds
from tickloom.settings import SERIES
from tickloom.sources.shared import SharedStore
from tickloom.sources.store import HOURLY_PARTITION_COLUMNS, ROWS_PER_FILE
from tickloom.sources.ticks import DEPTH, QUOTES, TRADES, TickKind
from tickloom.streaming.job import StreamJob
from tickloom.streaming.upsert import cached


def ingest_quotes(
    feed: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE
) -> StreamJob:
    """Ingest best-quote messages as quote ticks, partitioned by receive time."""
    return _create_append_job(feeds.decode_quotes(feed), QUOTES, root, rows_per_file)


def ingest_trades(
    feed: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE
) -> StreamJob:
    """Ingest aggregate-trade messages as trade ticks, partitioned by event time."""
    return _create_append_job(feeds.decode_trades(feed), TRADES, root, rows_per_file)


def ingest_depth(
    feed: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE
) -> StreamJob:
    """Ingest order book updates as one row per level, partitioned by event time."""
    return _create_append_job(feeds.decode_depth(feed), DEPTH, root, rows_per_file)


def distinct_trades(feed: DataFrame, root: str) -> StreamJob:
    """Ingest and deduplicate trades, regardless of how late a duplicate arrives.

    Duplicates have the same event time, so only that hour's partition needs to be checked.
    """
    decoded = feeds.decode_trades(feed, with_id=True)
    columns = dict.fromkeys([*SERIES, "trade_id", *TRADES.columns])
    trades = TRADES.with_folders(decoded)
    store = SharedStore(
        feed.sparkSession, root, HOURLY_PARTITION_COLUMNS, (TRADES.time,), trades.schema
    )

    def append_new_trades(batch_df: DataFrame, _: int) -> None:
        if store.is_empty():
            return store.append(batch_df.distinct())
        with cached(batch_df.distinct()) as incoming_df:
            store.append(
                incoming_df.subtract(
                    store.read_folders(incoming_df).select(*incoming_df.columns)
                )
            )

    return StreamJob.for_each_batch(
        trades, store, append_new_trades, lambda df: df.select(*columns)
    )


def _create_append_job(
    ticks: DataFrame, kind: TickKind, root: str, rows_per_file: int
) -> StreamJob:
    store = kind.store(ticks.sparkSession, root)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append_once(batch_df, batch_id, rows_per_file)

    def view(df: DataFrame) -> DataFrame:
        return df.select(*kind.columns, "date", "hour")

    return StreamJob.for_each_batch(kind.with_folders(ticks), store, append_batch, view)
