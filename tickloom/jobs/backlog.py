"""Ingest a backlog of feed files in bounded micro-batches. Excess input is deferred, never dropped."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.frames import tagged_union
from tickloom.sources import schemas
from tickloom.sources.store import HOURLY_PARTITION_COLUMNS
from tickloom.sources.tables import read_file_stream
from tickloom.sources.ticks import DEPTH, QUOTES, TRADES, TickKind
from tickloom.streaming import ingest, job

# Typical row count at which each feed's collector rolls over to a new shard.
SHARD_ROWS = {"ticker": 2000, "trade": 3000, "depth": 1000}

_TICK_KINDS = {"ticker": QUOTES, "trade": TRADES, "depth": DEPTH}
_INGESTORS = {
    "ticker": ingest.ingest_quotes,
    "trade": ingest.ingest_trades,
    "depth": ingest.ingest_depth,
}


def ingest_backlog(
    spark: SparkSession,
    backlog_paths: Mapping[str, str],
    output: str,
    files_per_batch: int,
    rows_per_file: Mapping[str, int] = SHARD_ROWS,
) -> DataFrame:
    """Ingest directories of ``ticker``, ``trade`` and ``depth`` messages into ``output/<feed>``.

    Returns, per hourly partition, the row count, first and last timestamps, file count, maximum
    rows per file, and the feed's total micro-batch count across all runs. An interrupted run
    resumes where it stopped.
    """
    roots = {feed: f"{output}/{feed}" for feed in backlog_paths}

    def build_ingest_job(feed: str) -> job.StreamJob:
        messages = read_file_stream(
            spark, backlog_paths[feed], schemas.FEED, files_per_batch
        )
        return _INGESTORS[feed](messages, roots[feed], rows_per_file[feed])

    job.run([build_ingest_job(feed) for feed in backlog_paths])
    summaries = {
        feed: _summarize_hourly_partitions(spark, _TICK_KINDS[feed], root)
        for feed, root in roots.items()
    }
    return tagged_union(summaries, "feed")


def _summarize_hourly_partitions(
    spark: SparkSession, kind: TickKind, root: str
) -> DataFrame:
    store = kind.store(spark, root)
    by_file = store.read().groupBy(*HOURLY_PARTITION_COLUMNS, "_metadata.file_name")
    file_stats = by_file.agg(
        F.count("*").alias("n"),
        F.min(kind.time).alias("first"),
        F.max(kind.time).alias("last"),
    )
    return file_stats.groupBy(*HOURLY_PARTITION_COLUMNS).agg(
        F.sum("n").alias("n_rows"),
        F.min("first").alias("first_ms"),
        F.max("last").alias("last_ms"),
        F.count("*").alias("n_files"),
        F.max("n").alias("max_file_rows"),
        (F.lit(store.last_batch()).cast("long") + 1).alias("feed_batches"),
    )
