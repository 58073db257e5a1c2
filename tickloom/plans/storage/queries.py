"""Partition layouts, schemas and maintenance of the tick stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import maintenance
from tickloom.operators.feeds import decode_quotes
from tickloom.operators.frames import tagged_union
from tickloom.operators.quality import build_date_catalog
from tickloom.plans import inputs
from tickloom.sources.quotes import scan_quotes
from tickloom.sources.store import HOURLY_PARTITION_COLUMNS
from tickloom.sources.tables import Tables
from tickloom.sources.ticks import QUOTES, TRADES
from tickloom.sources.workspace import new_temp_path
from tickloom.streaming import job
from tickloom.streaming.ingest import ingest_quotes

_NUM_APPENDS = 3


def tob_layout_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all quotes from a store of hourly shards and flat daily files, one layout per day."""
    return scan_quotes(spark, inputs.build_mixed_layout_store(spark, folder))


def normalize_quote_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Union all four recorders' quotes in a common schema, with the table name as ``source``."""
    tables = Tables(spark, folder)
    table_names = ("tob_ticks", "tob_flat", "tob_text", "tob_nanos")
    return tagged_union(
        {name: tables.quotes(name) for name in table_names}, "source"
    ).drop("u")


def date_partition_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the date partitions available for each series in each store."""
    tables = Tables(spark, folder)
    hourly_quotes = tables.quotes("tob_ticks")
    flat_quotes = tables.quotes("tob_flat")
    return build_date_catalog(
        hourly_quotes, flat_quotes, tables.trades(), tables.levels()
    )


def tick_backfill_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw feed into the quote store and return each row with its merge ``action``."""
    tables = Tables(spark, folder)
    root = new_temp_path(spark, "quotes")
    QUOTES.append(tables.read("tob_ticks"), root)
    changes = maintenance.merge_quote_ticks(decode_quotes(tables.feed("ticker")), root)
    tick_struct = F.struct(*QUOTES.columns).alias("tick")
    merged_df = QUOTES.store(spark, root).read().select(tick_struct)
    annotated_df = merged_df.join(changes.select(tick_struct, "action"), "tick", "left")
    return annotated_df.select("tick.*", "action").fillna("kept", ["action"])


def quote_store_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a mixed-layout store by date, initially and after ingest, merge and compaction."""
    root = inputs.build_mixed_layout_store(spark, folder)
    summaries = {"initial": maintenance.summarize_quote_partitions(spark, root)}
    job.run([ingest_quotes(Tables(spark, folder, streaming=True).feed("ticker"), root)])
    summaries["ingested"] = maintenance.summarize_quote_partitions(spark, root)
    maintenance.merge_quote_ticks(
        decode_quotes(Tables(spark, folder).feed("ticker")), root
    )
    summaries["merged"] = maintenance.summarize_quote_partitions(spark, root)
    maintenance.compact(spark, QUOTES, root)
    summaries["compacted"] = maintenance.summarize_quote_partitions(spark, root)
    return tagged_union(summaries, "stage")


def tick_shard_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Append the trades in several batches, compact the store and summarize each partition."""
    trades = Tables(spark, folder).trades()
    root = new_temp_path(spark, "trades")
    for batch_df in trades.randomSplit([1.0] * _NUM_APPENDS, seed=0):
        TRADES.append(batch_df, root)
    stats_before = maintenance.compact(spark, TRADES, root)
    stats_after = maintenance.summarize_trade_partitions(spark, root)
    files_before = stats_before.select(
        *HOURLY_PARTITION_COLUMNS, F.col("files").alias("files_before")
    )
    return stats_after.join(files_before, list(HOURLY_PARTITION_COLUMNS)).select(
        *stats_after.drop("n_files").columns,
        "files_before",
        F.col("n_files").alias("files_after"),
    )
