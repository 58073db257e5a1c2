"""Maintenance jobs: feed audits, and tick store upserts, partition statistics and compaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR_MS, ceil_div, floor_to, utc_date
from tickloom.operators import feeds
from tickloom.operators.frames import broadcast_if_small
from tickloom.settings import SERIES
from tickloom.sources import schemas
from tickloom.sources.quotes import Series, filter_series, scan_store
from tickloom.sources.shared import StagedRewrite
from tickloom.sources.store import (
    DAILY_PARTITION_COLUMNS,
    FILE_INDEX_COLUMN,
    HOURLY_PARTITION_COLUMNS,
    ROWS_PER_FILE,
    ParquetStore,
)
from tickloom.sources.ticks import QUOTES, TRADES, TickKind
from tickloom.sources.workspace import materialize


def audit_feeds(
    named_feeds: Mapping[str, DataFrame], quarantine_path: str
) -> DataFrame:
    """Count messages by feed, series and verdict, and write rejected ones to ``quarantine_path``.

    Messages are parsed once: accepted ones are aggregated to counts, and rejected ones keep their
    raw payload. A rerun overwrites the quarantine partitions for the same feed and date.
    """
    validated = feeds.validate_feeds(named_feeds)
    # Count duplicates per input partition to bound the number of rows that one row explodes into.
    message = F.struct("ts_recv_ms", "value", F.spark_partition_id().alias("origin"))
    message_counts = materialize(
        validated.withColumn(
            "rejected", F.when(F.col("verdict") != feeds.ACCEPTED, message)
        )
        .groupBy("feed", *SERIES, "verdict", "rejected")
        .agg(
            F.count("*").alias("messages"),
            F.min("ts_recv_ms").alias("first_ms"),
            F.max("ts_recv_ms").alias("last_ms"),
        )
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.col("messages").cast("int")))
    rejected = message_counts.filter(F.col("rejected").isNotNull()).select(
        "*", "rejected.*", copies
    )
    date = utc_date(F.timestamp_millis("ts_recv_ms")).alias("date")
    ParquetStore(
        validated.sparkSession, quarantine_path, ("feed", "date"), ("ts_recv_ms",)
    ).overwrite(
        rejected.select(*schemas.column_names(schemas.FEED), "verdict", "feed", date)
    )
    return message_counts.groupBy(
        "feed", "exchange", F.upper("symbol").alias("symbol"), "verdict"
    ).agg(
        F.sum("messages").alias("messages"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )


def merge_quote_ticks(
    incoming: DataFrame, root: str, series: Sequence[Series] = ()
) -> DataFrame:
    """Upsert replayed quote ticks into a store and deduplicate, optionally for only some series.

    The deduplication key is the series and update id ``u``, or the whole tick if ``u`` is null. The
    earliest received tick is kept, even across hourly partitions. A single pass finds the new,
    superseded and duplicate updates, and only partitions containing one are reread and rewritten.
    Returns the upserted ticks with an ``action`` of ``inserted`` or ``updated``.
    """
    store = QUOTES.store(incoming.sparkSession, root)
    store.recover()
    value_columns = ("ts_recv_ms", "bid_px", "ask_px", "bid_sz", "ask_sz")
    fallback_key = F.when(F.col("u").isNull(), F.struct(*value_columns)).alias(
        "anonymous"
    )
    dedup_key = F.struct("u", *SERIES, fallback_key)
    is_new = F.col("is_new")
    # All duplicates of an update share this hash, which sorts much faster than the full key.
    key_hash = F.xxhash64(F.coalesce("u", "ts_recv_ms"), *SERIES)

    existing = store.read().select(*QUOTES.columns, F.lit(False).alias("is_new"))
    all_ticks = filter_series(
        existing.union(incoming.select(*QUOTES.columns, F.lit(True))), series
    )
    n_same_hash = F.count("*").over(Window.partitionBy("lot"))
    counted = all_ticks.withColumn("lot", key_hash).withColumn("n_alike", n_same_hash)
    candidates = counted.filter(is_new | (F.col("n_alike") > 1))
    stored_hour = F.when(~is_new, floor_to(F.col("ts_recv_ms"), HOUR_MS))
    deduplicated = candidates.groupBy("lot", "u", *SERIES, fallback_key).agg(
        F.min(F.struct(*value_columns, is_new)).alias("earliest"),
        F.count(stored_hour).alias("n_stored"),
        F.collect_set(stored_hour).alias("stored_hours"),
    )
    earliest = deduplicated.select(
        *SERIES, "u", "earliest.*", "n_stored", "stored_hours"
    )
    upserts = materialize(earliest.filter(is_new | (F.col("n_stored") > 1)))

    affected_ts = F.explode(F.array_append("stored_hours", F.col("ts_recv_ms"))).alias(
        "ts_recv_ms"
    )
    affected_partitions = QUOTES.with_folders(upserts.select(*SERIES, affected_ts))
    join_keys = key_hash.alias("lot"), dedup_key.alias("update")
    unchanged = store.read_folders(affected_partitions).select("*", *join_keys)
    unchanged = unchanged.join(
        upserts.select(*join_keys), ["lot", "update"], "left_anti"
    )
    merged = unchanged.select(*QUOTES.columns).union(upserts.select(*QUOTES.columns))
    store.rewrite(QUOTES.with_folders(merged), affected_partitions)

    action = F.when(F.col("n_stored") == 0, "inserted").otherwise("updated")
    return upserts.filter(is_new).select(*QUOTES.columns, action.alias("action"))


def compute_partition_stats(store: ParquetStore, **aggs: Column) -> DataFrame:
    """Return ``n_rows``, the number of data ``files`` and any extra aggregates per partition."""
    return _sizes(store.read(), store.partitions, **aggs)


def summarize_trade_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the currently visible rows and files in each partition of a trade store."""
    aggs = {
        "first_ms": F.min(TRADES.time),
        "last_ms": F.max(TRADES.time),
        "notional_usdt": F.sum("notional_usdt"),
    }
    hourly_stats = compute_partition_stats(TRADES.store(spark, root), **aggs)
    return materialize(
        hourly_stats.select(
            *HOURLY_PARTITION_COLUMNS, "n_rows", *aggs, F.col("files").alias("n_files")
        )
    )


def summarize_quote_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the currently visible rows and files of a quote store per series and date."""
    # Count distinct ids exactly with 64-bit bitmaps, so that nearby ids share one shuffled row.
    word_index = F.shiftright("u", 6).alias("word")
    bit_mask = F.expr("shiftleft(1L, int(u & 63))")
    quotes = scan_store(spark, root)
    group_keys = [*DAILY_PARTITION_COLUMNS, "layout"]
    id_counts = quotes.groupBy(word_index, *group_keys).agg(
        F.bit_count(F.bit_or(bit_mask)).alias("n_ids")
    )
    files = quotes.select(*group_keys, "file").distinct()
    totals = quotes.groupBy(*group_keys).agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("bid").alias("bid_sum"),
        F.sum("ask").alias("ask_sum"),
    )
    ids_and_files = id_counts.unionByName(files, allowMissingColumns=True)
    by_date = totals.unionByName(ids_and_files, allowMissingColumns=True).groupBy(
        *group_keys
    )
    return materialize(
        by_date.agg(
            F.sum("n_rows").alias("n_rows"),
            F.coalesce(F.sum("n_ids"), F.lit(0)).alias("n_ids"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("bid_sum").alias("bid_sum"),
            F.sum("ask_sum").alias("ask_sum"),
            F.count("file").alias("n_files"),
        )
    )


@dataclass(frozen=True)
class StagedCompaction:
    """Validated but uncommitted compaction output, with the pre-compaction partition stats."""

    rewrite: StagedRewrite
    sizes: DataFrame

    def commit(self) -> None:
        """Commit the staged files and clean up after any writers that failed in the meantime."""
        self.rewrite.commit()
        self.rewrite.store.sweep()


def compact(
    spark: SparkSession,
    kind: TickKind,
    root: str,
    target: str | None = None,
    date: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Run `prepare_compaction` and commit it. Returns the pre-compaction `compute_partition_stats`."""
    compaction = prepare_compaction(spark, kind, root, target, date, rows_per_file)
    compaction.commit()
    return compaction.sizes


def prepare_compaction(
    spark: SparkSession,
    kind: TickKind,
    root: str,
    target: str | None = None,
    date: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> StagedCompaction:
    """Stage a rewrite of the partitions with more files than needed, for one ``date`` or all dates.

    Each new file is sorted by time, and row counts are validated before any shard is replaced.
    Shards that a collector adds concurrently are left untouched. If ``target`` is given, a
    compacted copy of the shards is written there instead. Flat daily files are neither modified
    nor copied.
    """
    source = kind.store(spark, root)
    destination = kind.store(spark, target or root)
    shards = source.read().filter(F.col("date") == date if date else F.lit(True))
    partition_stats = materialize(_sizes(shards, HOURLY_PARTITION_COLUMNS))
    plan = partition_stats.withColumn(
        "files_needed", ceil_div(F.col("n_rows"), rows_per_file)
    )
    in_place = destination.root == source.root
    if in_place:
        plan = plan.filter(F.col("files") > F.col("files_needed"))

    def validate_row_counts(staged: DataFrame) -> None:
        counts = plan.join(
            staged.groupBy(*HOURLY_PARTITION_COLUMNS).count(),
            list(HOURLY_PARTITION_COLUMNS),
            "full",
        )
        mismatch = counts.filter(~F.col("n_rows").eqNullSafe(F.col("count"))).first()
        if mismatch is not None:
            raise RuntimeError(
                f"compaction of {root} would change a row count: {mismatch}"
            )

    hashed_rows = shards.withColumn(
        "lot", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    assigned_rows = hashed_rows.join(
        broadcast_if_small(plan), list(HOURLY_PARTITION_COLUMNS)
    ).select(
        *kind.columns,
        "date",
        "hour",
        F.pmod("lot", "files_needed").alias(FILE_INDEX_COLUMN),
    )
    shards_to_replace = shards if in_place else None
    return StagedCompaction(
        destination.prepare(
            assigned_rows, shards_to_replace, check=validate_row_counts
        ),
        partition_stats,
    )


def _sizes(
    df: DataFrame, partition_columns: Sequence[str], **aggs: Column
) -> DataFrame:
    rows = df.withColumn("file", F.col("_metadata.file_name"))
    aggs = {"n_rows": F.count("*"), "files": F.countDistinct("file"), **aggs}
    return rows.groupBy(*partition_columns).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
