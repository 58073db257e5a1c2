"""Read quote ticks from a plain table or from a store of hourly shards and flat daily files.

A store is partitioned by ``exchange=/symbol=/date=``. A date partition holds either ``hour=``
subpartitions or flat files. If it has both, only the hourly shards are read, to avoid counting the
day twice. Each file is read with its own column names and types, so recorders with different
schemas can share a store or even a partition.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, HOUR_MS, add_millis, utc_date
from tickloom.operators.frames import broadcast_if_small, left_join_lookup
from tickloom.operators.normalize import (
    COLUMN_ALIASES,
    normalize_quotes,
    filter_time_range,
    resolve_aliases,
)
from tickloom.settings import SERIES
from tickloom.sources.files import FileSystem, folder_name, literal
from tickloom.sources.listing import DATA_FILE_GLOB, FileListing, list_date_partitions
from tickloom.sources.manifest import Manifest
from tickloom.sources.store import (
    DAILY_PARTITION_COLUMNS,
    HOURLY_PARTITION_COLUMNS,
    ParquetStore,
    with_partition_fields,
)
from tickloom.sources.workspace import materialize

ALL_DATES = "*"
LATEST_DATE = "latest"

Series = tuple[str, str]


def filter_series(df: DataFrame, series: Sequence[Series]) -> DataFrame:
    """Filter to the given ``(exchange, symbol)`` pairs, or return all rows if none are given."""
    conditions = [
        (F.col("exchange") == exchange) & (F.col("symbol") == symbol)
        for exchange, symbol in series
    ]
    return df.filter(reduce(or_, conditions)) if conditions else df


def scan_quotes(
    spark: SparkSession,
    source: str,
    series: Sequence[Series] = (),
    date: str = ALL_DATES,
    lead_in_ms: int = 0,
    manifest: str | None = None,
) -> DataFrame:
    """Read normalized quotes for all dates, one ``YYYY-MM-DD`` or each series' ``latest`` date.

    Rows read from a store include a ``layout`` column. When a date is selected, ticks less than
    ``lead_in_ms`` before it are included and assigned to that ``date``, because they belong to its
    first bar. A store's file metadata is cached in the ``manifest`` directory for later scans.
    """
    if date not in (ALL_DATES, LATEST_DATE):
        date = dt.date.fromisoformat(date).isoformat()
    fs = FileSystem(spark, source)
    if fs.exists(f"{source}/_spark_metadata"):
        # Spark's file sink wrote this table, and only its log records which files are committed.
        table_df = (
            ParquetStore(spark, source, HOURLY_PARTITION_COLUMNS)
            .read()
            .withColumn("layout", F.lit("hourly"))
        )
        return _filter_table_by_date(
            filter_series(table_df, series), date, lead_in_ms, ("date", "layout")
        )
    if fs.glob(f"{source}/exchange=*"):
        return scan_store(spark, source, series, date, lead_in_ms, manifest).drop(
            "file"
        )
    if fs.first_data_file(source) is None:
        raise FileNotFoundError(f"there are no quote files under {source}")
    return _filter_table_by_date(
        filter_series(spark.read.parquet(source), series), date, lead_in_ms, ()
    )


def scan_store(
    spark: SparkSession,
    root: str,
    series: Sequence[Series] = (),
    date: str = ALL_DATES,
    lead_in_ms: int = 0,
    manifest: str | None = None,
) -> DataFrame:
    """Read a store as `scan_quotes` does, adding each row's source ``file``.

    Only the partitions for the requested date and the previous day are listed. The date is
    resolved per series.
    """
    series_paths = [
        "/".join(map(folder_name, SERIES, pair)) for pair in dict.fromkeys(series)
    ]
    series_glob = f"{root}/{{{','.join(series_paths or ['exchange=*/symbol=*'])}}}"
    if date == ALL_DATES:
        listing = (
            FileListing.of(spark, root, [series_glob], SERIES)
            if series
            else FileListing.of(spark, root)
        )
    elif date == LATEST_DATE:
        listing = _list_latest_partitions(
            root, list_date_partitions(spark, root, series_glob)
        )
    else:
        listing = FileListing.of(
            spark,
            root,
            [f"{series_glob}/date={{{_get_previous_date(date)},{date}}}"],
            DAILY_PARTITION_COLUMNS,
        )
    inspection = Manifest(spark, manifest).inspect(
        select_files_for_date(listing, date, lead_in_ms)
    )
    inspection.save()
    quotes_df = read_quotes(inspection.listing, lead_in_ms)
    if quotes_df is None:
        series_label = f"series {list(series)}" if series else "any series"
        raise FileNotFoundError(
            f"no quote file under {root} matches date {date!r} and {series_label}"
        )
    return quotes_df


def select_files_for_date(
    listing: FileListing, date: str = ALL_DATES, lead_in_ms: int = 0
) -> FileListing:
    """Flag a date's files as ``wanted``. ``is_eve`` marks previous-day files read for lead-in."""
    is_flat = F.col("hour").isNull()
    is_visible = ~is_flat | F.min(is_flat).over(
        Window.partitionBy(*DAILY_PARTITION_COLUMNS)
    )
    if date == ALL_DATES:
        return listing.with_columns(wanted=is_visible, is_eve=F.lit(False))
    target_date = F.max("date") if date == LATEST_DATE else F.lit(date)
    target_dates_df = listing.files.groupBy(*SERIES).agg(target_date.alias("chosen"))
    days_before = F.date_diff("chosen", "date")
    hours_to_midnight = F.coalesce(23 - F.col("hour").try_cast("long"), F.lit(0))
    is_lead_in = (days_before == 1) & (hours_to_midnight * HOUR_MS < lead_in_ms)
    dated_listing = replace(
        listing, files=left_join_lookup(listing.files, target_dates_df, SERIES)
    )
    return dated_listing.with_columns(
        wanted=is_visible & (is_lead_in | (days_before == 0)), is_eve=is_lead_in
    )


def read_quotes(listing: FileListing, lead_in_ms: int = 0) -> DataFrame | None:
    """Read quotes from the inspected files flagged by `select_files_for_date`.

    Files with the same quote schema share one native scan over explicit directory paths. Returns
    None if no files are flagged.
    """
    spark = listing.files.sparkSession
    known_aliases = [alias for aliases in COLUMN_ALIASES.values() for alias in aliases]
    quote_columns = F.filter(
        "columns", lambda column: F.lower(column["name"]).isin(known_aliases)
    )
    layout = F.when(F.col("hour").isNull(), "flat").otherwise("hourly")
    group_key = F.to_json(
        F.struct(layout.alias("layout"), "is_eve", F.sort_array(quote_columns))
    )

    def scan_file_group(file_group: Row) -> DataFrame:
        layout, is_lead_in, _ = json.loads(file_group.kind).values()
        try:
            fields = resolve_aliases(
                spark.read.parquet(literal(file_group.example))
            ).values()
        except ValueError as error:
            raise ValueError(f"{file_group.example} has {error}") from None
        schema = with_partition_fields(
            fields,
            HOURLY_PARTITION_COLUMNS if layout == "hourly" else DAILY_PARTITION_COLUMNS,
        )
        reader = spark.read.schema(schema).options(
            basePath=listing.root, pathGlobFilter=DATA_FILE_GLOB
        )
        raw_df = reader.parquet(*map(literal, file_group.paths))
        with_file_df = raw_df.withColumn("file", F.col("_metadata.file_path"))
        quotes_df = normalize_quotes(with_file_df, ("date", "file"))
        if is_lead_in:
            next_date = F.date_add(F.to_date("date"), 1).cast("string")
            quotes_df = _trim_to_lead_in(
                quotes_df.withColumn("date", next_date), lead_in_ms
            )
        return quotes_df.withColumn("layout", F.lit(layout))

    scans = list(map(scan_file_group, listing.paths_by(group_key)))
    return reduce(DataFrame.unionByName, scans) if scans else None


def _list_latest_partitions(root: str, partitions_df: DataFrame) -> FileListing:
    """List the files of each series' latest non-empty date partition and the day before it."""
    age_days = F.date_diff(F.max("date").over(Window.partitionBy(*SERIES)), "date")
    while True:
        recent_df = partitions_df.withColumn("age", age_days).filter("age <= 1")
        paths = [literal(row.folder) for row in recent_df.select("folder").collect()]
        listing = FileListing.of(
            partitions_df.sparkSession, root, paths, DAILY_PARTITION_COLUMNS
        )
        empty_partitions_df = recent_df.filter("age = 0").join(
            listing.files, list(DAILY_PARTITION_COLUMNS), "anti"
        )
        if empty_partitions_df.isEmpty():
            return listing
        partitions_df = materialize(
            partitions_df.join(empty_partitions_df.select("folder"), "folder", "anti")
        )


def _filter_table_by_date(
    raw_df: DataFrame, date: str, lead_in_ms: int, extra_columns: tuple[str, ...]
) -> DataFrame:
    """Select dates with filters that allow partition and row group pruning where available."""

    def normalize_with_date(df: DataFrame) -> DataFrame:
        quotes_df = normalize_quotes(df, extra_columns)
        return (
            quotes_df
            if "date" in extra_columns
            else quotes_df.withColumn("date", utc_date("ts"))
        )

    def filter_date_range(start_date: str, end_date: str) -> DataFrame:
        df = filter_time_range(
            raw_df,
            _date_to_epoch_ms(start_date) - lead_in_ms,
            _date_to_epoch_ms(end_date) + DAY_MS,
        )
        return normalize_with_date(df).filter(
            F.col("date").between(_get_previous_date(start_date), end_date)
        )

    if date == ALL_DATES:
        return normalize_with_date(raw_df)
    if date != LATEST_DATE:
        return _trim_to_lead_in(
            filter_date_range(date, date).withColumn("date", F.lit(date)), lead_in_ms
        )
    latest_dates_df = materialize(
        normalize_with_date(raw_df).groupBy(*SERIES).agg(F.max("date").alias("newest"))
    )
    n_series, start_date, end_date = latest_dates_df.agg(
        F.count("*"), F.min("newest"), F.max("newest")
    ).first()
    if start_date is None:
        raise FileNotFoundError("there is no date with a quote tick")
    quotes_df = left_join_lookup(
        filter_date_range(start_date, end_date),
        broadcast_if_small(latest_dates_df, n_series),
        SERIES,
    )
    return _trim_to_lead_in(
        quotes_df.withColumn("date", F.col("newest")).drop("newest"), lead_in_ms
    )


def _trim_to_lead_in(quotes_df: DataFrame, lead_in_ms: int) -> DataFrame:
    midnight = F.timestamp_millis(F.unix_date(F.to_date("date")).cast("long") * DAY_MS)
    return quotes_df.filter(
        (F.col("ts") >= midnight) | (add_millis("ts", lead_in_ms) > midnight)
    )


def _get_previous_date(date: str) -> str:
    return (dt.date.fromisoformat(date) - dt.timedelta(days=1)).isoformat()


def _date_to_epoch_ms(date: str) -> int:
    return (dt.date.fromisoformat(date) - dt.date(1970, 1, 1)).days * DAY_MS
