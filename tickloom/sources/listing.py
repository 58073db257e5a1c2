"""List a tick store's files as a DataFrame and reduce a selection to a minimal set of paths."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.settings import SERIES
from tickloom.sources.files import FileSystem
from tickloom.sources.shared import SharedStore
from tickloom.sources.store import (
    DAILY_PARTITION_COLUMNS,
    HOURLY_PARTITION_COLUMNS,
    extract_partition_values,
    load_globs,
)
from tickloom.sources.workspace import materialize

DATA_FILE_GLOB = "*.parquet"

# A file overwritten at the same path has a different size or modification time.
FILE_IDENTITY_COLUMNS = ("file", "length", "modified")


@dataclass(frozen=True)
class FileListing:
    """A listing of a store's data files.

    ``files`` holds each file's `FILE_IDENTITY_COLUMNS`, series, date, hour and ``wanted`` flag.
    ``whole`` names the partition level at which the listing is complete: if it includes one file
    from such a partition, it includes all of them.
    """

    root: str
    files: DataFrame
    whole: tuple[str, ...]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        root: str,
        dir_globs: Sequence[str] | None = None,
        complete_level: tuple[str, ...] = (),
    ) -> FileListing:
        """List the data files under ``root``, or only in directories matching ``dir_globs``."""
        patterns = [f"{root}/exchange=*"] if dir_globs is None else dir_globs
        store = SharedStore(spark, root, HOURLY_PARTITION_COLUMNS)
        binary_files = store.between_rewrites(
            lambda: read_binary_files(spark, patterns)
        )
        files = binary_files.select(
            *FILE_IDENTITY_COLUMNS,
            *extract_partition_values("file", HOURLY_PARTITION_COLUMNS),
            F.lit(True).alias("wanted"),
        )
        return cls(root, materialize(files.filter(_has_valid_date())), complete_level)

    def with_columns(self, **columns: Column) -> FileListing:
        return replace(self, files=self.files.withColumns(columns))

    def paths_by(self, group_key: Column) -> list[Row]:
        """Group ``wanted`` files by a string key into rows of ``kind, paths, example``.

        If every file in a directory is selected and in the same group, the directory path replaces
        them. This prunes scans by series, date and hour, and lists individual files only where an
        hour contains multiple groups.
        """
        group_key = F.when(F.col("wanted"), group_key).otherwise("").alias("kind")
        files = self.files.select(
            *HOURLY_PARTITION_COLUMNS, group_key, F.col("file").alias("path"), "file"
        )
        paths_df = files.repartition(*DAILY_PARTITION_COLUMNS)
        for level in (
            level
            for level in (HOURLY_PARTITION_COLUMNS, DAILY_PARTITION_COLUMNS, SERIES)
            if len(level) >= len(self.whole)
        ):
            partition_window = Window.partitionBy(*level)
            is_uniform = F.min("kind").over(partition_window) == F.max("kind").over(
                partition_window
            )
            partition_dir = F.regexp_extract("file", f"(.*/{level[-1]}=[^/]*)/", 1)
            path = F.when(is_uniform & (partition_dir != ""), partition_dir).otherwise(
                F.col("path")
            )
            grouped_by_path = paths_df.withColumn("path", path).groupBy(
                *level, "kind", "path"
            )
            paths_df = grouped_by_path.agg(F.min("file").alias("file"))
        paths = F.sort_array(F.collect_set("path")).alias("paths")
        groups_df = (
            paths_df.filter("kind != ''")
            .groupBy("kind")
            .agg(paths, F.min("file").alias("example"))
        )
        return sorted(groups_df.collect())


def read_binary_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Recursively load matching data files with `FILE_IDENTITY_COLUMNS` and lazy ``content``."""
    reader = spark.read.format("binaryFile")
    files = load_globs(
        reader.options(recursiveFileLookup=True, pathGlobFilter=DATA_FILE_GLOB),
        *patterns,
    )
    return files.withColumnsRenamed({"path": "file", "modificationTime": "modified"})


def list_date_partitions(spark: SparkSession, root: str, series_glob: str) -> DataFrame:
    """Return each date partition's ``folder`` under ``series_glob``, without listing its files."""
    paths = FileSystem(spark, root).glob(f"{series_glob}/date=????-??-??")
    partitions_df = spark.createDataFrame(
        pa.table({"folder": pa.array(paths, pa.string())})
    )
    return partitions_df.select(
        "folder", *extract_partition_values("folder", DAILY_PARTITION_COLUMNS)
    ).filter(_has_valid_date())


def _has_valid_date() -> Column:
    return F.col("date").try_cast("date").isNotNull()
