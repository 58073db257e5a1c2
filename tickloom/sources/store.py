"""A partitioned Parquet table with safe partition overwrites."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Row,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.operators.frames import empty_dataframe
from tickloom.settings import SERIES
from tickloom.sources.files import FileSystem, ScratchDirectory, folder_name, parent

DAILY_PARTITION_COLUMNS = (*SERIES, "date")
HOURLY_PARTITION_COLUMNS = (*DAILY_PARTITION_COLUMNS, "hour")

# Optional column on write: rows with the same partition and file index go to the same file.
FILE_INDEX_COLUMN = "_file_no"

# Maximum number of partitions read by path; above this, the whole table is listed and semi-joined.
MAX_NAMED_FOLDERS = 20_000

ROWS_PER_FILE = 1_000_000


def with_partition_fields(
    fields: Iterable[StructField], partition_columns: Sequence[str]
) -> StructType:
    """Add partition columns to a file's fields, typed as strings so hour ``07`` stays ``07``."""
    data_fields = [field for field in fields if field.name not in partition_columns]
    return StructType(
        data_fields + [StructField(name, StringType()) for name in partition_columns]
    )


def extract_partition_values(
    path: Column | str, partition_columns: Sequence[str]
) -> list[Column]:
    """Parse partition values from a path, with null for any missing partition column."""

    def extract_value(column: str) -> Column:
        encoded = F.nullif(F.regexp_extract(path, f".*/{column}=([^/]*)", 1), F.lit(""))
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))).alias(column)

    return list(map(extract_value, partition_columns))


def load_globs(reader: DataFrameReader, *patterns: str) -> DataFrame:
    """Load glob patterns using a reader with an explicit schema.

    If the only pattern matches nothing, return an empty DataFrame instead of raising.
    """
    try:
        return reader.load(list(patterns))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or len(patterns) > 1:
            raise
        return reader.load([])


@dataclass(frozen=True)
class ParquetStore:
    """A Parquet table under ``root``, partitioned by ``partitions`` and sorted by ``order``.

    If ``schema`` is omitted, it is inferred from the files. With ``shares_root``, files above the
    table's leaf partition directories are neither read nor modified. Only one job may use the
    store at a time; use `SharedStore` for concurrent writers.
    """

    spark: SparkSession
    root: str
    partitions: tuple[str, ...]
    order: tuple[str, ...] = ()
    schema: str | StructType | None = None
    shares_root: bool = False

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.root)

    def state_path(self, name: str) -> str:
        """Return a path for metadata that is stored with the table but hidden from readers."""
        return f"{self.root}/_state/{name}"

    def is_empty(self) -> bool:
        """Return whether the table has no data files."""
        return self._example_file({}) is None

    def read(self, **partition_filter: str) -> DataFrame:
        """Read the table, optionally filtered by partition values."""
        if not self.files.exists(self.root):
            raise FileNotFoundError(f"there is no table at {self.root}")
        reader = self.spark.read.format("parquet").schema(
            self._schema(partition_filter)
        )
        if self.shares_root and not self._has_sink_log():
            partition_glob = "/".join(
                [self.root, *(f"{name}=*" for name in self.partitions)]
            )
            df = load_globs(reader.option("basePath", self.root), partition_glob)
        else:
            df = reader.load(self.root)
        for column, value in partition_filter.items():
            df = df.filter(F.col(column) == value)
        return df

    def read_folders(self, wanted: DataFrame) -> DataFrame:
        """Read the partitions identified by the partition columns of ``wanted``."""
        partitions_df = wanted.select(*self.partitions).distinct()
        partition_rows = partitions_df.limit(MAX_NAMED_FOLDERS + 1).collect()
        if len(partition_rows) > MAX_NAMED_FOLDERS:
            return self.read().join(partitions_df, list(self.partitions), "left_semi")
        paths = self.files.existing(
            [f"{self.root}/{self._folder_name(row)}" for row in partition_rows]
        )
        schema = self._schema({})
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. A new attempt id keeps files left by a killed append out of the commit."""
        self.recover()
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").parquet(self.root)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        Use `rewrite` if ``df`` is derived from this store.
        """
        self.recover()
        self._replace_folders(df)

    def rewrite(
        self,
        df: DataFrame,
        partitions_df: DataFrame | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite partitions with rows derived from them, without losing data on a crash.

        The rows are fully staged before any partition is modified, and `recover` completes an
        interrupted overwrite. Partitions in ``partitions_df`` with no rows in ``df`` are moved to
        ``_state/emptied``. ``check`` validates the staged rows and may raise to abort without
        changing the store.
        """
        stage = ScratchDirectory(self.spark, self.state_path("staged"))
        try:
            df.write.parquet(f"{stage.path}/rows")
            staged_df = self.spark.read.schema(df.schema).parquet(f"{stage.path}/rows")
            if partitions_df is not None:
                written_partitions_df = staged_df.select(*self.partitions).distinct()
                emptied_partitions_df = partitions_df.select(*self.partitions).subtract(
                    written_partitions_df
                )
                emptied_partitions_df.write.parquet(f"{stage.path}/emptied")
            if check is not None:
                check(staged_df)
        except Exception:
            stage.discard()
            raise
        stage.touch(f"{stage.path}/pending")
        self._publish(stage.path)
        stage.discard()

    def recover(self) -> None:
        """Complete any interrupted write. Call this before reading rows for a rewrite."""
        self._refuse_sink_log()
        for marker in self.files.glob(self.state_path("staged/*/pending")):
            self._publish(parent(marker))

    def _refuse_sink_log(self) -> None:
        if self._has_sink_log():
            raise ValueError(
                f"{self.root} was written by Spark's file sink, and its readers see only the files "
                "in the sink's log; compact it into another folder and change that one"
            )

    def _publish(self, stage_path: str) -> None:
        staged_df = self.spark.read.parquet(f"{stage_path}/rows")
        self._replace_folders(staged_df)
        if self.files.exists(f"{stage_path}/emptied"):
            archive_dir = self.state_path(f"emptied/{stage_path.rpartition('/')[2]}")
            emptied_partitions = self.spark.read.parquet(
                f"{stage_path}/emptied"
            ).toLocalIterator()
            partition_paths = map(self._folder_name, emptied_partitions)
            self.files.move_all(
                (f"{self.root}/{path}", f"{archive_dir}/{path}")
                for path in partition_paths
            )
        self.files.rename(f"{stage_path}/pending", f"{stage_path}/published")

    def _replace_folders(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.root)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if FILE_INDEX_COLUMN in df.columns:
            repartitioned_df = df.repartition(*self.partitions, FILE_INDEX_COLUMN).drop(
                FILE_INDEX_COLUMN
            )
        else:
            # One file per partition, unless Spark splits a large partition across several tasks.
            repartitioned_df = df.hint("rebalance", *self.partitions)
        sorted_df = repartitioned_df.sortWithinPartitions(*self.partitions, *self.order)
        return sorted_df.write.partitionBy(*self.partitions)

    def _has_sink_log(self) -> bool:
        return self.files.exists(f"{self.root}/_spark_metadata")

    def _schema(self, partition_filter: dict[str, str]) -> str | StructType:
        if self.schema is not None:
            return self.schema
        sample_file = self._example_file(partition_filter)
        if sample_file is None:
            detail = f" for {partition_filter}" if partition_filter else ""
            raise FileNotFoundError(f"{self.root} holds no data files{detail}")
        return with_partition_fields(
            self.spark.read.parquet(sample_file).schema, self.partitions
        )

    def _example_file(self, partition_filter: dict[str, str]) -> str | None:
        return self.files.first_data_file(self.root, partition_filter)

    def _folder_name(self, folder: Row) -> str:
        return "/".join(folder_name(name, folder[name]) for name in self.partitions)
