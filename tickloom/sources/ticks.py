"""Schemas and partition layouts for stored quote, trade and depth ticks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import date_hour_partition_columns, utc_date
from tickloom.operators.normalize import as_timestamp, resolve_aliases
from tickloom.sources import schemas
from tickloom.sources.files import FileSystem
from tickloom.sources.shared import SharedStore
from tickloom.sources.store import DAILY_PARTITION_COLUMNS, HOURLY_PARTITION_COLUMNS


@dataclass(frozen=True)
class TickKind:
    """A tick type with a ``schema``, partitioned hourly by the epoch-millisecond column ``time``.

    If ``with_flat_files`` is set, its store may also contain daily files in the legacy layout.
    """

    name: str
    schema: str
    time: str
    with_flat_files: bool = False

    @property
    def columns(self) -> list[str]:
        return schemas.column_names(self.schema)

    def store(self, spark: SparkSession, root: str) -> SharedStore:
        schema = f"{self.schema}, date string, hour string"
        return SharedStore(
            spark,
            root,
            HOURLY_PARTITION_COLUMNS,
            (self.time,),
            schema,
            self.with_flat_files,
        )

    def with_folders(self, ticks_df: DataFrame) -> DataFrame:
        """Add ``date`` and ``hour`` partition columns derived from each row's timestamp."""
        return ticks_df.withColumns(
            date_hour_partition_columns(F.timestamp_millis(self.time))
        )

    def append(self, ticks_df: DataFrame, root: str) -> None:
        """Append a batch of ticks to the store at ``root``."""
        self.store(ticks_df.sparkSession, root).append(self.with_folders(ticks_df))

    def read(self, spark: SparkSession, *locations: str) -> DataFrame:
        """Read ticks from the first location with data files, either a store or a plain table."""
        for location in locations:
            if FileSystem(spark, location).first_data_file(location):
                scan = partial(spark.read.schema(self.schema).parquet, location)
                return (
                    self.store(spark, location)
                    .between_rewrites(scan)
                    .select(*self.columns)
                )
        raise FileNotFoundError(
            f"there are no {self.name} files under {' or '.join(locations)}"
        )


QUOTES = TickKind("quote", schemas.QUOTE_TICKS, "ts_recv_ms", with_flat_files=True)
TRADES = TickKind("trade", schemas.TRADE_TICKS, "ts_event_ms")
DEPTH = TickKind("depth", schemas.DEPTH_LEVELS, "ts_event_ms")


def append_flat_quotes(quotes_df: DataFrame, root: str) -> None:
    """Append quotes with a ``ts`` time column to a store, using the legacy daily layout."""
    dated_df = quotes_df.withColumn(
        "date", utc_date(as_timestamp(quotes_df.schema["ts"]))
    )
    SharedStore(quotes_df.sparkSession, root, DAILY_PARTITION_COLUMNS, ("ts",)).append(
        dated_df
    )


def append_recorded_quotes(quotes_df: DataFrame, root: str) -> None:
    """Append any recorder's quotes as hourly shards, preserving their column names and types.

    Rows without a parseable timestamp go to the first hourly partition of 1970, so they are not
    mistaken for the latest date.
    """
    timestamp = F.coalesce(
        as_timestamp(resolve_aliases(quotes_df)["ts"]), F.timestamp_millis(F.lit(0))
    )
    SharedStore(quotes_df.sparkSession, root, HOURLY_PARTITION_COLUMNS).append(
        quotes_df.withColumns(date_hour_partition_columns(timestamp))
    )
