"""Read a directory of market data tables, each a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.normalize import as_timestamp, normalize_quotes
from tickloom.sources import schemas

FEEDS = ("ticker", "trade", "depth")

FILES_PER_BATCH = 1000

# By default, Spark ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "365000d"

_TABLE_SCHEMAS = {
    "ticker_feed": schemas.FEED,
    "trade_feed": schemas.FEED,
    "depth_feed": schemas.FEED,
    "tob_ticks": schemas.QUOTE_TICKS,
    "trade_ticks": schemas.TRADE_TICKS,
    "depth_levels": schemas.DEPTH_LEVELS,
    "signal_scores": schemas.SIGNAL_SCORES,
}


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet file, or a landing directory of Parquet files, as a stream.

    Files are tracked by path only: each is read once, regardless of its age or any redelivery.
    A micro-batch reads at most ``files_per_batch`` files and defers the rest to later batches.
    """
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _UNLIMITED_FILE_AGE}
    reader = spark.readStream.schema(schema).options(**options)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{parent_dir or '.'}/{{{name}}}")


@dataclass(frozen=True)
class Tables:
    """Reader for the tables under ``folder``, in batch mode unless ``streaming`` is set."""

    spark: SparkSession
    folder: str
    streaming: bool = False

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Batch reads infer the schema if it has none."""
        if self.streaming:
            return read_file_stream(self.spark, self.path(name), _TABLE_SCHEMAS[name])
        reader = (
            self.spark.read.schema(_TABLE_SCHEMAS[name])
            if name in _TABLE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def quotes(self, name: str = "tob_ticks") -> DataFrame:
        """Read a quote table and normalize its schema."""
        return normalize_quotes(self.read(name))

    def trades(self) -> DataFrame:
        return self.read("trade_ticks")

    def levels(self) -> DataFrame:
        return self.read("depth_levels")

    def scores(self) -> DataFrame:
        """Read the probabilities that an external model logged for quote bars."""
        scores_df = self.read("signal_scores")
        return scores_df.withColumn("ts", as_timestamp(scores_df.schema["ts"]))

    def feed(self, name: str) -> DataFrame:
        return self.read(f"{name}_feed")

    def feeds(self, *names: str) -> dict[str, DataFrame]:
        """Return the given raw feeds keyed by name, defaulting to all three."""
        return {name: self.feed(name) for name in names or FEEDS}
