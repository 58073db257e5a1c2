"""A persistent manifest of a tick store's files, used to cache metadata and detect changes.

Writers don't need to update it: every inspection starts from a fresh listing and identifies files
by path, size and modification time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.frames import left_join_lookup, empty_dataframe
from tickloom.sources.footers import read_file_metadata
from tickloom.sources.listing import FILE_IDENTITY_COLUMNS, FileListing
from tickloom.sources.store import HOURLY_PARTITION_COLUMNS, ParquetStore
from tickloom.sources.workspace import materialize

_ENTRY_SCHEMA = (
    "file string, length bigint, modified timestamp, exchange string, symbol string, hour string, "
    "columns array<struct<name: string, type: string>>, n_rows bigint, inspected_at timestamp, "
    "date string"
)
_INSPECTION_COLUMNS = ("columns", "n_rows", "inspected_at")


@dataclass(frozen=True)
class Manifest:
    """File metadata stored in ``folder``, partitioned by date. ``None`` disables persistence."""

    spark: SparkSession
    folder: str | None

    @property
    def table(self) -> ParquetStore:
        return ParquetStore(
            self.spark, self.folder, ("date",), ("file",), _ENTRY_SCHEMA
        )

    def is_empty(self) -> bool:
        return self.folder is None or self.table.is_empty()

    def entries(self) -> DataFrame:
        """Return each file's partition, ``layout``, ``columns``, ``n_rows`` and ``inspected_at``."""
        entries_df = (
            empty_dataframe(self.spark, _ENTRY_SCHEMA)
            if self.is_empty()
            else self.table.read()
        )
        layout = F.when(F.col("hour").isNull(), "flat").otherwise("hourly")
        return entries_df.withColumn("layout", layout)

    def inspect(self, listing: FileListing) -> Inspection:
        """Collect metadata for the ``wanted`` files, opening only new or modified ones."""
        if self.folder is not None:
            self.table.recover()
        inspection_time = dt.datetime.now(dt.UTC)
        stored_entries = self.entries()
        if "date" in listing.whole and not self.is_empty():
            dates = [
                row.date for row in listing.files.select("date").distinct().collect()
            ]
            stored_entries = stored_entries.filter(F.col("date").isin(dates))
        files = materialize(
            left_join_lookup(
                listing.files,
                stored_entries.select(*FILE_IDENTITY_COLUMNS, *_INSPECTION_COLUMNS),
                FILE_IDENTITY_COLUMNS,
            )
        )

        is_new = F.col("wanted") & F.col("inspected_at").isNull()
        metadata_df = read_file_metadata(
            replace(listing, files=files).with_columns(wanted=is_new)
        )
        new_files = left_join_lookup(
            files.filter(is_new).drop(*_INSPECTION_COLUMNS), metadata_df, ["file"]
        )
        missing_file_error = F.raise_error(
            F.concat("file", F.lit(" was removed while it was being inspected"))
        )
        inspected_at = F.when(F.col("n_rows").isNull(), missing_file_error).otherwise(
            inspection_time
        )
        enriched_files = files.filter(~is_new).unionByName(
            new_files.withColumn("inspected_at", inspected_at)
        )

        if listing.whole:
            stored_entries = stored_entries.join(
                files.select(*listing.whole).distinct(), list(listing.whole), "semi"
            )
        stale_entries = stored_entries.join(files, list(FILE_IDENTITY_COLUMNS), "anti")
        return Inspection(
            self,
            replace(listing, files=materialize(enriched_files)),
            stale_entries,
            inspection_time,
        )


@dataclass(frozen=True)
class Inspection:
    """A ``listing`` with file metadata, plus stale entries (``vanished``) in the listed partitions.

    Until it is saved, later inspections report the same files as new. A job that saves as its last
    step therefore reprocesses any unfinished work on retry.
    """

    manifest: Manifest
    listing: FileListing
    vanished: DataFrame
    moment: dt.datetime

    @property
    def is_new(self) -> Column:
        """Whether a file was opened by this inspection."""
        return F.col("inspected_at").eqNullSafe(self.moment)

    def save(self) -> None:
        """Rewrite the manifest's date partitions in which files were added or removed."""
        manifest = self.manifest
        columns = [
            *FILE_IDENTITY_COLUMNS,
            *HOURLY_PARTITION_COLUMNS,
            *_INSPECTION_COLUMNS,
        ]
        if manifest.folder is None:
            return
        new_entries = self.listing.files.filter(self.is_new).select(*columns)
        if manifest.is_empty():
            return manifest.table.overwrite(new_entries)
        changed_dates = materialize(
            new_entries.select("date").union(self.vanished.select("date")).distinct()
        )
        if not changed_dates.isEmpty():
            unchanged_entries = manifest.table.read_folders(changed_dates).join(
                self.vanished, list(FILE_IDENTITY_COLUMNS), "anti"
            )
            manifest.table.rewrite(
                unchanged_entries.select(*columns).union(new_entries), changed_dates
            )
