"""A store that supports concurrent writes from collectors, backfills and compactions.

Every write is a commit that adds files and retires only the files it was derived from. Appends
therefore never conflict and are never lost, and if two rewrites target the same files, the second
is rejected. A commit is applied by renaming uniquely named files. This is idempotent: any process
can complete it, and a late retry is a no-op. The store itself remains plain Parquet.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.commits import PATIENCE_S, CommitLog, Record, WriteConflict
from tickloom.sources.files import ScratchDirectory, map_paths_concurrently
from tickloom.sources.store import (
    FILE_INDEX_COLUMN,
    ROWS_PER_FILE,
    ParquetStore,
    extract_partition_values,
)

# Batch ids as ascending ranges ``[first, last]``.
_BatchIdRanges = list[list[int]]


@dataclass(frozen=True)
class StagedRewrite:
    """Staged files that are invisible to readers until committed."""

    store: SharedStore
    stage: ScratchDirectory

    def commit(self) -> None:
        """Swap in the staged files, or raise `WriteConflict` if any source file was replaced."""

        def update_record(last_record: Record) -> Record:
            if not self.store.still_holds(self.stage.name):
                self.store.log.revoke(self.stage.name)
                raise WriteConflict(
                    f"another writer has replaced the files of {self.store.root}"
                )
            return last_record | {"rewrite": last_record["number"] + 1}

        self.store.commit(self.stage, update_record)


@dataclass(frozen=True)
class SharedStore(ParquetStore):
    """A Parquet store that coordinates concurrent writers through a commit log.

    Retired files move to ``_state/retired/<commit>`` and remain until their owner deletes them.
    Each commit record carries forward the last ``rewrite`` number and every stream's ``batches``.
    """

    @cached_property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.state_path("log"))

    def read(self, **partition_filter: str) -> DataFrame:
        return self.between_rewrites(partial(super().read, **partition_filter))

    def read_folders(self, wanted: DataFrame) -> DataFrame:
        return self.between_rewrites(partial(super().read_folders, wanted))

    def between_rewrites(self, scan: Callable[[], DataFrame]) -> DataFrame:
        """Plan a scan, retrying after any concurrent rewrite so each row is read exactly once."""
        record_after = self._settled()
        while True:
            record_before = record_after
            df = scan()
            record_after = self._settled()
            if record_before.get("rewrite") == record_after.get("rewrite"):
                return df

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._add(df, ROWS_PER_FILE, lambda last_record: last_record)

    def append_once(
        self, df: DataFrame, batch_id: int, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Append a micro-batch idempotently, skipping it if any writer has already committed it."""
        stream_id = self._stream()

        def update_record(last_record: Record) -> Record | None:
            batches = last_record.get("batches", {})
            updated_batches = batches | {
                stream_id: _add_batch_to_ranges(batches.get(stream_id, []), batch_id)
            }
            return (
                None
                if updated_batches == batches
                else last_record | {"batches": updated_batches}
            )

        if update_record(self._settled()):
            self._add(df, rows_per_file, update_record)

    def last_batch(self) -> int | None:
        """Return the highest batch id committed by `append_once` for the current stream."""
        ranges = self._settled().get("batches", {}).get(self._stream())
        return ranges[-1][1] if ranges else None

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, keeping files appended concurrently."""
        self.prepare(df).commit()

    def rewrite(
        self,
        df: DataFrame,
        partitions_df: DataFrame | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Stage ``df`` with `prepare` and commit it, replacing the files that its plan scans."""
        self.prepare(df, df, partitions_df, check).commit()

    def prepare(
        self,
        df: DataFrame,
        source_df: DataFrame | None = None,
        partitions_df: DataFrame | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> StagedRewrite:
        """Stage ``df`` to replace the input files of ``source_df`` (default: the current files).

        Only files in the partitions of ``df`` and ``partitions_df`` are affected. ``check``
        validates the staged rows and may raise to abort without changing the store.
        """
        self.recover()
        if source_df is None and not self.is_empty():
            source_df = self.read()
        input_files_df = self._own_files(
            [] if source_df is None else source_df.inputFiles()
        )
        with self.log.staging() as stage:
            self._writer(df).parquet(f"{stage.path}/rows")
            staged_df = self.spark.read.schema(
                df.drop(FILE_INDEX_COLUMN).schema
            ).parquet(f"{stage.path}/rows")
            if check is not None:
                check(staged_df)
            affected_df = staged_df.select(*self.partitions)
            if partitions_df is not None:
                affected_df = affected_df.union(partitions_df.select(*self.partitions))
            replaced_files_df = input_files_df.join(
                affected_df.distinct(), list(self.partitions), "semi"
            )
            replaced_files_df.select("file").hint("rebalance").write.parquet(
                f"{stage.path}/listing"
            )
            stage.rename(f"{stage.path}/listing", f"{stage.path}/replaced")
        return StagedRewrite(self, stage)

    def commit(
        self, stage: ScratchDirectory, update_record: Callable[[Record], Record | None]
    ) -> None:
        """Commit a stage on top of the latest commit, retrying if another writer commits first.

        ``update_record`` builds the new record from the latest one, or returns None to abort.
        """
        while record := update_record(last_record := self._settled()):
            if self.log.commit(stage, last_record["number"] + 1, record):
                self._settled()
                return stage.discard()
        self.log.revoke(stage.name)

    def still_holds(self, stage_name: str) -> bool:
        """Return whether all the files that a stage would replace still exist."""
        paths = (f"{self.root}/{file}" for file in self._replaced(stage_name))
        return all(map_paths_concurrently(self.files.exists, paths))

    def recover(self) -> None:
        """Finish applying the last commit, if its writer has not."""
        self._refuse_sink_log()
        self._settled()

    def sweep(self, timeout_s: float = PATIENCE_S) -> list[str]:
        """Abort writes that have timed out or can no longer commit, and return their stages."""
        return self.log.sweep(
            lambda metadata: not self.still_holds(metadata["stage"]), timeout_s
        )

    def _add(
        self,
        df: DataFrame,
        rows_per_file: int,
        update_record: Callable[[Record], Record | None],
    ) -> None:
        self._refuse_sink_log()
        with self.log.staging() as stage:
            writer = self._writer(df).option("maxRecordsPerFile", rows_per_file)
            writer.parquet(f"{stage.path}/rows")
        self.commit(stage, update_record)

    def _settled(self) -> Record:
        """Apply the last commit if needed and return its record. Earlier ones are already applied."""
        last_record = self.log.record(self.log.last())
        done_marker = f"{self.log.path(last_record['number'])}/done"
        if last_record["number"] and not self.files.exists(done_marker):
            stage_name = last_record["stage"]
            retired_dir = self.state_path(f"retired/{last_record['number']}")
            moves = (
                (f"{self.root}/{file}", f"{retired_dir}/{file}")
                for file in self._replaced(stage_name)
            )
            try:
                self.files.move_into(f"{self.log.stages}/{stage_name}/rows", self.root)
                self.files.move_all(moves)
            except Exception:
                # The original writer may have finished first and removed its staging directory.
                if not self.files.exists(done_marker):
                    raise
            self.files.make_folder(done_marker)
        return last_record

    def _replaced(self, stage_name: str) -> Iterator[str]:
        listing_path = f"{self.log.stages}/{stage_name}/replaced"
        if self.files.exists(listing_path):
            rows = (
                self.spark.read.schema("file string")
                .parquet(listing_path)
                .toLocalIterator()
            )
            yield from (row.file for row in rows)

    def _own_files(self, uris: list[str]) -> DataFrame:
        """Return the root-relative path and partition values of each URI inside this store."""
        root = f"{self.files.absolute(self.root)}/"
        paths = (unquote(urlsplit(uri).path) for uri in uris)
        relative_paths = pa.array(
            [path[len(root) :] for path in paths if path.startswith(root)], pa.string()
        )
        partition_values = extract_partition_values(
            F.concat(F.lit("/"), "file"), self.partitions
        )
        return self.spark.createDataFrame(pa.table({"file": relative_paths})).select(
            "file", *partition_values
        )

    def _stream(self) -> str:
        """Return the id of the stream checkpointed here. A new stream restarts batch ids at 0."""
        metadata_path = self.state_path("checkpoint/metadata")
        if not self.files.exists(metadata_path):
            return ""
        return json.loads(self.files.read_bytes(metadata_path))["id"]


def _add_batch_to_ranges(ranges: _BatchIdRanges, batch_id: int) -> _BatchIdRanges:
    merged: _BatchIdRanges = []
    for first, last in sorted([*ranges, [batch_id, batch_id]]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged
