"""A feature store in which every write atomically publishes a new version.

A write adds files for the dates it produces and never modifies existing files. A version is an
index that maps each date partition to the write that holds its data. This provides snapshot
isolation for readers, time travel by version number, and rollback without copying data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.frames import empty_dataframe
from tickloom.sources.commits import PATIENCE_S, STAGE, CommitLog, Record, WriteConflict
from tickloom.sources.features import FeatureStore
from tickloom.sources.files import ScratchDirectory
from tickloom.sources.store import ParquetStore, with_partition_fields


def open_features(spark: SparkSession, store: str | FeatureStore) -> FeatureStore:
    """Open the feature store at a path: versioned if it has a published version, else plain."""
    if isinstance(store, FeatureStore):
        return store
    versioned_store = VersionedStore(spark, store)
    return versioned_store if versioned_store.version else FeatureStore(spark, store)


@dataclass(frozen=True)
class VersionedStore(FeatureStore):
    """A feature store that reads the latest version, unless pinned to one with `at`.

    ``review`` validates each version after its files are written but before it is published, and
    may raise to reject it. If two writers start from the same version, the second to commit gets
    `WriteConflict`.
    """

    review: Callable[[VersionedStore], None] | None = None
    pinned: Record | None = None

    @cached_property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.state_path("versions"))

    @property
    def version(self) -> int:
        """The version number that reads use, or 0 if none has been published."""
        return self.pinned["number"] if self.pinned else self.log.last()

    def at(self, version: int) -> VersionedStore:
        """Return a snapshot of the store as of ``version``."""
        if not 0 <= version <= self.log.last():
            raise ValueError(f"{self.root} has no version {version}")
        return replace(self, pinned=self.log.record(version))

    def for_update(self) -> VersionedStore:
        return self if self.pinned else self.at(self.version)

    def read(self, **partition_filter: str) -> DataFrame:
        snapshot = self.for_update()
        return snapshot._scan(snapshot._index(**partition_filter), partition_filter)

    def read_folders(self, wanted: DataFrame) -> DataFrame:
        snapshot = self.for_update()
        return snapshot._scan(
            snapshot._index().join(wanted, list(self.partitions), "semi"), {}
        )

    def written_since(self, version: int, **partition_filter: str) -> DataFrame:
        """Return the partitions added or rewritten since ``version``."""
        index_df = self.for_update()._index(**partition_filter)
        return index_df.subtract(self.at(version)._index(**partition_filter)).drop(
            STAGE
        )

    def append(self, df: DataFrame) -> None:
        raise ValueError(f"{self.root} takes whole dates only; overwrite them")

    def overwrite(self, df: DataFrame) -> None:
        self.rewrite(df)

    def rewrite(
        self,
        df: DataFrame,
        partitions_df: DataFrame | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Publish a version that overwrites the date partitions present in ``df``.

        Partitions in ``partitions_df`` with no rows in ``df`` are dropped from the new version.
        """
        if self.files.first_data_file(self.root):
            raise ValueError(
                f"{self.root} is a plain store; keep versions in a new folder"
            )
        base_snapshot = self.for_update()
        partition_columns = list(self.partitions)
        with self.log.staging(base=base_snapshot.version) as stage:
            self._writer(df).mode("append").parquet(stage.path)
            staged_df = self.spark.read.schema(df.schema).parquet(stage.path)
            if check is not None:
                check(staged_df)
            written_partitions_df = staged_df.select(*partition_columns).distinct()
            affected_df = (
                written_partitions_df
                if partitions_df is None
                else written_partitions_df.union(
                    partitions_df.select(*partition_columns)
                )
            )
            new_entries_df = written_partitions_df.withColumn(
                STAGE, F.lit(stage.name.partition("=")[2])
            )
            index_path = f"{stage.name}/_index/folders"
            index_df = (
                base_snapshot._index()
                .join(affected_df, partition_columns, "anti")
                .unionByName(new_entries_df)
            )
            index_df.hint("rebalance").write.parquet(f"{self.log.stages}/{index_path}")
            referenced_stages_df = (
                replace(self, pinned={"index": index_path})
                ._index()
                .select(STAGE)
                .distinct()
            )
            base_snapshot._publish_after(
                stage,
                {
                    "index": index_path,
                    "uses": [name for name, in referenced_stages_df.collect()],
                },
            )

    def roll_back(self, version: int) -> None:
        """Republish the bars of an earlier version as a new version."""
        base_snapshot = self.for_update()
        target_record = self.at(version).pinned
        with self.log.staging(base=base_snapshot.version) as stage:
            base_snapshot._publish_after(stage, target_record)
        stage.discard()

    def recover(self) -> None:
        """No-op: versions are published atomically, so there is nothing to recover."""

    def sweep(self, timeout_s: float = PATIENCE_S) -> list[str]:
        """Abort writes that timed out or have a stale base version, and return their stages."""
        return self.log.sweep(
            lambda metadata: metadata["base"] < self.log.last(), timeout_s
        )

    def _publish_after(self, stage: ScratchDirectory, record: Record) -> None:
        next_version = self.version + 1
        if self.review is not None:
            self.review(replace(self, pinned=record | {"number": next_version}))
        if not self.log.commit(stage, next_version, record):
            raise WriteConflict(
                f"another writer has published version {next_version} of {self.root}"
            )

    def _index(self, **partition_filter: str) -> DataFrame:
        """Return the pinned version's partitions, each with the stage that holds its data."""
        schema = with_partition_fields([], (*self.partitions, STAGE))
        if "index" not in self.pinned:
            return empty_dataframe(self.spark, schema)
        path = f"{self.log.stages}/{self.pinned['index']}"
        index_df = self.spark.read.schema(schema).parquet(path)
        for column, value in partition_filter.items():
            index_df = index_df.filter(F.col(column) == value)
        return index_df

    def _scan(self, index_df: DataFrame, partition_filter: dict[str, str]) -> DataFrame:
        fields = self._schema(partition_filter)
        partition_columns = (STAGE, *self.partitions)
        fields = StructType.fromDDL(fields) if isinstance(fields, str) else fields
        schema = with_partition_fields(fields, partition_columns)
        df = ParquetStore(
            self.spark, self.log.stages, partition_columns, schema=schema
        ).read_folders(index_df)
        return df.filter(F.col(STAGE).isin(self.pinned.get("uses", []))).drop(STAGE)

    def _example_file(self, partition_filter: dict[str, str]) -> str | None:
        entry = self.for_update()._index(**partition_filter).first()
        if entry is None:
            return None
        partition_dir = (
            f"{self.log.stages}/{STAGE}={entry[STAGE]}/{self._folder_name(entry)}"
        )
        return self.files.first_data_file(partition_dir)

    def _data_pattern(self) -> str:
        return f"{self.log.stages}/{STAGE}={{{','.join(self.for_update().pinned.get('uses', []))}}}"
