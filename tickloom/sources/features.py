"""Feature store for bars, partitioned by series, bar width and date."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.settings import SERIES, BarSpec
from tickloom.sources.quotes import Series, filter_series
from tickloom.sources.store import ParquetStore, with_partition_fields

FEATURE_PARTITION_COLUMNS = (*SERIES, "resample", "date")

_LABEL_PATTERN = re.compile(r"dir_(\d+)s")


def with_resample_column(features: DataFrame, spec: BarSpec) -> DataFrame:
    """Add the ``resample`` partition column, which identifies the bar width."""
    return features.withColumn("resample", F.lit(spec.resample))


def get_label_horizons(features: DataFrame) -> list[int]:
    """Return the sorted horizons of the label columns, in seconds."""
    return sorted(
        int(match[1])
        for match in map(_LABEL_PATTERN.fullmatch, features.columns)
        if match
    )


@dataclass(frozen=True)
class FeatureStore(ParquetStore):
    """A store of quote, depth or trade features. All dates of a bar width share label horizons."""

    partitions: tuple[str, ...] = FEATURE_PARTITION_COLUMNS
    order: tuple[str, ...] = ("ts",)

    def bars(
        self, spec: BarSpec = BarSpec(), series: Sequence[Series] = ()
    ) -> DataFrame:
        """Read all dates for one bar width. Evaluating a label missing from any file raises."""
        df = filter_series(self.read(resample=spec.resample), series)
        for horizon_s in get_label_horizons(df):
            # Stored direction labels are never null, so a null means the file lacks the column.
            label_spec = BarSpec(spec.width_ms, horizon_s)
            message = F.lit(
                f"has no {label_spec.label_column} in {self.root}; repair the labels"
            )
            missing_label_error = F.raise_error(
                F.concat_ws(" ", *SERIES, "date", message)
            )
            null_check = F.when(
                F.col(label_spec.label_column).isNull(), missing_label_error
            )
            target_columns = (label_spec.return_column, label_spec.label_column)
            df = df.withColumns(
                {name: null_check.otherwise(F.col(name)) for name in target_columns}
            )
        return df.select(*SERIES, *df.drop(*SERIES, "resample").columns)

    def with_all_columns(self, spec: BarSpec) -> DataFrame:
        """Read all dates for one bar width, merging the schemas of their files."""
        partition_glob = f"{self._data_pattern()}/exchange=*/symbol=*/resample={spec.resample}/date=*"
        merged_schema = (
            self.spark.read.option("mergeSchema", True).parquet(partition_glob).schema
        )
        merged_store = replace(
            self, schema=with_partition_fields(merged_schema, self.partitions)
        )
        return merged_store.read(resample=spec.resample)

    def replace_dates(self, features: DataFrame, *specs: BarSpec) -> FeatureStore:
        """Overwrite date partitions for ``specs`` and return the store with the written schema.

        ``features`` must have the column added by `with_resample_column`. Label horizons that
        differ from the stored ones are rejected unless every date of that bar width is replaced.
        """
        for spec in specs:
            self._check_horizons(features, spec)
        self.overwrite(features)
        return replace(self, schema=features.schema)

    def for_update(self) -> FeatureStore:
        """Run recovery and return the store. Use before reading bars to `rewrite` them."""
        self.recover()
        return self

    def _data_pattern(self) -> str:
        return self.root

    def _check_horizons(self, features: DataFrame, spec: BarSpec) -> None:
        sample_file = self._example_file({"resample": spec.resample})
        stored_horizons = get_label_horizons(
            self.spark.read.parquet(sample_file) if sample_file else features
        )
        if stored_horizons == get_label_horizons(features):
            return
        stored_partitions = self.read(resample=spec.resample).select(*self.partitions)
        if not stored_partitions.subtract(features.select(*self.partitions)).isEmpty():
            raise ValueError(
                f"{self.root} has {spec.resample} bars labelled {stored_horizons} s ahead, not "
                f"{get_label_horizons(features)} s; rebuild all dates, repair the labels or use a new store"
            )
