"""Daily job over an externally modified quote store: update the manifest, build the latest date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.features import MANIFEST, one_date_features
from tickloom.operators.frames import left_join_lookup
from tickloom.settings import BarSpec
from tickloom.sources.features import FeatureStore, with_resample_column
from tickloom.sources.listing import FileListing
from tickloom.sources.manifest import Inspection, Manifest
from tickloom.sources.quotes import LATEST_DATE, select_files_for_date, read_quotes
from tickloom.sources.store import DAILY_PARTITION_COLUMNS
from tickloom.sources.versions import open_features
from tickloom.sources.workspace import materialize


def run_daily_build(
    spark: SparkSession,
    source: str,
    target: str | FeatureStore,
    spec: BarSpec = BarSpec(),
) -> DataFrame:
    """Sync the target's manifest with all files in ``source`` and build the latest date's features.

    Only new files are inspected, and ticks are read only for each series' latest date. Returns one
    row per series and date that has files: the ``layout``, the file, row and distinct schema
    counts, the new file and row counts, and the count and mid price sum of the stored bars.
    """
    store = open_features(spark, target)
    inspection = Manifest(spark, store.state_path(MANIFEST)).inspect(
        FileListing.of(spark, source)
    )
    inspection.save()
    latest_files = select_files_for_date(inspection.listing, LATEST_DATE, spec.width_ms)
    quotes = read_quotes(latest_files, spec.width_ms)
    if quotes is None:
        raise FileNotFoundError(f"there are no quote files under {source}")
    updated_store = store.replace_dates(
        with_resample_column(one_date_features(quotes, spec), spec), spec
    )

    by_date = updated_store.bars(spec).groupBy(*DAILY_PARTITION_COLUMNS)
    bar_stats = by_date.agg(F.count("*").alias("n_bars"), F.sum("mid").alias("mid_sum"))
    return materialize(
        left_join_lookup(
            _summarize_manifest(inspection), bar_stats, DAILY_PARTITION_COLUMNS
        ).fillna(0)
    )


def _summarize_manifest(inspection: Inspection) -> DataFrame:
    return (
        inspection.manifest.entries()
        .groupBy(*DAILY_PARTITION_COLUMNS)
        .agg(
            F.max("layout").alias("layout"),
            F.count("*").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
            F.size(F.collect_set(F.sort_array("columns.name"))).alias("n_schemas"),
            F.count_if(inspection.is_new).alias("n_inspected"),
            F.sum(F.when(inspection.is_new, F.col("n_rows"))).alias("new_rows"),
        )
    )
