"""Summarize the contents and changes of each version of a quote feature store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.jobs.features import with_changes
from tickloom.operators.frames import broadcast_if_small, left_join_lookup
from tickloom.settings import BarSpec
from tickloom.sources.store import DAILY_PARTITION_COLUMNS
from tickloom.sources.versions import VersionedStore
from tickloom.sources.workspace import materialize


def summarize_version_changes(
    store: VersionedStore, versions: Sequence[int], spec: BarSpec = BarSpec()
) -> DataFrame:
    """Return the bar count, label distribution and mid price sum per version, series and date.

    ``n_new`` counts bars missing from the previous version, and ``n_changed`` counts bars whose
    quote or return differs from it. Dates whose files are shared by both versions are not compared.
    """
    forward_return = F.col(spec.return_column)
    change = F.col("change")

    @cache
    def read_bars(version: int) -> DataFrame:
        return store.at(version).bars(spec)

    def count_changes(version: int) -> DataFrame:
        written = store.at(version).written_since(version - 1, resample=spec.resample)
        dates = broadcast_if_small(
            materialize(written.select(*DAILY_PARTITION_COLUMNS))
        )
        current, previous = (
            read_bars(v).join(dates, list(DAILY_PARTITION_COLUMNS), "semi")
            for v in (version, version - 1)
        )
        counts = (
            F.count_if(change == change_type).alias(f"n_{change_type}")
            for change_type in ("new", "changed")
        )
        return (
            with_changes(current, previous)
            .groupBy(*DAILY_PARTITION_COLUMNS)
            .agg(*counts)
        )

    def summarize_version(version: int) -> DataFrame:
        by_date = read_bars(version).groupBy(
            F.lit(version).alias("version"), *DAILY_PARTITION_COLUMNS
        )
        daily_stats = by_date.agg(
            F.count("*").alias("n_bars"),
            F.count_if(forward_return.isNull()).alias("n_unlabelled"),
            F.count_if(forward_return > 0).alias("n_up"),
            F.count_if(forward_return < 0).alias("n_down"),
            F.sum("mid").alias("mid_sum"),
        )
        if version <= 1:
            return daily_stats.withColumns(
                {"n_new": F.col("n_bars"), "n_changed": F.lit(0).cast("long")}
            )
        return left_join_lookup(
            daily_stats, count_changes(version), DAILY_PARTITION_COLUMNS
        ).fillna(0, ["n_new", "n_changed"])

    return reduce(DataFrame.union, map(summarize_version, versions))
