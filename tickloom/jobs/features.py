"""Build and refresh feature stores. Each run overwrites only the date partitions it produces.

A ``target`` is a plain or versioned store, given as a path or a store instance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.operators import bars, depth, flow
from tickloom.operators.frames import BAR_KEY, left_join_lookup
from tickloom.operators.neighbours import find_affected_partitions
from tickloom.settings import DEPTH_BARS, SERIES, BarSpec
from tickloom.sources.features import (
    FEATURE_PARTITION_COLUMNS,
    FeatureStore,
    with_resample_column,
)
from tickloom.sources.quotes import (
    ALL_DATES,
    LATEST_DATE,
    Series,
    filter_series,
    scan_quotes,
)
from tickloom.sources.ticks import DEPTH, TRADES
from tickloom.sources.versions import open_features
from tickloom.sources.workspace import materialize

MANIFEST = "manifest"


def build_quote_features(
    spark: SparkSession,
    source: str,
    target: str | FeatureStore,
    spec: BarSpec = BarSpec(),
    date: str = LATEST_DATE,
    series: Sequence[Series] = (),
) -> FeatureStore:
    """Write labelled bars for each series' ``latest`` date, one ``YYYY-MM-DD`` or all dates (``*``).

    The target keeps a manifest of the tick files, so each file is inspected only once across runs.
    """
    store = open_features(spark, target)
    quotes = scan_quotes(
        spark, source, series, date, spec.width_ms, store.state_path(MANIFEST)
    )
    build_features = bars.quote_features if date == ALL_DATES else one_date_features
    return store.replace_dates(
        with_resample_column(build_features(quotes, spec), spec), spec
    )


def one_date_features(quotes: DataFrame, spec: BarSpec) -> DataFrame:
    """Compute features for the single ``date`` that was scanned for each series.

    Later ticks are not read, so the date's last bars have null returns. Its ticks also produce a
    bar at the next midnight, which is dropped because it would overwrite the next date's partition.
    """
    dated_quotes = quotes.withColumnRenamed("date", "chosen")
    features = bars.quote_features(dated_quotes, spec, keys=(*SERIES, "chosen"))
    return features.filter(F.col("date") == F.col("chosen")).drop("chosen")


def build_features_with_tick_counts(
    spark: SparkSession,
    source: str,
    target: str | FeatureStore,
    spec: BarSpec = BarSpec(),
) -> FeatureStore:
    """Write features for all dates with ``n_ticks``, which reveals overlapping or sparse capture."""
    last_ticks = bars.get_last_ticks(scan_quotes(spark, source), spec.width_ms)
    features = bars.label_bars(bars.with_quote_metrics(last_ticks).drop("tick"), spec)
    return open_features(spark, target).replace_dates(
        with_resample_column(features, spec), spec
    )


def build_quote_feature_widths(
    spark: SparkSession,
    source: str,
    target: str | FeatureStore,
    specs: Sequence[BarSpec],
) -> FeatureStore:
    """Write features for all dates at several bar widths with one horizon, scanning the ticks once.

    Ticks are first downsampled to the last one per bucket, using the GCD of the widths.
    """
    base_width_ms = math.gcd(*(spec.width_ms for spec in specs))
    downsampled = bars.bars_to_ticks(
        bars.build_quote_bars(scan_quotes(spark, source), base_width_ms)
    )
    feature_dfs = [
        with_resample_column(bars.quote_features(downsampled, spec), spec)
        for spec in dict.fromkeys(specs)
    ]
    return open_features(spark, target).replace_dates(
        reduce(DataFrame.unionByName, feature_dfs), *specs
    )


def build_depth_features(
    spark: SparkSession,
    sources: Sequence[str],
    target: str | FeatureStore,
    spec: BarSpec = DEPTH_BARS,
    series: Sequence[Series] = (),
) -> FeatureStore:
    """Write top-of-book bars from the depth updates in the first of ``sources`` that has files."""
    features = depth.depth_features(
        filter_series(DEPTH.read(spark, *sources), series), spec.width_ms
    )
    return open_features(spark, target).replace_dates(
        with_resample_column(features, spec), spec
    )


def build_trade_features(
    quote_store: FeatureStore,
    trades_path: str,
    target: str | FeatureStore,
    spec: BarSpec = BarSpec(),
    series: Sequence[Series] = (),
) -> FeatureStore:
    """Write the quote features enriched with each bar's forward trade flow."""
    quote_bars = quote_store.bars(spec, series).drop(*bars.PROVENANCE_COLUMNS)
    trades = filter_series(TRADES.store(quote_store.spark, trades_path).read(), series)
    features = flow.trade_features(quote_bars, trades, spec)
    return open_features(quote_store.spark, target).replace_dates(
        with_resample_column(features, spec), spec
    )


def refresh_quote_features(
    store: FeatureStore, quotes: DataFrame, spec: BarSpec = BarSpec()
) -> DataFrame:
    """Run `refresh_date_partitions`; return series, ``ts`` and ``change`` of new or changed bars."""
    diff = refresh_date_partitions(store, quotes, spec)
    return diff.filter(F.col("change").isNotNull()).select(*SERIES, "ts", "change")


def refresh_date_partitions(
    store: FeatureStore, quotes: DataFrame, spec: BarSpec = BarSpec()
) -> DataFrame:
    """Incrementally update a quote feature store with new and late-arriving normalized quotes.

    Each stored bar retains its source tick, so historical ticks are not rescanned. Only dates with
    new quotes, or within one horizon of them, are read, and only dates that differ are rewritten.
    Returns the bars of all potentially affected dates, annotated by `with_changes`.
    """
    store = store.for_update()
    incoming = bars.build_quote_bars(quotes, spec.width_ms).withColumn(
        "date", utc_date("ts")
    )
    incoming = materialize(with_resample_column(incoming, spec))
    partitions = materialize(_find_partitions_to_read(store, incoming, spec))
    existing = store.read_folders(partitions)

    ticks = bars.bars_to_ticks(existing).union(bars.bars_to_ticks(incoming))
    rebuilt = with_resample_column(bars.quote_features(ticks, spec), spec)
    # Partitions after a change are read only to supply mid prices for earlier bars' labels.
    affected = filter_to_partitions(rebuilt, partitions.filter("changed OR before"))
    diff = materialize(with_changes(affected, existing))
    store.rewrite(
        filter_to_partitions(diff, diff.filter("differs")).drop("change", "differs")
    )
    return diff


def _find_partitions_to_read(
    store: FeatureStore, incoming: DataFrame, spec: BarSpec
) -> DataFrame:
    """Find the partitions a refresh needs. The per-partition row counts read only file footers."""
    existing = store.read(resample=spec.resample)
    if spec.return_column not in existing.columns:
        raise ValueError(
            f"{store.root} was not built with a horizon of {spec.horizon_s} s"
        )
    row_counts = existing.groupBy(*FEATURE_PARTITION_COLUMNS).count()
    return find_affected_partitions(
        row_counts, incoming, [*SERIES, "resample"], ["date"], spec.horizon_rows
    )


def filter_to_partitions(features: DataFrame, partitions: DataFrame) -> DataFrame:
    """Filter ``features`` to the store partitions listed in ``partitions``."""
    join_keys = list(FEATURE_PARTITION_COLUMNS)
    return features.join(
        partitions.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def with_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Compare bars with ``previous`` and add a ``change`` column: ``new``, ``changed`` or null.

    Also adds ``differs``, which is true for any change, even if only the source tick is different.
    """
    return_columns = [name for name in current.columns if name.startswith("ret_")]
    values = F.struct(*bars.QUOTE_COLUMNS, *return_columns)
    provenance = F.struct(*bars.PROVENANCE_COLUMNS)
    old_bars = previous.select(
        *BAR_KEY, values.alias("old_values"), provenance.alias("old_origin")
    )
    old_values = F.col("old_values")
    old_provenance = F.col("old_origin")
    change = F.when(old_values.isNull(), "new").when(values != old_values, "changed")
    differs = change.isNotNull() | (provenance != old_provenance)
    joined = left_join_lookup(current, old_bars, BAR_KEY)
    return joined.select(
        *current.columns, change.alias("change"), differs.alias("differs")
    )
