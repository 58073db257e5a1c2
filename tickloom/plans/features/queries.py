"""Feature queries for bars, labels and trade flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import features
from tickloom.operators import bars, depth, flow
from tickloom.operators.barriers import BarrierConfig, compute_barrier_labels
from tickloom.operators.frames import BAR_KEY, left_join_lookup, tagged_union
from tickloom.plans import inputs
from tickloom.settings import DEPTH_BARS, SERIES, BarSpec
from tickloom.sources.features import FeatureStore
from tickloom.sources.tables import Tables
from tickloom.sources.ticks import append_recorded_quotes
from tickloom.sources.workspace import new_temp_path


def tob_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return 200 ms quote bars with their labels, for all dates."""
    return _read_stored_bars(inputs.build_quote_feature_store(spark, folder))


def tob_features_latest_date(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily feature build for each series' latest date only, in either storage layout."""
    ticks_path = inputs.build_mixed_layout_store(spark, folder)
    root = new_temp_path(spark, "quote-features")
    return _read_stored_bars(features.build_quote_features(spark, ticks_path, root))


def tob_features_rebuild_date(
    spark: SparkSession, folder: str, date: str = "2025-03-04"
) -> DataFrame:
    """Rebuild one date and return the entire feature store."""
    ticks_path = Tables(spark, folder).path("tob_ticks")
    root = inputs.build_quote_feature_store(spark, folder).root
    return _read_stored_bars(
        features.build_quote_features(spark, ticks_path, root, date=date)
    )


def incremental_feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the feature store from the raw feed and return all bars with their ``change`` status."""
    store = inputs.build_quote_feature_store(spark, folder)
    changes = features.refresh_quote_features(
        store, inputs.read_feed_quotes(Tables(spark, folder))
    )
    return left_join_lookup(_read_stored_bars(store), changes, BAR_KEY).fillna(
        "same", ["change"]
    )


def multi_width_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build one store of 100 ms, 300 ms and 2 s bars with a five-second label horizon."""
    specs = [
        BarSpec.parse(width, horizon_s=5) for width in ("100", " 300MS ", "2000ms")
    ]
    ticks_path = Tables(spark, folder).path("tob_ticks")
    root = new_temp_path(spark, "quote-features")
    store = features.build_quote_feature_widths(spark, ticks_path, root, specs)
    return tagged_union(
        {spec.resample: _read_stored_bars(store, spec) for spec in specs}, "resample"
    )


def drifted_schema_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quote features separately for each legacy schema, keyed by ``source``."""
    tables = Tables(spark, folder)
    table_names = ("tob_flat", "tob_text", "tob_nanos")
    quotes = tagged_union({name: tables.quotes(name) for name in table_names}, "source")
    return bars.quote_features(quotes, keys=("source", *SERIES)).drop(
        *bars.PROVENANCE_COLUMNS
    )


def mixed_store_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build one feature history per series from a store with files from all four recorders."""
    tables = Tables(spark, folder)
    root = new_temp_path(spark, "quotes")
    for name in ("tob_ticks", "tob_flat", "tob_text", "tob_nanos"):
        append_recorded_quotes(tables.read(name), root)
    store = features.build_features_with_tick_counts(
        spark, root, new_temp_path(spark, "quote-features")
    )
    df = _read_stored_bars(store)
    return df.select(*df.drop("n_ticks").columns, "n_ticks")


def feature_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten feature rows of each series."""
    return bars.preview(inputs.bars(spark, folder))


def fixed_grid_features(spark: SparkSession, folder: str) -> DataFrame:
    """Resample quotes to a gap-free 200 ms grid, with labels that span exactly two seconds."""
    return bars.resample_to_fixed_grid(inputs.bars(spark, folder))


def barrier_exit_labels(
    spark: SparkSession, folder: str, config: BarrierConfig = BarrierConfig()
) -> DataFrame:
    """Compute weighted labels from the first barrier hit (by default, two taker fees up or down)."""
    return compute_barrier_labels(inputs.bars(spark, folder), config)


def tob_trade_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return the quote features with each bar's forward trade flow."""
    df = inputs.build_trade_feature_store(spark, folder).bars()
    notional_cols = [name for name in df.columns if name.startswith("hit_")]
    return df.select(*df.drop(*notional_cols).columns, *notional_cols)


def trade_flow_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute aggressor notional per side and 200 ms bucket, with its forward sums."""
    return flow.compute_forward_flow(Tables(spark, folder).trades())


def clock_time_fill_proxy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the notional traded within two seconds of each bar and the time to fill 50 USDT."""
    return flow.compute_clock_fill_proxy(
        inputs.bars(spark, folder), Tables(spark, folder).trades()
    )


def trade_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trades into one-minute candles."""
    return flow.candles(Tables(spark, folder).trades())


def l2_best_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best bid and ask at each depth event."""
    return depth.get_best_quotes(Tables(spark, folder).levels())


def l2_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return one-second bars from depth updates, with their markouts."""
    df = inputs.build_depth_feature_store(spark, folder).bars(DEPTH_BARS)
    return df.select(*df.drop("hour").columns, "hour")


def _read_stored_bars(store: FeatureStore, spec: BarSpec = BarSpec()) -> DataFrame:
    return store.bars(spec).drop(*bars.PROVENANCE_COLUMNS)
