"""Repair the labels of a quote feature store from its stored bars, without reading tick data.

Single-date runs leave the last bars of each date unlabelled, and other writers may have labelled
dates at a different horizon. This job can also migrate a whole store to a new horizon.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.jobs.features import build_trade_features, filter_to_partitions
from tickloom.operators import bars, flow
from tickloom.settings import SERIES, BarSpec
from tickloom.sources import reports
from tickloom.sources.features import (
    FeatureStore,
    with_resample_column,
    get_label_horizons,
)
from tickloom.sources.store import DAILY_PARTITION_COLUMNS
from tickloom.sources.workspace import materialize


def repair_labels(store: FeatureStore, spec: BarSpec = BarSpec()) -> DataFrame:
    """Recompute labels as a full build with ``spec`` would, and rewrite only changed partitions.

    Returns, per series and date, the horizon ``found_fwd_secs``, ``n_bars`` and ``n_repaired``.
    """
    store = store.for_update()
    stored_df = store.with_all_columns(spec)
    return_columns = ("ret_1s", spec.return_column)
    labelled_horizons = [
        F.when(F.col(f"dir_{s}s").isNotNull(), s) for s in get_label_horizons(stored_df)
    ]
    old_returns = [
        F.col(name) if name in stored_df.columns else F.lit(None)
        for name in return_columns
    ]
    unlabelled_df = stored_df.select(
        *SERIES,
        "ts",
        *bars.QUOTE_COLUMNS,
        *bars.METRIC_COLUMNS,
        *(name for name in bars.PROVENANCE_COLUMNS if name in stored_df.columns),
        F.array_max(F.array(*labelled_horizons)).cast("int").alias("found"),
        F.array(*old_returns).cast("array<double>").alias("old"),
    )
    is_unchanged = F.col("found").eqNullSafe(spec.horizon_s) & (
        F.col("old") == F.array(*return_columns)
    )
    relabelled_df = with_resample_column(bars.label_bars(unlabelled_df, spec), spec)
    diff_df = materialize(relabelled_df.withColumn("fixed", ~is_unchanged))
    store.rewrite(
        filter_to_partitions(diff_df, diff_df.filter("fixed")).drop(
            "found", "old", "fixed"
        )
    )
    return diff_df.groupBy(*DAILY_PARTITION_COLUMNS).agg(
        F.max("found").alias("found_fwd_secs"),
        F.count("*").alias("n_bars"),
        F.count_if("fixed").alias("n_repaired"),
    )


def repair_and_rebuild(
    store: FeatureStore, trades_path: str, output_dir: str, spec: BarSpec = BarSpec()
) -> DataFrame:
    """Repair the store, then build and preview its trade features under ``output_dir``.

    Returns the `repair_labels` report joined with each date's label distribution and count of bars
    with trades, both read back from the stores.
    """
    report_df = repair_labels(store, spec)
    repaired_store = replace(store, schema=None)
    trade_store = build_trade_features(
        repaired_store, trades_path, f"{output_dir}/trade_features", spec
    )
    trade_bars_df = trade_store.bars(spec)
    preview_df = flow.preview_flow(trade_bars_df, spec)
    reports.publish(
        preview_df, f"{output_dir}/previews", "trade_features", reports.utc_stamp()
    )

    forward_return = F.col(spec.return_column)
    bars_by_day = repaired_store.bars(spec).groupBy(*DAILY_PARTITION_COLUMNS)
    label_counts_df = bars_by_day.agg(
        F.count_if(forward_return.isNull()).alias("n_unlabelled"),
        F.count_if(forward_return > 0).alias("n_up"),
        F.count_if(forward_return == 0).alias("n_flat"),
        F.count_if(forward_return < 0).alias("n_down"),
    )
    has_trades = F.greatest("hit_bid_notional", "hit_ask_notional") > 0
    traded_df = trade_bars_df.groupBy(*DAILY_PARTITION_COLUMNS).agg(
        F.count_if(has_trades).alias("n_with_trades")
    )
    return report_df.join(label_counts_df, list(DAILY_PARTITION_COLUMNS)).join(
        traded_df, list(DAILY_PARTITION_COLUMNS)
    )
