"""Queries for data quality, execution, order books and signal analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import (
    depth,
    execution,
    flow,
    order_book,
    predictive,
    quality,
    sketches,
)
from tickloom.operators.bars import label_bars, build_quote_bars
from tickloom.operators.drift import compute_feature_drift
from tickloom.operators.samples import (
    get_complete_order_flow_features,
    logistic_samples,
)
from tickloom.operators.venues import consolidate_quotes
from tickloom.plans import inputs
from tickloom.sources.tables import Tables


def quote_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, crossed, empty and out-of-order quotes per series and hour."""
    return quality.compute_quote_quality(Tables(spark, folder).read("tob_ticks"))


def collection_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize quotes into continuous collection periods and summarize the trades in each."""
    tables = Tables(spark, folder)
    return quality.sessionize_ticks(tables.read("tob_ticks"), tables.trades())


def depth_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find depth messages preceded by missing or duplicate update IDs."""
    return depth.find_sequence_gaps(Tables(spark, folder).levels())


def label_horizon_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily class balance and how far the ten-bar horizon deviates from two seconds."""
    return quality.audit_labels(inputs.bars(spark, folder))


def fill_gate_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often the maker fill gate agrees with actual trades within two seconds."""
    return flow.compute_fill_gate_agreement(
        inputs.bars(spark, folder), Tables(spark, folder).trades()
    )


def l2_tob_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the top of book inferred from depth updates with the exchange's quotes."""
    tables = Tables(spark, folder)
    return execution.compute_depth_agreement(
        depth.build_depth_bars(tables.levels()), tables.quotes()
    )


def trades_with_prevailing_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each trade with the prevailing quote and its effective spread."""
    tables = Tables(spark, folder)
    return execution.with_prevailing_quote(tables.trades(), tables.quotes())


def trade_markouts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute maker markouts 1, 5 and 30 seconds after a fill."""
    tables = Tables(spark, folder)
    return execution.compute_maker_markouts(tables.trades(), tables.quotes())


def liquidity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time-weighted spread and quoted notional per series and hour."""
    return execution.compute_hourly_liquidity(Tables(spark, folder).quotes())


def order_book_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the top ten levels per side of each reconstructed order book every second."""
    return order_book.build_book_snapshots(Tables(spark, folder).levels())


def depth_pressure_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute imbalance over 1, 5 and 10 levels and the slope of each reconstructed order book."""
    return order_book.compute_depth_pressure(order_book_snapshots(spark, folder))


def imbalance_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the two-second forward return by size imbalance decile."""
    return predictive.compute_imbalance_deciles(label_bars(inputs.bars(spark, folder)))


def feature_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-correlate imbalance, micro-edge and order flow with returns at four horizons."""
    return predictive.compute_rank_correlations(inputs.bars(spark, folder))


def ofi_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price impact in bps per unit of order-flow imbalance, by series and day."""
    return predictive.estimate_price_impact(
        logistic_samples(inputs.bars(spark, folder))
    )


def lead_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether the most active series leads or lags the others by up to three seconds."""
    return predictive.compute_lead_lag(Tables(spark, folder).quotes())


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each model feature's drift between stored tick samples and the raw quote feed."""
    live_features = get_complete_order_flow_features(
        build_quote_bars(inputs.read_feed_quotes(Tables(spark, folder)))
    )
    return compute_feature_drift(
        logistic_samples(inputs.bars(spark, folder)), live_features
    )


def consolidated_best_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's best bid and ask across exchanges and flag crosses that exceed fees."""
    return consolidate_quotes(Tables(spark, folder).quotes())


def approx_spread_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate spread quantiles by day, by series and by exchange."""
    return sketches.compute_spread_quantiles(Tables(spark, folder).quotes())


def approx_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct price levels on each book side, per day and overall."""
    return sketches.count_price_levels(Tables(spark, folder).levels())
