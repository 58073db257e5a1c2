"""Trading decision, cost and calibration queries for probabilities logged by an external model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import calibration, ledger, samples
from tickloom.operators.execution import compute_delay_sensitivity
from tickloom.operators.flow import with_flow
from tickloom.operators.folds import assign_folds, get_held_out_rows
from tickloom.operators.inventory import simulate_taker_account
from tickloom.operators.positions import select_non_overlapping_trades
from tickloom.operators.queue_fills import simulate_queue_fills, build_resting_orders
from tickloom.plans import inputs
from tickloom.plans.samples.queries import taker_samples, tob_logistic_samples
from tickloom.settings import (
    LOGISTIC_FOLDS,
    MAKER_GATES,
    ROUND_TRIP_GATES,
    SEARCH_GATES,
    TAKER_GATES,
    Fees,
    Folds,
)
from tickloom.sources.tables import Tables
from tickloom.sources.workspace import materialize, new_temp_path


def gated_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's decision after applying the confidence, micro-edge and fill gates."""
    tables = Tables(spark, folder)
    bars = with_flow(inputs.bars(spark, folder), tables.trades())
    return ledger.apply_decision_gates(ledger.with_scores(bars, tables.scores()))


def trade_cost_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each signal trade's gross return and its net return under the three cost models."""
    return ledger.build_cost_ledger(_build_signal_trades(spark, folder))


def fee_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Reprice the signal trades at four taker fee levels and compute the break-even fee."""
    return ledger.compute_fee_sensitivity(_build_signal_trades(spark, folder))


def cumulative_net_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative return and drawdown of the signal trades, net of one-way costs."""
    return ledger.compute_drawdown(
        ledger.compute_net_results(_build_signal_trades(spark, folder))
    )


def bootstrap_net_bps(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a 95% CI for each series' mean one-way net return, using one-minute blocks."""
    return ledger.bootstrap_mean(
        ledger.compute_net_results(_build_signal_trades(spark, folder))
    )


def non_overlapping_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Select non-overlapping signal trades, given a two-second holding period."""
    return select_non_overlapping_trades(
        ledger.compute_net_results(_build_signal_trades(spark, folder))
    )


def maker_queue_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate each signal's limit order, queued behind the displayed size, and its taker exit."""
    tables = Tables(spark, folder)
    orders = build_resting_orders(
        ledger.with_scores(inputs.bars(spark, folder), tables.scores())
    )
    return simulate_queue_fills(orders, tables.trades(), tables.quotes())


def inventory_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' taker account after every signal, limited to five lots long or short."""
    scores = Tables(spark, folder).scores()
    return simulate_taker_account(
        ledger.with_scores(inputs.bars(spark, folder), scores)
    )


def entry_delay_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how signal returns decay with entry delays of up to one second."""
    tables = Tables(spark, folder)
    return compute_delay_sensitivity(
        ledger.scores_to_signals(tables.scores()), tables.quotes()
    )


def score_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reliability curve of the logged probabilities, with ten bins per side."""
    return calibration.compute_reliability_curve(
        _build_calibration_predictions(spark, folder)
    )


def score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AUC of the logged probabilities for up and down moves, per series."""
    return calibration.compute_ranking_metrics(
        _build_calibration_predictions(spark, folder)
    )


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an isotonic regression that maps the logged probabilities to observed frequencies."""
    return calibration.fit_isotonic_curve(_build_calibration_predictions(spark, folder))


def _build_signal_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Build trades from signals. No fill gate applies, so trade flow is not read."""
    samples_df = samples.maker_samples(inputs.bars(spark, folder))
    return ledger.build_signal_trades(
        ledger.with_scores(samples_df, Tables(spark, folder).scores())
    )


def _build_scored_folds(
    df: DataFrame, folder: str, folds: Folds = Folds()
) -> DataFrame:
    return ledger.with_scores(
        assign_folds(df, folds), Tables(df.sparkSession, folder).scores()
    )


def _build_calibration_predictions(spark: SparkSession, folder: str) -> DataFrame:
    samples_df = taker_samples(spark, folder)
    scores = Tables(spark, folder).scores()
    return calibration.claims(ledger.with_scores(samples_df, scores, missing=None))
