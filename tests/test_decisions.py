"""Tests for cross-validation folds, decision gates, costs, trade statistics and calibration."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pytest import approx

from tests.builders import frame, make_single_series_df
from tests.support import HOUR, run_query, run_reference_sql, to_pandas, values
from tickloom.functions import trading
from tickloom.operators import calibration, folds, ledger
from tickloom.operators.positions import select_non_overlapping_trades
from tickloom.plans.decisions import queries
from tickloom.settings import Folds

SCORED_SCHEMA = (
    "ts bigint, fold int, p_up double, p_down double, ret_2s double, dir_2s int, "
    "spread_bps double, exit_spread_bps double"
)
RESULTS_SCHEMA = "ts bigint, side int, net_bps double"


def collect_training_sets(folds_df):
    pairs = values(folds.get_training_rows(folds_df), "fold", "row_no")
    return {
        fold: [row_no for _, row_no in group]
        for fold, group in itertools.groupby(pairs, lambda p: p[0])
    }


def test_purged_folds_apply_embargo(spark):
    df = make_single_series_df(
        spark, [(i * HOUR // 2,) for i in range(12)], "ts bigint"
    )
    folds_df = folds.assign_folds(df, Folds(5, embargo=1))
    assert [f for _, f in values(folds_df, "row_no", "fold")] == [
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        5,
    ]
    assert collect_training_sets(folds_df) == {
        1: [4, 5, 6, 7, 8, 9, 10, 11],
        2: [0, 1, 7, 8, 9, 10, 11],
        3: [0, 1, 2, 3, 4, 9, 10, 11],
        4: [0, 1, 2, 3, 4, 5, 6, 11],
        5: [0, 1, 2, 3, 4, 5, 6, 7, 8],
    }
    assert dict(values(folds_df, "fold", "n_train")) == {1: 8, 2: 7, 3: 8, 4: 8, 5: 9}
    walk_forward_df = folds.assign_folds(df, Folds(3, embargo=2, walk_forward=True))
    assert collect_training_sets(walk_forward_df) == {2: [0, 1], 3: [0, 1, 2, 3, 4, 5]}


def test_empty_folds_have_no_training_rows(spark):
    folds_df = folds.assign_folds(
        make_single_series_df(spark, [(0,), (200,)], "ts bigint"), Folds(5, embargo=0)
    )
    assert collect_training_sets(folds_df) == {1: [1], 2: [0]}


def test_threshold_is_inclusive_and_ties_go_long(spark):
    cases = [(0, 0.6, 0.3), (1, 0.2, 0.7), (2, 0.5, 0.4), (3, 0.6, 0.6)]
    df = frame(spark, cases, "case int, p_up double, p_down double")
    signals = values(df.withColumn("signal", trading.signal(0.6)), "`case`", "signal")
    assert [signal for _, signal in signals] == [1, -1, 0, 1]


def test_fill_gate_checks_notional_on_fill_side(spark):
    schema = (
        "ts bigint, p_up double, p_down double, mid double, microprice double, "
        "hit_bid_notional_fwd2s double, hit_ask_notional_fwd2s double"
    )
    rows = [
        (0, 0.9, 0.0, 100.0, 99.0, 50.0, 49.0),
        (1, 0.0, 0.9, 100.0, 99.0, 50.0, 49.0),
        (2, 0.9, 0.0, 0.0, 0.0, 50.0, 49.0),
    ]
    gated_df = ledger.apply_decision_gates(make_single_series_df(spark, rows, schema))
    stages = values(gated_df, "ts", "signal", "after_edge", "after_fill")
    assert stages == [(0, 1, 1, 1), (1, -1, -1, 0), (2, 1, 0, 0)]


def test_round_trip_one_way_and_maker_cost_models(spark):
    scored_df = make_single_series_df(
        spark, [(0, 1, 0.9, 0.0, 0.002, 1, 2.0, 4.0)], SCORED_SCHEMA
    )
    ledger_df = ledger.build_cost_ledger(ledger.build_signal_trades(scored_df))
    columns = ("gross_bps", "round_trip_net_bps", "one_way_net_bps", "maker_net_bps")
    assert values(ledger_df, *columns) == [(20.0, 7.0, 14.0, 12.0)]


@pytest.mark.parametrize("block_ms", [600, 5000, HOUR])
def test_non_overlapping_trades_match_sequential_reference(spark, block_ms):
    rng = random.Random(5)
    gaps_ms = [200] * 300 + rng.choices(
        [200, 400, 1800, 2000, 2200, HOUR], [9, 5, 2, 2, 2, 1], k=400
    )
    times = list(itertools.accumulate(gaps_ms, initial=HOUR - 20_600))
    expected = []
    for ms in times:
        if expected and ms < expected[-1][1] + 2000:
            expected[-1][2] += 1
        else:
            expected.append([len(expected) + 1, ms, 0])
    results_df = make_single_series_df(
        spark, [(ms, 1, 0.5) for ms in times], RESULTS_SCHEMA
    )
    selected_df = select_non_overlapping_trades(results_df, block_ms=block_ms)
    assert values(selected_df, "trade_no", "ts", "skipped") == list(
        map(tuple, expected)
    )


def test_bootstrap_interval_approximates_exact_resampling_quantiles(spark):
    blocks = [[1.0, 2.0, 6.1], [-4.0], [0.5, 0.7], [9.0], [-2.0, 3.3], [0.1]]
    rows = [
        (m * 60_000 + i, 1, net)
        for m, block in enumerate(blocks)
        for i, net in enumerate(block)
    ]
    columns = ("n_trades", "n_blocks", "avg_net_bps", "ci_low", "ci_high")
    [result] = values(
        ledger.bootstrap_mean(make_single_series_df(spark, rows, RESULTS_SCHEMA)),
        *columns,
    )
    exact_means = [
        np.mean(sum(resample, []))
        for resample in itertools.product(blocks, repeat=len(blocks))
    ]
    low_min, low_max, high_min, high_max = np.quantile(
        exact_means, [0.005, 0.05, 0.95, 0.995]
    )
    assert result[:3] == (10, 6, approx(1.67))
    assert low_min <= result[3] <= low_max and high_min <= result[4] <= high_max
    reordered_df = make_single_series_df(spark, rows[::-1], RESULTS_SCHEMA).repartition(
        5
    )
    assert values(ledger.bootstrap_mean(reordered_df), *columns) == [result]
    [single_block] = values(
        ledger.bootstrap_mean(make_single_series_df(spark, rows[:3], RESULTS_SCHEMA)),
        *columns,
    )
    assert single_block[2] == single_block[3] == single_block[4]


def test_isotonic_curve_matches_pool_adjacent_violators(spark, small_tables):
    curve = to_pandas(run_query(queries.isotonic_calibration, spark, small_tables))
    for side, predictions in run_reference_sql(small_tables, "claims").groupby("side"):
        pools = []
        for _, outcomes in predictions.groupby("p")["outcome"]:
            pools.append(np.array([outcomes.sum(), len(outcomes), 1]))
            while (
                len(pools) > 1
                and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
            ):
                pools[-2:] = [pools[-2] + pools[-1]]
        expected = [
            positives / count
            for positives, count, n_points in pools
            for _ in range(n_points)
        ]
        assert list(curve[curve.side == side].sort_values("p").calibrated) == approx(
            expected
        )


def test_calibration_handles_single_side_and_single_class(spark):
    predictions_df = make_single_series_df(
        spark, [("up", 0.2, 1), ("up", 1.0, 1)], "side string, p double, outcome int"
    )
    assert values(calibration.fit_isotonic_curve(predictions_df), "calibrated") == [
        1.0,
        1.0,
    ]
    assert values(
        calibration.compute_ranking_metrics(predictions_df), "auc", "average_precision"
    ) == [(None, 1.0)]
    assert values(calibration.compute_reliability_curve(predictions_df), "bin") == [
        2,
        9,
    ]
