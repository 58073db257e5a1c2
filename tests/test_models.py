"""Test the model jobs on the test tables for coverage, optimality and held-out accuracy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pytest import approx

from tests.builders import quotes
from tests.support import (
    assert_same_rows,
    run_query,
    run_sql,
    run_reference_sql,
    to_pandas,
    values,
)
from tickloom.jobs.research import run_research
from tickloom.operators.bars import build_quote_bars
from tickloom.operators.samples import (
    BASELINE_FEATURES,
    ORDER_FLOW_FEATURES,
    PRESSURE_FEATURES,
    taker_samples,
)
from tickloom.plans.models import queries
from tickloom.plans.sql import build_sql
from tickloom.sources.tables import Tables
from tickloom.sources.ticks import QUOTES

SERIES_KEY = ["exchange", "symbol"]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def reference_logistic_probabilities(
    train: pd.DataFrame, test: pd.DataFrame, features=ORDER_FLOW_FEATURES
):
    """Fit a logistic regression on `train` and return down, flat and up probabilities for `test`.

    Uses accelerated gradient descent and shares no code with the implementation under test.
    """
    x = train[list(features)]
    scale = x.std(ddof=0).where(x.nunique() > 1, 1.0)

    def build_design_matrix(df):
        return np.column_stack(
            [(df[list(features)] - x.mean()) / scale, np.ones(len(df))]
        )

    labels, counts = np.unique(train.dir_1s, return_counts=True)
    y_one_hot = np.equal.outer(train.dir_1s.to_numpy(), labels)
    z = build_design_matrix(train)
    sample_weight = (y_one_hot @ (len(train) / (len(labels) * counts)))[:, None]
    penalty = np.append(np.full(len(features), 2.0 if len(labels) == 2 else 1.0), 0.0)[
        :, None
    ]
    inv_hessian_bound = np.linalg.inv(
        z.T @ (sample_weight * z) / 2 + np.diag(penalty[:, 0])
    )
    theta = prev_theta = np.zeros((z.shape[1], len(labels)))
    for _ in range(400):
        lookahead = theta + 0.8 * (theta - prev_theta)
        gradient = (
            z.T @ (sample_weight * (softmax(z @ lookahead) - y_one_hot))
            + penalty * lookahead
        )
        prev_theta = theta
        theta = lookahead - inv_hessian_bound @ gradient
    probabilities = np.zeros((len(test), 3))
    probabilities[:, labels + 1] = softmax(build_design_matrix(test) @ theta)
    return probabilities


def reference_folds(samples: pd.DataFrame, embargo: int, past_only: bool = False):
    for series_key, series_df in samples.sort_values("ts").groupby(SERIES_KEY):
        for fold, test_idx in enumerate(
            np.array_split(np.arange(len(series_df)), 5), start=1
        ):
            if len(test_idx):
                future_idx = (
                    []
                    if past_only
                    else range(test_idx[-1] + 1 + embargo, len(series_df))
                )
                if train_idx := [*range(test_idx[0] - embargo), *future_idx]:
                    yield (*series_key, fold), series_df.iloc[
                        train_idx
                    ], series_df.iloc[test_idx]


def assert_round_trip_metrics(report, samples, embargo, features, threshold):
    report = report[(report.fold > 0) & (report.thr == threshold)].set_index(
        [*SERIES_KEY, "fold"]
    )
    folds = list(reference_folds(samples, embargo))
    assert len(folds) == len(report) > 0
    for key, train, test in folds:
        p_down, _, p_up = reference_logistic_probabilities(train, test, features).T
        gross_bps = 1e4 * test.ret_1s * np.where(p_up >= p_down, 1, -1)
        net_bps = gross_bps - (test.spread_bps + test.exit_spread_bps) / 2 - 10
        net_bps = net_bps[np.maximum(p_up, p_down) >= threshold]
        actual = report.loc[key, ["n_rows", "n_trades", "total_net_bps"]]
        assert list(actual) == approx([len(test), len(net_bps), net_bps.sum()])


def sign_accuracy(predictions: pd.DataFrame) -> float:
    non_flat = predictions[predictions.dir_2s != 0]
    return np.mean(np.sign(non_flat.p_up - non_flat.p_down) == non_flat.dir_2s)


def test_depth_research_compares_two_models_on_the_same_samples(
    spark, small_tables, tmp_path
):
    ingested_sql = (
        f"SELECT * EXCLUDE (date, hour) FROM ({build_sql('ingest_depth_diffs')})"
    )
    levels = run_sql(
        small_tables, f"FROM depth_levels UNION ALL BY NAME {ingested_sql}"
    )
    pq.write_table(levels, tmp_path / "depth_levels.parquet")
    pressure = run_reference_sql(str(tmp_path), "depth_pressure_features")[
        [*SERIES_KEY, "ts", *PRESSURE_FEATURES]
    ]
    pressure = pressure.assign(ts=pressure.ts - 1_000_000).dropna()
    samples = run_reference_sql(str(tmp_path), "baseline_samples").merge(pressure)

    report = to_pandas(
        run_query(queries.depth_research_run, spark, small_tables)
    ).assign(thr=0.55)
    for model, extra_features in (("baseline", ()), ("book", PRESSURE_FEATURES)):
        model_report = report[report.model == model]
        features = (*BASELINE_FEATURES, *extra_features)
        assert_round_trip_metrics(model_report, samples, 10, features, 0.55)
        brier_scores = model_report.set_index([*SERIES_KEY, "fold"]).brier.sort_index()
        for key, train, test in reference_folds(samples, 10):
            y_one_hot = np.equal.outer(test.dir_1s.to_numpy(), [-1, 0, 1])
            residuals = (
                reference_logistic_probabilities(train, test, features) - y_one_hot
            )
            assert brier_scores[key] == approx(
                (residuals**2).sum(axis=1).mean(), abs=1e-3
            )
            assert brier_scores[*key[:2], 0] == approx(
                brier_scores[key[:2]].drop(0).mean()
            )


def test_research_run_is_repeatable(spark, small_tables, tmp_path):
    def run_job():
        feeds = Tables(spark, small_tables, streaming=True).feeds()
        return to_pandas(run_research(feeds["ticker"], feeds["trade"], str(tmp_path)))

    first_result = run_job()
    assert set(first_result.groupby([*SERIES_KEY, "mode"]).size()) == {9, 27}
    assert_same_rows(run_job(), first_result)
    ticks_df = QUOTES.read(spark, str(tmp_path / "quotes"))
    assert ticks_df.count() == len(
        run_reference_sql(small_tables, "ingest_book_ticker")
    )
    assert len(list((tmp_path / "metrics").glob("*_grid_*"))) == 6
    matrix_df = spark.read.csv(
        str(tmp_path / "metrics" / "maker_net_matrix_latest"), header=True
    )
    assert matrix_df.columns[-4:] == ["thr", "edge_000", "edge_001", "edge_002"]
    assert (
        matrix_df.where(F.col("mode") == "maker").count() * 3
        == (first_result["mode"] == "maker").sum()
    )
