"""Check KS and PSI drift metrics against NumPy, with ties spanning batches and partitions."""

from __future__ import annotations

import numpy as np
from pytest import approx

from tests.builders import make_single_series_df
from tickloom.operators import drift
from tickloom.sources.workspace import materialize


def test_drift_is_exact_without_materializing_a_row_per_value(spark, monkeypatch):
    session = spark.newSession()
    rng = np.random.default_rng(3)
    materialized_dfs = []
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(drift, "materialize", materialize_spy)
    samples = [
        np.sort(rng.normal(mean, 2, size).round(2) * (rng.random(size) < 0.6))
        for mean, size in ((0, 3003), (1, 800))
    ]
    dfs = [
        make_single_series_df(session, zip(rng.permutation(x).tolist()), "x double")
        for x in samples
    ]
    [result] = drift.compute_feature_drift(*dfs, ["x"]).collect()

    train, live = (
        x.searchsorted(np.concatenate(samples), "right") / len(x) for x in samples
    )
    assert (result.n_train, result.n_live, result.ks) == (
        3003,
        800,
        np.abs(train - live).max(),
    )
    bin_edges = samples[0][-(-np.arange(1, 10) * 3003 // 10) - 1]
    proportions = [
        np.bincount(bin_edges.searchsorted(x), minlength=10) / len(x) for x in samples
    ]
    train, live = np.maximum(proportions, 1e-4)
    assert result.psi == approx(
        np.sum((live - train) * np.log(live / train)), rel=1e-12
    )
    assert (
        0 < sum(df.count() for df in materialized_dfs) < len(np.unique(samples[0])) / 5
    )
