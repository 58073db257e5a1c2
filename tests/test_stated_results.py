"""Test that every query with a reference SQL file returns the same result as that SQL."""

from __future__ import annotations

import importlib
import inspect
from pathlib import Path

import pytest

import tickloom.plans
from tests.builders import write_edge_case_tables
from tests.support import assert_same_rows, run_query, run_reference_sql, to_pandas
from tickloom.plans.decisions.queries import bootstrap_net_bps
from tickloom.plans.models.queries import feeds_to_grids
from tickloom.plans.storage.queries import quote_store_lifecycle

QUERIES = {
    path.stem: getattr(module, path.stem)
    for path in sorted(Path(tickloom.plans.__file__).parent.glob("*/*.sql"))
    for module in [
        importlib.import_module(f"tickloom.plans.{path.parent.name}.queries")
    ]
    if hasattr(module, path.stem)
}

# Queries whose results are sensitive to ties, zeros, constant columns or very short series.
EDGE_CASE_SENSITIVE_QUERIES = (
    "barrier_exit_labels",
    "depth_pressure_features",
    "feature_rank_correlation",
    "fixed_grid_features",
    "fold_standardize",
    "inventory_backtest",
    "label_horizon_audit",
    "maker_queue_fills",
    "ofi_price_impact",
    "quote_quality_report",
    "score_auc",
    "trade_candles",
    "trade_markouts",
)


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, small_tables, name):
    result = run_query(QUERIES[name], spark, small_tables)
    expected = run_reference_sql(small_tables, name)
    assert len(expected) > 0
    assert_same_rows(result, expected)

    plan = result._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", EDGE_CASE_SENSITIVE_QUERIES)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_tables, name):
    assert_same_rows(
        QUERIES[name](spark, odd_tables), run_reference_sql(odd_tables, name)
    )


def test_store_lifecycle_matches_reference_sql_and_compacts_files(spark, small_tables):
    daily_stats = to_pandas(run_query(quote_store_lifecycle, spark, small_tables))
    assert_same_rows(
        daily_stats.drop(columns="n_files"),
        run_reference_sql(small_tables, "stored_days_by_stage"),
    )
    file_counts = daily_stats.groupby("stage").n_files.sum()
    assert file_counts["initial"] < file_counts["ingested"] > file_counts["compacted"]


@pytest.mark.parametrize("query", [bootstrap_net_bps, feeds_to_grids])
def test_queries_for_separately_tested_jobs_return_rows(spark, small_tables, query):
    assert not run_query(query, spark, small_tables).isEmpty()
