"""Test that quote store summaries and merges avoid expensive per-row work on existing ticks."""

from __future__ import annotations

import pytest

from tests.builders import tick, ticks
from tests.support import DAY, HOUR, MIDNIGHT, get_executed_plan, values
from tickloom.jobs import maintenance
from tickloom.sources.ticks import QUOTES
from tickloom.sources.workspace import materialize


@pytest.fixture
def plans(monkeypatch):
    captured_plans = []

    def materialize_spy(df):
        captured_plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(maintenance, "materialize", materialize_spy)
    return captured_plans


def test_distinct_id_count_is_exact_over_int64_range_without_expand(
    spark, tmp_path, plans
):
    update_ids = [None, -(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    rows = [tick(MIDNIGHT + hour * HOUR, u=u) for u in update_ids for hour in (0, 1)]
    QUOTES.append(ticks(spark, [*rows, tick(MIDNIGHT + DAY)]), str(tmp_path))
    summary_df = maintenance.summarize_quote_partitions(spark, str(tmp_path))
    assert values(summary_df, "n_rows", "n_ids", "n_files") == [(1, 0, 1), (22, 10, 2)]
    assert "Expand" not in plans[0]


def test_merge_aggregates_only_new_and_duplicate_ticks(spark, tmp_path, plans):
    root = str(tmp_path)
    # Force a hash collision: one tick's update ID equals the timestamp of a tick with no ID.
    existing = [tick(MIDNIGHT), tick(MIDNIGHT + 1, u=MIDNIGHT), tick(MIDNIGHT + 2, u=1)]
    QUOTES.append(ticks(spark, [*existing, tick(MIDNIGHT + HOUR, u=2)]), root)
    incoming = [tick(MIDNIGHT, bid=98.0), tick(MIDNIGHT + 3, u=2)]
    changes_df = maintenance.merge_quote_ticks(ticks(spark, incoming), root)
    assert values(changes_df, "u", "action") == [(None, "inserted"), (2, "updated")]
    expected = values(ticks(spark, existing + incoming), *QUOTES.columns)
    assert values(QUOTES.store(spark, root).read(), *QUOTES.columns) == expected
    assert "Filter (is_new" in plans[0].rpartition("collect_set")[2]
