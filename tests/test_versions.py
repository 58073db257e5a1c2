"""Test snapshot isolation, rollback and change history in the versioned feature store."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import quotes, tick, write_parquet_file
from tests.support import DAY, MIDNIGHT, Killed, assert_same_rows, die, values
from tickloom.jobs import history
from tickloom.jobs.features import (
    build_quote_features,
    refresh_quote_features,
    with_changes,
)
from tickloom.jobs.history import summarize_version_changes
from tickloom.jobs.repair import repair_labels
from tickloom.operators.bars import quote_features
from tickloom.settings import BarSpec
from tickloom.sources import schemas
from tickloom.sources import store as stores
from tickloom.sources.features import FeatureStore, with_resample_column
from tickloom.sources.versions import VersionedStore, open_features


def days(spark, mid: float, *day_offsets: int):
    ticks = [tick(MIDNIGHT + day * DAY, mid, mid) for day in day_offsets]
    return with_resample_column(quote_features(quotes(spark, ticks)), BarSpec())


def collect_mid_prices(bars_df) -> list[float]:
    return [mid for _, mid in values(bars_df, "date", "mid")]


def list_feature_files(store: VersionedStore) -> set[Path]:
    return set(Path(store.root).glob("**/date=*/*.parquet"))


@pytest.fixture
def store(spark, tmp_path) -> VersionedStore:
    store = VersionedStore(spark, str(tmp_path / "features"))
    store.overwrite(days(spark, 1.0, 0, 1, 2))
    return store


@pytest.mark.parametrize("limit", [stores.MAX_NAMED_FOLDERS, 0])
def test_overwrite_is_atomic_across_date_partitions(spark, store, monkeypatch, limit):
    monkeypatch.setattr(stores, "MAX_NAMED_FOLDERS", limit)
    snapshot_df, observed_mids = store.bars(), []

    def record_mids(staged_store: VersionedStore) -> None:
        observed_mids.extend(
            [
                collect_mid_prices(open_features(spark, store.root).bars()),
                collect_mid_prices(staged_store.bars()),
            ]
        )

    replace(store, review=record_mids).overwrite(days(spark, 2.0, 1, 2, 3))
    assert observed_mids == [[1, 1, 1], [1, 2, 2, 2]]
    assert (collect_mid_prices(snapshot_df), collect_mid_prices(store.bars())) == (
        [1, 1, 1],
        [1, 2, 2, 2],
    )
    assert len(list_feature_files(store)) == 6


def test_rollback_writes_no_data_files_and_preserves_history(spark, store):
    store.overwrite(days(spark, 2.0, 2, 3))
    files_before = list_feature_files(store)
    store.roll_back(1)
    assert list_feature_files(store) == files_before
    assert [collect_mid_prices(store.at(n).bars()) for n in (1, 2, 3)] == [
        [1, 1, 1],
        [1, 1, 2, 2],
        [1, 1, 1],
    ]
    changes = (
        summarize_version_changes(store, [1, 2, 3])
        .groupBy("version")
        .sum("n_new", "n_changed")
    )
    assert sorted(map(tuple, changes.collect())) == [(1, 3, 0), (2, 1, 1), (3, 0, 1)]
    with pytest.raises(ValueError, match="no version 4"):
        store.roll_back(4)


def test_failed_write_is_invisible_and_cleaned_up_once_superseded(spark, store):
    with pytest.raises(Killed):
        replace(store, review=die).overwrite(days(spark, 9.0, 0))
    assert collect_mid_prices(store.bars()) == [1, 1, 1] and store.sweep() == []
    store.overwrite(days(spark, 2.0, 0))
    assert len(store.sweep()) == 1 and len(list_feature_files(store)) == 4
    assert [collect_mid_prices(store.at(n).bars()) for n in (1, 2)] == [
        [1, 1, 1],
        [2, 1, 1],
    ]


def test_jobs_publish_versions_when_given_versioned_store_path(spark, tmp_path):
    rows = [
        tick(MIDNIGHT + i // 30 * DAY + 200 * i, 99.0 + i, 101.0 + i) for i in range(60)
    ]
    source = write_parquet_file(tmp_path / "t.parquet", rows, schemas.QUOTE_TICKS)
    root = tmp_path / "bars"
    store = VersionedStore(spark, str(root))
    late_rows = [tick(MIDNIGHT + DAY, 5.0, 6.0)]
    build_quote_features(spark, source, store, date="2025-03-04")
    build_quote_features(spark, source, str(root))
    repair_labels(open_features(spark, str(root)))
    refresh_quote_features(open_features(spark, str(root)), quotes(spark, late_rows))
    assert_same_rows(store.at(3).bars(), quote_features(quotes(spark, rows)))
    assert_same_rows(
        store.at(4).bars(), quote_features(quotes(spark, rows + late_rows))
    )


def test_versioned_write_rejects_unversioned_store(spark, tmp_path):
    FeatureStore(spark, str(tmp_path)).overwrite(days(spark, 1.0, 0))
    with pytest.raises(ValueError, match="is a plain store"):
        VersionedStore(spark, str(tmp_path)).overwrite(days(spark, 2.0, 1))


def test_version_diff_compares_only_rewritten_partitions(spark, store, monkeypatch):
    store.overwrite(days(spark, 1.0, 1).union(days(spark, 2.0, 2, 3)))
    compared_mids = []

    def spy_with_changes(current_df, previous_df):
        compared_mids.append(
            (collect_mid_prices(current_df), collect_mid_prices(previous_df))
        )
        return with_changes(current_df, previous_df)

    monkeypatch.setattr(history, "with_changes", spy_with_changes)
    summary_rows = values(
        summarize_version_changes(store, [2]), "date", "n_bars", "n_new", "n_changed"
    )
    assert [row[1:] for row in summary_rows] == [
        (1, 0, 0),
        (1, 0, 0),
        (1, 0, 1),
        (1, 1, 0),
    ]
    assert compared_mids == [([1, 2, 2], [1, 1])]
