"""Incremental loads of late-arriving data match a full rebuild and rewrite only affected dates."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.builders import quotes, tick, ticks, trade, trades, write_parquet_file
from tests.support import (
    DAY,
    MIDNIGHT,
    Killed,
    assert_same_rows,
    list_data_files,
    die,
    run_reference_sql,
)
from tickloom.jobs.intake import IncrementalLoader
from tickloom.operators.bars import PROVENANCE_COLUMNS, quote_features
from tickloom.operators.flow import trade_features
from tickloom.sources import schemas
from tickloom.sources.tables import Tables
from tickloom.sources.ticks import QUOTES, TRADES


def test_refresh_recovers_from_crash_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    loader = IncrementalLoader.below(spark, str(tmp_path))
    stored_ticks = []
    stored_trades = []

    def append_batch(new_ticks: list[tuple], new_trades: list[tuple]) -> None:
        QUOTES.append(ticks(spark, new_ticks), loader.quotes)
        TRADES.append(trades(spark, new_trades), loader.trades)
        stored_ticks.extend(new_ticks)
        stored_trades.extend(new_trades)

    def refresh_and_get_rewritten_days() -> list[int]:
        files_before = list_data_files(loader.features)
        loader.refresh()
        bars_df = quote_features(quotes(spark, stored_ticks)).drop(*PROVENANCE_COLUMNS)
        expected_df = trade_features(bars_df, trades(spark, stored_trades))
        assert_same_rows(loader.store.bars().select(*expected_df.columns), expected_df)
        new_files = list_data_files(loader.features) - files_before
        return sorted(int(Path(file).parent.name[-2:]) - 4 for file in new_files)

    ticks_per_day = {0: 30, 1: 30, 2: 12, 3: 30, 4: 30, 5: 30, 6: 3, 7: 30}
    times = [
        MIDNIGHT + day * DAY + 400 * (i + 1)
        for day, n in ticks_per_day.items()
        for i in range(n)
    ]
    append_batch(
        [tick(ms, 90.0 + ms % 7) for ms in times],
        [trade(ms + 1, 1.0 + ms % 11, ms % 3 == 0) for ms in times],
    )
    assert refresh_and_get_rewritten_days() == list(ticks_per_day)

    # Late-arriving trade, reported six days after execution.
    append_batch(
        [tick(MIDNIGHT + 7 * DAY, 5.0)],
        [trade(times[72] + 1, announced=MIDNIGHT + 9 * DAY)],
    )
    with monkeypatch.context() as patch, pytest.raises(Killed):
        patch.setattr(IncrementalLoader, "_rebuild", die)
        loader.refresh()
    assert refresh_and_get_rewritten_days() == [1, 2, 3, 5, 6, 7]
    assert refresh_and_get_rewritten_days() == []


def test_loader_handles_invalid_first_batch_and_missing_trades(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    loader = IncrementalLoader.below(spark, str(tmp_path / "out"))
    # Synthetic messages: a keep-alive and a best quote.
    for batch_index, message in enumerate(
        ["ping", json.dumps({"b": 9, "B": 1, "a": 10, "A": 1})]
    ):
        for feed in ("ticker_feed", "trade_feed", "depth_feed"):
            row = (MIDNIGHT - 1, "venue", "aaa", message)
            write_parquet_file(
                input_dir / f"{feed}.parquet" / f"{batch_index}.parquet",
                [row],
                schemas.FEED,
            )
        loader.run(
            *Tables(spark, str(input_dir), streaming=True)
            .feeds("ticker", "trade")
            .values()
        )
        assert_same_rows(
            loader.stored_days(), run_reference_sql(str(input_dir), "intake_days")
        )
