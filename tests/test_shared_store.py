"""Test that concurrent writes, crashes and retries neither lose nor duplicate rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest

from tests.builders import trade, trades
from tests.support import HOUR, Killed, list_data_files, values
from tickloom.jobs.maintenance import compact, prepare_compaction
from tickloom.sources.files import FileSystem
from tickloom.sources.ticks import TRADES

INITIAL_ROWS = [1, 1, 2, HOUR, HOUR + 1]


class StoreClient:
    """Test client that reopens the store for each operation to simulate independent writers."""

    def __init__(self, spark, root: Path) -> None:
        self.spark, self.root = spark, str(root)

    @property
    def store(self):
        return TRADES.store(self.spark, self.root)

    def collect(self, batch_id: int, *timestamps: int) -> None:
        self.store.append_once(
            TRADES.with_folders(trades(self.spark, map(trade, timestamps))), batch_id
        )

    def begin_compaction(self):
        return prepare_compaction(self.spark, TRADES, self.root)

    def times(self) -> list[int]:
        return values(self.store.read(), "ts_event_ms")

    def stages(self) -> list[Path]:
        return list(Path(self.store.log.stages).iterdir())


@pytest.fixture
def desk(spark, tmp_path) -> StoreClient:
    client = StoreClient(spark, tmp_path / "my trades%20")
    client.collect(0, 1, HOUR)
    client.collect(1, 1, 2, HOUR + 1)
    return client


def test_append_during_compaction_or_rewrite_is_preserved(desk):
    compaction = desk.begin_compaction()
    desk.collect(2, 3)
    compaction.commit()
    assert (
        desk.times() == sorted([*INITIAL_ROWS, 3])
        and len(list_data_files(desk.root)) == 3
    )

    desk.store.rewrite(desk.store.read(), check=lambda _: desk.collect(3, 4))
    assert desk.times() == sorted([*INITIAL_ROWS, 3, 4])


@pytest.mark.parametrize("fatal_rename", [3, 4, 6, 8])
def test_crash_during_commit_is_invisible_to_readers(desk, monkeypatch, fatal_rename):
    rename_counter = count(1)
    original_rename = FileSystem.rename

    def rename_or_crash(*args) -> None:
        if next(rename_counter) == fatal_rename:
            raise Killed
        original_rename(*args)

    with monkeypatch.context() as patched, pytest.raises(Killed):
        patched.setattr(FileSystem, "rename", rename_or_crash)
        compact(desk.spark, TRADES, desk.root)
    assert desk.times() == INITIAL_ROWS


def test_batch_appends_are_idempotent_per_stream_in_any_order(desk):
    for batch_id in (5, 3, 1, 3, 5):
        desk.collect(batch_id, 10 * batch_id)
    assert (
        desk.times() == sorted([*INITIAL_ROWS, 30, 50]) and desk.store.last_batch() == 5
    )

    desk.store.files.write_text(
        desk.store.state_path("checkpoint/metadata"), '{"id": "made-up"}'
    )
    desk.collect(0, 7)
    assert 7 in desk.times()


def test_concurrent_appends_and_compactions_preserve_rows(desk):
    def append_batches() -> None:
        for batch_id in range(2, 7):
            desk.collect(batch_id, 10 + batch_id)

    def run_compactions() -> None:
        for _ in range(2):
            compact(desk.spark, TRADES, desk.root)

    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(task)
            for task in (append_batches, append_batches, run_compactions)
        ]:
            future.result()
    assert desk.times() == sorted([*INITIAL_ROWS, 12, 13, 14, 15, 16])
