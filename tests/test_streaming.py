"""Test that streaming jobs match batch results under out-of-order data, restarts and replays."""

from __future__ import annotations

import os
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import quotes, tick, ticks, write_parquet_file
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    assert_same_rows,
    list_data_files,
    run_sql,
    run_reference_sql,
    values,
)
from tickloom.jobs.backlog import ingest_backlog
from tickloom.jobs.maintenance import compact, merge_quote_ticks
from tickloom.operators.bars import build_quote_bars
from tickloom.operators.feeds import decode_depth, decode_trades
from tickloom.plans.inputs import read_feed_quotes
from tickloom.sources import schemas
from tickloom.sources.files import FileSystem
from tickloom.sources.quotes import LATEST_DATE, scan_quotes
from tickloom.sources.shared import SharedStore
from tickloom.sources.store import ParquetStore
from tickloom.sources.tables import Tables
from tickloom.sources.ticks import QUOTES, append_flat_quotes
from tickloom.streaming import bars, ingest, job, outages, signals

STREAMED_TABLES = (
    "ticker_feed",
    "trade_feed",
    "depth_feed",
    "tob_ticks",
    "signal_scores",
)

JOBS = {
    "ingest_book_ticker": lambda t, root: ingest.ingest_quotes(t.feed("ticker"), root),
    "ingest_agg_trades": lambda t, root: ingest.ingest_trades(t.feed("trade"), root),
    "ingest_depth_diffs": lambda t, root: ingest.ingest_depth(t.feed("depth"), root),
    "stream_trade_dedup": lambda t, root: ingest.distinct_trades(t.feed("trade"), root),
    "stream_tob_bars": lambda t, root: bars.live_bars(read_feed_quotes(t), root),
    "stream_trade_flow": lambda t, root: bars.live_flow(
        decode_trades(t.feed("trade")), root
    ),
    "stream_quote_trade_join": lambda t, root: bars.live_bars_with_flow(
        read_feed_quotes(t), decode_trades(t.feed("trade")), root
    ),
    "stream_order_book": lambda t, root: bars.live_book(
        decode_depth(t.feed("depth")), root
    ),
    "stream_feed_outages": lambda t, root: outages.live_outages(t.feeds(), root),
    "stream_order_flow_features": lambda t, root: signals.live_features(
        t.quotes(), root
    ),
    "stream_live_hit_rate": lambda t, root: signals.live_hit_rate(
        t.quotes(), t.scores(), root
    ),
}

# Synthetic top-of-book quote message.
MESSAGE = '{"b":"99","B":"3","a":"101","A":"1"}'


@pytest.fixture(scope="module")
def deliveries(small_tables) -> list[dict[str, pa.Table]]:
    """Randomly split the rows of two symbols into three batches, duplicating some rows."""
    rng = np.random.default_rng(3)
    batches = [{}, {}, {}]
    symbols_sql = "SELECT upper(symbol) FROM ticker_feed GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 2"
    for name in STREAMED_TABLES:
        rows = run_sql(
            small_tables,
            f"FROM {name} WHERE upper(symbol) IN ({symbols_sql}) ORDER BY ALL",
        )
        order = rng.permutation(len(rows))
        for batch, indices in zip(
            batches, np.array_split([*order, *order[:9]], len(batches))
        ):
            batch[name] = rows.take(indices)
    return batches


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configured(spark, inbox, root):
    """Return a factory that builds a job by name, reading ``inbox`` and writing to ``root``.

    Each call creates a new job instance, which simulates a restart.
    """
    return lambda name: JOBS[name](Tables(spark, str(inbox), streaming=True), root)


def write_inbox_file(
    inbox: Path, table_name: str, rows: list[tuple], schema: str
) -> None:
    table_dir = inbox / f"{table_name}.parquet"
    write_parquet_file(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", rows, schema
    )


def write_ticker_messages(
    inbox: Path, received_ms: list[int], text: str | None = MESSAGE
) -> None:
    write_inbox_file(
        inbox,
        "ticker_feed",
        [(ms, "venue", "aaa", text) for ms in received_ms],
        schemas.FEED,
    )


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_restarts_and_late_data(
    configured, deliveries, inbox, name
):
    for batch_id, batch in enumerate(deliveries):
        for table, rows in batch.items():
            (inbox / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(rows, inbox / f"{table}.parquet" / f"{batch_id}.parquet")
        result = configured(name).drain()
    assert_same_rows(result, run_reference_sql(str(inbox), name))


@pytest.mark.parametrize("step", ["_replace_folders", "rewrite"])
def test_batch_replay_is_idempotent(configured, inbox, monkeypatch, step):
    def write_then_crash(self, rows, write=getattr(ParquetStore, step)):
        write(self, rows)
        raise OSError("made-up crash")

    write_ticker_messages(inbox, [100])
    configured("stream_tob_bars").drain()
    write_ticker_messages(inbox, [150, HOUR])
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(ParquetStore, step, write_then_crash)
        configured("stream_tob_bars").drain()
    assert values(configured("stream_tob_bars").drain(), "ts", "n_ticks") == [
        (200, 2),
        (HOUR, 1),
    ]


def test_late_tick_rewrites_only_affected_partitions(configured, inbox, root):
    name = "stream_order_flow_features"
    ticks_per_hour = {0: 20, 1: 4, 3: 3, 4: 20, 5: 20}
    rows = [
        tick(hour * HOUR + 200 * i, bid_sz=1.0 + i * hour)
        for hour, count in ticks_per_hour.items()
        for i in range(count)
    ]
    write_inbox_file(inbox, "tob_ticks", rows, schemas.QUOTE_TICKS)
    configured(name).drain()
    files_before = list_data_files(root)
    write_inbox_file(
        inbox, "tob_ticks", [tick(2 * HOUR, bid_sz=77.0)], schemas.QUOTE_TICKS
    )
    assert_same_rows(configured(name).drain(), run_reference_sql(str(inbox), name))
    written_partitions = {
        Path(file).parent.name for file in list_data_files(root) - files_before
    }
    assert written_partitions == {"hour=02", "hour=03", "hour=04"}


def test_late_messages_retract_and_split_outages(spark, inbox, root):
    def detect_outages(*offsets_ms):
        write_ticker_messages(inbox, [MIDNIGHT + ms for ms in offsets_ms], text=None)
        feeds = Tables(spark, str(inbox), streaming=True).feeds("ticker")
        outage_rows = values(
            outages.live_outages(feeds, root).drain(), "last_seen_ms", "resumed_ms"
        )
        return [
            (last_seen - MIDNIGHT, resumed - MIDNIGHT)
            for last_seen, resumed in outage_rows
        ]

    assert detect_outages(-4000, 6000, 9 * DAY) == [(-4000, 6000), (6000, 9 * DAY)]
    assert detect_outages(1000, 4 * DAY) == [(6000, 4 * DAY), (4 * DAY, 9 * DAY)]


@pytest.mark.parametrize("name", ["ingest_book_ticker", "stream_tob_bars"])
def test_feed_with_only_malformed_messages_yields_empty_table(configured, inbox, name):
    write_ticker_messages(inbox, [1], text="ping")
    assert configured(name).drain().isEmpty()


def test_live_run_output_can_be_scanned_and_compacted(
    spark, configured, inbox, root, tmp_path
):
    received_ms = [MIDNIGHT - DAY, MIDNIGHT - 100, MIDNIGHT + 1]
    write_ticker_messages(inbox, received_ms)
    job.run([configured("ingest_book_ticker")], live_seconds=0.5)
    assert not spark.streams.active

    assert (
        values(scan_quotes(spark, root, date=LATEST_DATE, lead_in_ms=200), "ts")
        == received_ms[1:]
    )
    compact(spark, QUOTES, root, str(tmp_path / "compact"))
    assert (
        values(QUOTES.read(spark, str(tmp_path / "compact")), "ts_recv_ms")
        == received_ms
    )


def inject_crash_after(func):
    def wrapper(*args):
        func(*args)
        raise OSError("made-up crash")

    return wrapper


def test_ingest_backfill_and_compaction_share_a_store(
    spark, configured, inbox, root, monkeypatch
):
    def read_offsets_ms() -> list[int]:
        return [ms - MIDNIGHT for ms in values(scan_quotes(spark, root), "ts")]

    append_flat_quotes(quotes(spark, [tick(MIDNIGHT - DAY)]), root)
    QUOTES.append(ticks(spark, [tick(MIDNIGHT + 1)]), root)
    [flat_file] = [file for file in list_data_files(root) if "hour=" not in file]

    # Crash one batch right after its files are moved into the store, and the next one before
    # Spark commits it to the checkpoint.
    for cls, method, ms in (
        (FileSystem, "move_into", 2),
        (SharedStore, "append_once", 3),
    ):
        write_ticker_messages(inbox, [MIDNIGHT + ms, MIDNIGHT + HOUR + ms])
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(cls, method, inject_crash_after(getattr(cls, method)))
            configured("ingest_book_ticker").drain()
        configured("ingest_book_ticker").drain()
    assert read_offsets_ms() == [-DAY, 1, 2, 3, HOUR + 2, HOUR + 3]

    merge_quote_ticks(ticks(spark, [tick(MIDNIGHT + 1), tick(MIDNIGHT + 4)]), root)
    compact(spark, QUOTES, root)
    assert len(list_data_files(root)) == 3 and flat_file in list_data_files(root)
    write_ticker_messages(inbox, [MIDNIGHT + 5])
    configured("ingest_book_ticker").drain()
    assert read_offsets_ms() == [-DAY, 1, 2, 3, 4, 5, HOUR + 2, HOUR + 3]


def test_month_old_file_is_ingested_exactly_once_when_redelivered(configured, inbox):
    write_ticker_messages(inbox, [1])
    configured("ingest_book_ticker").drain()
    write_ticker_messages(inbox, [2])
    for days_ago in (30, 0):
        mtime = time.time() - days_ago * DAY / 1000
        os.utime(inbox / "ticker_feed.parquet" / "1.parquet", (mtime, mtime))
        assert values(configured("ingest_book_ticker").drain(), "ts_recv_ms") == [1, 2]


def test_append_rejects_store_with_file_sink_metadata(spark, root):
    Path(root, "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="file sink"):
        QUOTES.append(ticks(spark, [tick(1)]), root)


def test_rows_deferred_by_batch_limits_survive_restart(spark, inbox, root, monkeypatch):
    for start_ms in range(0, 15, 3):
        write_ticker_messages(inbox, [start_ms, start_ms + 1, start_ms + 2])
    backlog = {"ticker": str(inbox / "ticker_feed.parquet")}
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(
            SharedStore, "append_once", inject_crash_after(SharedStore.append_once)
        )
        ingest_backlog(spark, backlog, root, 2, {"ticker": 4})
    report = ingest_backlog(spark, backlog, root, 2, {"ticker": 4})
    assert values(report, *report.columns[5:]) == [(15, 0, 14, 5, 4, 3)]


def test_level_update_rewrites_only_its_price_band(configured, inbox, root):
    def apply_depth_update(event_ms: int, levels_json: str):
        # Synthetic depth update message.
        message = f'{{"e":"depthUpdate","E":{event_ms},{levels_json}}}'
        write_inbox_file(
            inbox, "depth_feed", [(event_ms, "venue", "aaa", message)], schemas.FEED
        )
        return values(configured("stream_order_book").drain(), "price", "size", "level")

    apply_depth_update(1, '"b":[[100,1],[90,1],[0,1]],"a":[[100.1,1]]')
    files_before = list_data_files(root)
    assert apply_depth_update(2, '"b":[[90,7]]') == [
        (0, 1, 3),
        (90, 7, 2),
        (100, 1, 1),
        (100.1, 1, 1),
    ]
    assert (len(files_before), len(files_before - list_data_files(root))) == (4, 1)
