"""Test store layouts, reruns, crash recovery and maintenance."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    level,
    make_edge_case_ticks,
    quotes,
    tick,
    ticks,
    trade,
    trades,
    write_parquet_file,
)
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    assert_same_rows,
    list_data_files,
    run_query,
    run_sql,
    values,
)
from tickloom.jobs import features, maintenance
from tickloom.jobs.repair import repair_and_rebuild, repair_labels
from tickloom.operators import bars, samples
from tickloom.plans.storage.queries import tick_shard_compaction
from tickloom.settings import DEPTH_BARS, BarSpec
from tickloom.sources import schemas, store
from tickloom.sources.features import FeatureStore, with_resample_column
from tickloom.sources.files import FileSystem
from tickloom.sources.quotes import ALL_DATES, LATEST_DATE, scan_quotes
from tickloom.sources.store import ParquetStore
from tickloom.sources.ticks import QUOTES, TRADES

FLAT_SCHEMA = "ts timestamp_ntz, bid double, ask double, remark string"


def get_partition_dates(files: set[str]) -> set[str]:
    return {
        part[5:]
        for file in files
        for part in Path(file).parts
        if part.startswith("date=")
    }


@pytest.fixture
def mixed_store(spark, tmp_path):
    """Create a quote store with both hourly and flat layouts.

    AAA has hourly shards on March 4 and flat files on March 3-5. BBB has hourly shards on March 3.
    """
    root = tmp_path / "quotes"
    QUOTES.append(
        ticks(spark, [tick(MIDNIGHT + 1), tick(MIDNIGHT - HOUR, symbol="BBB")]),
        str(root),
    )
    last_hour_shard = "exchange=venue/symbol=AAA/date=2025-03-04/hour=23/tob_1.parquet"
    write_parquet_file(
        root / last_hour_shard,
        [(*tick(MIDNIGHT + DAY - 199), "x")],
        f"{schemas.QUOTE_TICKS}, extra string",
    )
    for day in (3, 4, 5):
        file = root / f"exchange=venue/symbol=AAA/date=2025-03-0{day}/tob.parquet"
        write_parquet_file(
            file,
            [(dt.datetime(2025, 3, day, 23, 59, 59, 900_000), 1.0, 2.0, "x")],
            FLAT_SCHEMA,
        )
    return str(root)


def test_hourly_shards_take_precedence_over_flat_file_for_same_date(spark, mixed_store):
    assert values(scan_quotes(spark, mixed_store), "symbol", "date", "layout") == [
        ("AAA", "2025-03-03", "flat"),
        ("AAA", "2025-03-04", "hourly"),
        ("AAA", "2025-03-04", "hourly"),
        ("AAA", "2025-03-05", "flat"),
        ("BBB", "2025-03-03", "hourly"),
    ]


def test_date_filter_prunes_input_files(spark, mixed_store):
    latest_df = scan_quotes(spark, mixed_store, date=LATEST_DATE)
    assert values(latest_df, "symbol", "date") == [
        ("AAA", "2025-03-05"),
        ("BBB", "2025-03-03"),
    ]
    assert len(latest_df.inputFiles()) == 2
    single_date_df = scan_quotes(
        spark, mixed_store, [("venue", "AAA")], "2025-03-05", lead_in_ms=200
    )
    assert values(single_date_df, "ts", "layout") == [
        (MIDNIGHT + DAY - 199, "hourly"),
        (MIDNIGHT + 2 * DAY - 100, "flat"),
    ]


def shard(root: Path, name: str, row: tuple, schema: str, symbol: str = "AAA") -> str:
    partition_dir = f"exchange=venue/symbol={symbol}/date=1970-01-01/hour=00"
    return write_parquet_file(root / partition_dir / f"{name}.parquet", [row], schema)


def test_each_file_is_read_with_its_own_schema(spark, tmp_path):
    base_schema = "ts_recv_ms bigint, bid_px double, ask_px double, bid_sz double"
    shard(tmp_path, "a", (99, 1.0, 2.0, 5.0, 1), f"{base_schema}, ts_ms bigint")
    shard(tmp_path, "b", (2, 1.0, 2.0, None), base_schema)
    shard(tmp_path, "c", (3, "1.5", 2), "ts bigint, bid_px string, ask_px int")
    string_ts_row = ("1970-01-01 00:00:00.004", 3.0, 4.0)
    shard(
        tmp_path,
        "d",
        string_ts_row,
        "ts string, Best_Bid double, a double",
        symbol="B+%2FB",
    )
    assert values(
        scan_quotes(spark, str(tmp_path)), "ts", "symbol", "bid", "ask", "bid_qty"
    ) == [
        (1, "AAA", 1.0, 2.0, 5.0),
        (2, "AAA", 1.0, 2.0, None),
        (3, "AAA", 1.5, 2.0, 0.0),
        (4, "B+/B", 3.0, 4.0, 0.0),
    ]
    shard(tmp_path, "timeless", (1.0, 2.0), "bid double, ask double")
    with pytest.raises(
        ValueError, match=r"timeless.parquet has no ts column.*'bid', 'ask'"
    ):
        scan_quotes(spark, str(tmp_path))


def test_uniform_schema_uses_single_native_scan_and_spark_file_listing(
    spark, tmp_path, monkeypatch
):
    QUOTES.append(
        ticks(spark, [tick(hour * HOUR) for hour in range(30)]), str(tmp_path)
    )
    listed_paths, original_glob = [], FileSystem.glob

    def glob_spy(fs: FileSystem, pattern: str) -> list[str]:
        listed_paths.extend(matches := original_glob(fs, pattern))
        return matches

    monkeypatch.setattr(FileSystem, "glob", glob_spy)
    quotes_df = scan_quotes(spark, str(tmp_path))
    plan = quotes_df._jdf.queryExecution().executedPlan().toString()
    assert (
        quotes_df.count() == 30 and plan.count("FileScan") == 1 and "Arrow" not in plan
    )
    assert not any("hour=" in path for path in listed_paths)


@pytest.fixture
def rising_ticks(tmp_path) -> tuple[list[tuple], str]:
    rows = [
        tick(MIDNIGHT + i // 30 * DAY + 200 * i, 99.0 + i, 101.0 + i) for i in range(60)
    ]
    return rows, write_parquet_file(
        tmp_path / "ticks.parquet", rows, schemas.QUOTE_TICKS
    )


def test_changing_horizon_requires_full_rebuild(spark, tmp_path, rising_ticks):
    source = rising_ticks[1]
    root = str(tmp_path / "features")
    spec_5s = BarSpec(horizon_s=5)
    features.build_quote_features(spark, source, root, date=ALL_DATES)
    files_before = list_data_files(root)
    with pytest.raises(ValueError, match=r"\[1, 2\] s ahead, not \[1, 5\] s"):
        features.build_quote_features(spark, source, root, spec_5s, LATEST_DATE)
    assert list_data_files(root) == files_before
    features.build_quote_features(spark, source, root, spec_5s, ALL_DATES)
    assert (
        values(FeatureStore(spark, root).bars(spec_5s), "dir_5s") == [0] * 25 + [1] * 35
    )


def test_mixed_horizons_fail_until_repaired(spark, tmp_path, rising_ticks):
    (rows, source), root = rising_ticks, str(tmp_path / "features")
    features.build_quote_features(spark, source, root, date="2025-03-04")
    feature_store = FeatureStore(spark, root)
    spec_5s = BarSpec(horizon_s=5)
    feature_store.overwrite(
        with_resample_column(
            bars.quote_features(quotes(spark, rows[30:]), spec_5s), spec_5s
        )
    )
    for build_samples in (samples.taker_samples, samples.maker_samples):
        with pytest.raises(Exception, match="AAA 2025-03-05 has no dir_2s"):
            build_samples(feature_store.bars()).collect()

    assert values(repair_labels(feature_store), "found_fwd_secs", "n_repaired") == [
        (2, 10),
        (5, 30),
    ]
    assert_same_rows(feature_store.bars(), bars.quote_features(quotes(spark, rows)))
    files_after_repair = list_data_files(root)
    assert values(repair_labels(feature_store), "n_repaired") == [0, 0]
    assert list_data_files(root) == files_after_repair


def test_repair_report_summarizes_both_stores(spark, tmp_path, rising_ticks):
    source = rising_ticks[1]
    root = str(tmp_path / "features")
    for date in ("2025-03-04", "2025-03-05"):
        feature_store = features.build_quote_features(spark, source, root, date=date)
    trades_path = write_parquet_file(
        tmp_path / "trades.parquet", [trade(MIDNIGHT + 1)], schemas.TRADE_TICKS
    )
    report = repair_and_rebuild(feature_store, trades_path, str(tmp_path / "out"))
    assert values(report, *report.columns[2:]) == [
        ("2025-03-04", 2, 30, 10, 0, 30, 0, 0, 1),
        ("2025-03-05", 2, 30, 0, 10, 20, 0, 0, 0),
    ]


def test_missing_input_raises_descriptive_error(spark, mixed_store, tmp_path):
    missing_path = str(tmp_path / "nowhere")
    with pytest.raises(FileNotFoundError, match="no quote files"):
        scan_quotes(spark, missing_path)
    with pytest.raises(FileNotFoundError, match="2025-03-09"):
        scan_quotes(spark, mixed_store, date="2025-03-09")
    with pytest.raises(FileNotFoundError, match="CCC"):
        scan_quotes(spark, mixed_store, [("venue", "CCC")], LATEST_DATE)
    with pytest.raises(FileNotFoundError, match="no depth files"):
        features.build_depth_features(
            spark, [missing_path, f"{missing_path}-either"], str(tmp_path / "out")
        )


def test_depth_uses_fallback_source_only_if_primary_has_no_files(spark, tmp_path):
    def write_book(subdir, bid):
        rows = [level(1, "bid", bid), level(1, "ask", 9.0)]
        write_parquet_file(tmp_path / subdir / "l2.parquet", rows, schemas.DEPTH_LEVELS)

    def build_best_bids():
        sources = [str(tmp_path / "primary"), str(tmp_path / "old")]
        target = str(tmp_path / "out")
        features.build_depth_features(spark, sources, target)
        return values(FeatureStore(spark, target).bars(DEPTH_BARS), "best_bid")

    (tmp_path / "primary" / "exchange=venue").mkdir(parents=True)
    write_book("old", 1.0)
    assert build_best_bids() == [1.0]
    write_book("primary/exchange=venue", 2.0)
    assert build_best_bids() == [2.0]


def test_rebuilding_a_date_preserves_other_dates_and_bar_intervals(spark, tmp_path):
    source = str(tmp_path / "ticks")
    target = str(tmp_path / "features")
    timestamps = [
        MIDNIGHT - 200,
        MIDNIGHT - 199,
        MIDNIGHT + DAY - 1,
        MIDNIGHT + DAY + 200,
    ]
    QUOTES.append(ticks(spark, [tick(ms, symbol="007") for ms in timestamps]), source)
    for spec in (BarSpec(), BarSpec(1000, 5)):
        features.build_quote_features(spark, source, target, spec, ALL_DATES)
    files_before = list_data_files(target)

    features.build_quote_features(spark, source, target, date="2025-03-04")
    [replaced_file] = files_before - list_data_files(target)
    assert "resample=200ms/date=2025-03-04" in replaced_file
    assert values(FeatureStore(spark, target).bars(), "symbol", "ts") == [
        ("007", ms)
        for ms in (MIDNIGHT - 200, MIDNIGHT, MIDNIGHT + DAY, MIDNIGHT + DAY + 200)
    ]
    assert "ret_5s" in FeatureStore(spark, target).bars(BarSpec(1000, 5)).columns


def test_refresh_rewrites_only_affected_partitions_across_sparse_dates(spark, tmp_path):
    ticks_per_day = {0: 30, 1: 30, 2: 3, 3: 2, 5: 30, 6: 30}
    existing = [
        tick(MIDNIGHT + day * DAY + 200 * i, 90.0 + i + day / 8)
        for day, count in ticks_per_day.items()
        for i in range(count)
    ]
    incoming = [tick(MIDNIGHT + 4 * DAY, 50.0), tick(MIDNIGHT + 6 * DAY + 150, 1.0)]
    root = str(tmp_path / "features")
    source = write_parquet_file(
        tmp_path / "ticks.parquet", existing, schemas.QUOTE_TICKS
    )
    feature_store = features.build_quote_features(spark, source, root, date=ALL_DATES)
    files_before = list_data_files(root)

    changes_df = features.refresh_quote_features(feature_store, quotes(spark, incoming))
    assert values(changes_df, "change") == ["changed"] * 10 + ["new"]
    assert_same_rows(
        feature_store.bars(), bars.quote_features(quotes(spark, existing + incoming))
    )
    files_after = list_data_files(root)
    assert get_partition_dates(files_after - files_before) == {
        "2025-03-05",
        "2025-03-06",
        "2025-03-07",
        "2025-03-08",
    }

    assert features.refresh_quote_features(
        feature_store, quotes(spark, incoming)
    ).isEmpty()
    assert list_data_files(root) == files_after


def test_incremental_refreshes_match_full_build(spark, tmp_path):
    rows = make_edge_case_ticks(4, 240)
    root = str(tmp_path / "features")
    source = write_parquet_file(
        tmp_path / "ticks.parquet", rows[::3], schemas.QUOTE_TICKS
    )
    feature_store = features.build_quote_features(spark, source, root, date=ALL_DATES)
    for late_rows in (rows[1::3], rows[2::3]):
        features.refresh_quote_features(feature_store, quotes(spark, late_rows))
    assert_same_rows(feature_store.bars(), bars.quote_features(quotes(spark, rows)))


def test_merge_moves_update_to_earliest_hour_partition(spark, tmp_path):
    root = str(tmp_path)
    QUOTES.append(
        ticks(spark, [tick(HOUR + 5, u=1), tick(5 * HOUR, u=2), tick(5 * HOUR)]), root
    )
    [unchanged_file] = [file for file in list_data_files(root) if "hour=05" in file]
    incoming_df = ticks(
        spark,
        [tick(HOUR - 5, u=1), tick(6 * HOUR, u=2), tick(5 * HOUR), tick(7 * HOUR)],
    )

    changes_df = maintenance.merge_quote_ticks(incoming_df, root)
    assert values(changes_df, "ts_recv_ms", "action") == [
        (HOUR - 5, "updated"),
        (7 * HOUR, "inserted"),
    ]
    stored_rows = values(QUOTES.store(spark, root).read(), "hour", "u")
    assert stored_rows == [("00", 1), ("05", None), ("05", 2), ("07", None)]
    files_after_merge = list_data_files(root)
    assert unchanged_file in files_after_merge

    assert maintenance.merge_quote_ticks(incoming_df, root).isEmpty()
    assert list_data_files(root) == files_after_merge


@pytest.fixture
def sharded_trades(spark, tmp_path):
    root = str(tmp_path / "trades")
    rows = [trade(ms) for ms in (9, 3, 3, 7, HOUR + 1)]
    for _ in range(3):
        TRADES.append(trades(spark, rows), root)
    TRADES.append(trades(spark, [trade(2 * HOUR)]), root)
    return root


def test_compaction_preserves_rows_and_sorts_within_files(spark, sharded_trades):
    trade_store = TRADES.store(spark, sharded_trades)
    rows = values(trade_store.read(), "ts_event_ms", "hour")
    files_before = list_data_files(sharded_trades)
    maintenance.compact(spark, TRADES, sharded_trades, rows_per_file=8)
    assert values(trade_store.read(), "ts_event_ms", "hour") == rows
    file_counts = dict(
        values(maintenance.compute_partition_stats(trade_store), "hour", "files")
    )
    assert file_counts["00"] <= 2 and file_counts["01"] == file_counts["02"] == 1
    assert len(files_before & list_data_files(sharded_trades)) == 1
    for file in list_data_files(sharded_trades):
        timestamps = [
            row.ts_event_ms
            for row in spark.read.parquet(f"{sharded_trades}/{file}").collect()
        ]
        assert timestamps == sorted(timestamps)


def test_compaction_of_date_without_data_is_noop(spark, sharded_trades):
    files_before = list_data_files(sharded_trades)
    assert maintenance.compact(
        spark, TRADES, sharded_trades, date="2025-03-04"
    ).isEmpty()
    assert list_data_files(sharded_trades) == files_before


def test_crash_while_replacing_partitions_loses_no_data(
    spark, sharded_trades, monkeypatch
):
    trade_store = ParquetStore(spark, sharded_trades, store.HOURLY_PARTITION_COLUMNS)
    original_replace = ParquetStore._replace_folders
    rows = values(trade_store.read(), "ts_event_ms")

    def crash_after_partial_replace(self, staged_df):
        original_replace(self, staged_df.limit(1))
        raise OSError("made-up crash")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(ParquetStore, "_replace_folders", crash_after_partial_replace)
        trade_store.rewrite(trade_store.read())
    assert values(trade_store.read(), "ts_event_ms") != rows

    trade_store.append(TRADES.with_folders(trades(spark, [trade(1)])))
    maintenance.compact(spark, TRADES, sharded_trades)
    assert values(trade_store.read(), "ts_event_ms") == [1, *rows]
    assert len(list_data_files(sharded_trades)) == 3


def test_failed_validation_leaves_store_unchanged(spark, sharded_trades):
    trade_store = TRADES.store(spark, sharded_trades)
    files_before = list_data_files(sharded_trades)

    def fail_validation(_):
        raise RuntimeError("made-up mismatch")

    with pytest.raises(RuntimeError):
        trade_store.rewrite(trade_store.read().limit(1), check=fail_validation)
    trade_store.recover()
    assert list_data_files(sharded_trades) == files_before


def test_append_ignores_temporary_files_from_aborted_write(spark, tmp_path):
    partition_dir = "exchange=venue/symbol=AAA/date=1970-01-01/hour=00"
    orphaned_file = (
        tmp_path / f"_temporary/0/task_1_m_000000/{partition_dir}/part-0.parquet"
    )
    write_parquet_file(orphaned_file, [trade(1)], schemas.TRADE_TICKS)
    TRADES.append(trades(spark, [trade(1)]), str(tmp_path))
    assert TRADES.store(spark, str(tmp_path)).read().count() == 1


@pytest.mark.parametrize("limit", [store.MAX_NAMED_FOLDERS, 1])
def test_partitions_are_selected_by_name_or_by_join(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(store, "MAX_NAMED_FOLDERS", limit)
    trades_df = TRADES.with_folders(
        trades(spark, [trade(h * HOUR, symbol="A/B:C") for h in range(1, 400)])
    )
    trade_store = TRADES.store(spark, str(tmp_path))
    trade_store.append(trades_df.where(F.col("ts_event_ms") < 4 * HOUR))
    result_df = trade_store.read_folders(trades_df.where(F.col("hour") != "01"))
    assert values(result_df, "symbol", "hour") == [("A/B:C", "02"), ("A/B:C", "03")]


def test_compaction_report(spark, small_tables):
    report = run_query(tick_shard_compaction, spark, small_tables).toPandas()
    expected_sql = """
        SELECT exchange, symbol, strftime(epoch_ms(ts_event_ms), '%Y-%m-%d') AS date,
               strftime(epoch_ms(ts_event_ms), '%H') AS hour, count(*) AS n_rows,
               min(ts_event_ms) AS first_ms, max(ts_event_ms) AS last_ms,
               sum(notional_usdt) AS notional_usdt
        FROM trade_ticks GROUP BY ALL"""
    assert_same_rows(
        report.drop(columns=["files_before", "files_after"]),
        run_sql(small_tables, expected_sql),
    )
    assert set(report.files_after) == {1} and report.files_before.max() > 1
