"""Quote stores are read by native scans, on any file system, and each file is inspected once."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.builders import write_parquet_file
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    list_data_files,
    get_executed_plan,
    values,
)
from tickloom.jobs.daily import run_daily_build
from tickloom.sources import footers
from tickloom.sources.listing import FileListing
from tickloom.sources.manifest import Manifest
from tickloom.sources.quotes import LATEST_DATE, scan_quotes

USUAL = "ts_recv_ms bigint, bid_px double, ask_px double"
TERSE = "t bigint, b string, a int"


def put(
    root: Path,
    symbol: str,
    offset_ms: int,
    file_stem: str = "usual",
    hourly: bool = True,
) -> Path:
    """Write a Parquet file with one quote at ``offset_ms`` after the start of 2025-03-04."""
    partition_dir = (
        root / f"exchange=venue/symbol={symbol}/date=2025-03-{4 + offset_ms // DAY:02d}"
    )
    partition_dir = (
        partition_dir / f"hour={offset_ms % DAY // HOUR:02d}"
        if hourly
        else partition_dir
    )
    prices, schema = (
        (("1.5", 2), TERSE) if "terse" in file_stem else ((1.0, 2.0), USUAL)
    )
    return Path(
        write_parquet_file(
            partition_dir / f"{file_stem}.parquet",
            [(MIDNIGHT + offset_ms, *prices)],
            schema,
        )
    )


def collect_quotes(quotes_df) -> list[tuple]:
    return [
        (symbol, ms - MIDNIGHT, bid)
        for symbol, ms, bid in values(quotes_df, "symbol", "ts", "bid")
    ]


@pytest.fixture
def root(tmp_path) -> Path:
    """Create a quote store with mixed schemas and partition layouts.

    AAA's latest date is 2025-03-05, with two schemas in one hour partition. BBB's is 2025-03-04,
    with no hour partitions.
    """
    root = tmp_path / "quotes"
    for offset_ms, file_stem in [
        (5, "usual"),
        (DAY - 9, "usual"),
        (DAY, "usual"),
        (DAY + 1, "terse [1]"),
    ]:
        put(root, "AAA", offset_ms, file_stem)
    put(root, "BBB", -2 * DAY)
    put(root, "BBB", 7, hourly=False)
    return root


LATEST_QUOTES = [
    ("AAA", DAY - 9, 1.0),
    ("AAA", DAY, 1.0),
    ("AAA", DAY + 1, 1.5),
    ("BBB", 7, 1.0),
]


def test_latest_date_scan_is_native_and_prunes_files(spark, root):
    (root / "exchange=venue/symbol=BBB/date=2025-03-09/hour=01").mkdir(parents=True)
    latest_df = scan_quotes(spark, str(root), date=LATEST_DATE, lead_in_ms=200)
    assert (
        collect_quotes(latest_df) == LATEST_QUOTES and len(latest_df.inputFiles()) == 4
    )
    assert "Arrow" not in get_executed_plan(
        latest_df
    ) and "Python" not in get_executed_plan(latest_df)


@pytest.mark.parametrize("max_fetched_bytes", [footers.MAX_FETCHED_BYTES, 0])
def test_reads_mixed_schemas_from_hadoop_only_file_system(
    spark, root, monkeypatch, max_fetched_bytes
):
    monkeypatch.setattr(footers, "MAX_FETCHED_BYTES", max_fetched_bytes)
    mount_table = f"mounts{max_fetched_bytes}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./ticks", root.as_uri()
    )
    latest_df = scan_quotes(
        spark, f"viewfs://{mount_table}/ticks", date=LATEST_DATE, lead_in_ms=200
    )
    assert collect_quotes(latest_df) == LATEST_QUOTES


def test_manifest_inspects_only_new_or_modified_files_and_drops_deleted_ones(
    spark, root, tmp_path
):
    manifest = Manifest(spark, str(tmp_path / "manifest"))

    def inspect_new_files() -> list[str]:
        inspection = manifest.inspect(FileListing.of(spark, str(root)))
        inspection.save()
        return values(
            inspection.listing.files.filter(inspection.is_new), "symbol", "date"
        )

    assert len(inspect_new_files()) == 6
    unchanged_files = {
        file for file in list_data_files(manifest.folder) if "2025-03-05" in file
    }

    # Corrupt the file but preserve its size and mtime, so that reopening it would fail.
    [tracked_file] = root.glob("*/*AAA/*05/*/usual.parquet")
    original_stat = tracked_file.stat()
    tracked_file.write_bytes(b"x" * original_stat.st_size)
    os.utime(tracked_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    put(root, "CCC", 2 * DAY)
    write_parquet_file(put(root, "AAA", 5), [(MIDNIGHT, 1.0, 2.0)] * 3, USUAL)
    put(root, "BBB", -2 * DAY).unlink()

    assert inspect_new_files() == [("AAA", "2025-03-04"), ("CCC", "2025-03-06")]
    assert values(manifest.entries(), "n_rows") == [1, 1, 1, 1, 1, 3]
    assert (
        unchanged_files < list_data_files(manifest.folder) and inspect_new_files() == []
    )
    with pytest.raises(Exception, match="usual.parquet is not a whole Parquet file"):
        scan_quotes(spark, str(root))


def test_date_filtered_scan_extends_manifest_and_preserves_existing_entries(
    spark, root, tmp_path
):
    manifest = Manifest(spark, str(tmp_path / "manifest"))
    scan_quotes(spark, str(root), date="2025-03-02", manifest=manifest.folder)
    first_entries = values(manifest.entries(), "file", "inspected_at")
    scan_quotes(spark, str(root), date=LATEST_DATE, manifest=manifest.folder)
    second_entries = values(manifest.entries(), "file", "inspected_at")
    scan_quotes(spark, str(root), date=LATEST_DATE, manifest=manifest.folder)
    assert (len(first_entries), len(second_entries)) == (1, 4) and set(
        first_entries
    ) < set(second_entries)
    assert values(manifest.entries(), "file", "inspected_at") == second_entries


def test_daily_build_preserves_previously_built_dates(spark, root, tmp_path):
    def run_build() -> list[tuple]:
        report_df = run_daily_build(spark, str(root), str(tmp_path / "features"))
        return values(report_df.filter("symbol = 'AAA'"), *report_df.columns[2:])

    assert run_build() == [
        ("2025-03-04", "hourly", 2, 2, 1, 2, 2, 0, 0.0),
        ("2025-03-05", "hourly", 2, 2, 2, 2, 2, 2, 3.25),
    ]
    put(root, "AAA", 3 * DAY, hourly=False)
    assert run_build() == [
        ("2025-03-04", "hourly", 2, 2, 1, 0, 0, 0, 0.0),
        ("2025-03-05", "hourly", 2, 2, 2, 0, 0, 2, 3.25),
        ("2025-03-07", "flat", 1, 1, 1, 1, 1, 1, 1.5),
    ]
