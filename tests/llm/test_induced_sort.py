"""Test external suffix sorting against brute force, and check its memory and disk usage."""

from __future__ import annotations

import multiprocessing
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose
from tickloom.llm.induced_sort import build_suffix_array
from tickloom.llm.suffix_queue import SuffixQueue
from tickloom.llm.tapes import BucketQueues, SpillConfig, SpillFile, lookup_rows

PROC_STATUS_PATH = Path("/proc/self/status")


def assert_suffix_array_correct(
    text: list[int], max_lcp: int, spill: SpillConfig
) -> None:
    text_file = SpillFile(np.int16, spill, [np.array(text)])
    actual = np.concatenate(list(build_suffix_array(text_file, max(text) + 1, max_lcp)))
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]
    assert actual["position"].tolist() == expected
    assert actual["common"].tolist() == [0, *np.minimum(expected_lcp, max_lcp)]


def make_repeated_random_text(n_symbols: int, spill: SpillConfig) -> SpillFile:
    """Write the same random sequence twice, in chunks so that it is never fully in memory."""
    seeds = 2 * list(range(n_symbols // 2000))
    text = SpillFile(
        np.int16, spill, (np.random.default_rng(s).integers(1, 5, 1000) for s in seeds)
    )
    text.append(np.array([0]))
    return text


def count_repeated_suffixes(text: SpillFile) -> int:
    return sum(
        int((block["common"] == 400).sum())
        for block in build_suffix_array(text, 5, 400)
    )


def resident_peaks(folder: str, sizes: list[int]) -> list[int]:
    """Return the process's peak RSS in bytes, including memory-mapped files, after each sort."""
    peaks = []
    for size in sizes:
        assert (
            count_repeated_suffixes(
                make_repeated_random_text(size, SpillConfig(folder, block=8192))
            )
            == size // 2 - 399
        )
        peaks.append(
            1024 * int(re.search(r"VmHWM:\s*(\d+)", PROC_STATUS_PATH.read_text())[1])
        )
    return peaks


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 3), min_size=1), st.integers(1, 6)),
        min_size=1,
    ),
    st.sampled_from([2, 9, 400]),
    st.sampled_from([3, 16, 1000]),
)
def test_suffix_array_and_lcp_match_brute_force(parts, max_lcp, block_size):
    text = [symbol for part, n_repeats in parts for symbol in part * n_repeats] + [0]
    assert_suffix_array_correct(text, max_lcp, SpillConfig(None, block_size))


@pytest.mark.parametrize("block", [5, 1000])
def test_monotonic_runs_exceeding_tuple_capacity(tmp_path, block):
    bitonic_runs = [
        [*range(1, peak), *range(peak, 1, -1)] for peak in (40, 39, 40, 41, 12, 40)
    ]
    text = (
        [symbol for run in bitonic_runs for symbol in run]
        + [7] * 30
        + [1]
        + [7] * 31
        + [9, 0]
    )
    assert_suffix_array_correct(text, 60, SpillConfig(str(tmp_path), block))


@pytest.mark.parametrize("seed", range(12))
def test_runs_and_periods_shorter_and_longer_than_stride(seed):
    rng, text = np.random.default_rng(seed), []
    for n_repeats in rng.choice([1, 2, 3, 9, 40, 257, 300], 14):
        text += rng.integers(1, 5, rng.integers(1, 4)).tolist() * n_repeats
    assert_suffix_array_correct(
        [*text, 0], [5, 400, 1000][seed % 3], SpillConfig(None, [600, 5000][seed % 2])
    )


def test_periodic_text_is_sorted_in_few_batches(monkeypatch):
    batches, original_push = [], SuffixQueue.push
    monkeypatch.setattr(
        SuffixQueue, "push", lambda *args: batches.append(original_push(*args))
    )
    assert_suffix_array_correct([*b"of " * 1000, *b"at " * 1000, 0], 400, SpillConfig())
    assert len(batches) < 100


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(), reason="resident memory is read from /proc"
)
def test_peak_rss_stays_bounded_on_8x_larger_shard(tmp_path):
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        small_rss, large_rss = pool.apply(
            resident_peaks, (str(tmp_path), [500_000, 4_000_000])
        )
    assert (
        large_rss - small_rss < 4_000_000
    )  # Half the size of the larger text in bytes.
    assert not list(tmp_path.iterdir())


def test_disk_usage_is_under_forty_bytes_per_symbol(tmp_path):
    spill = SpillConfig(str(tmp_path), block=2048)
    size = 200_000
    assert (
        count_repeated_suffixes(make_repeated_random_text(size, spill))
        == size // 2 - 399
    )
    assert spill._n_pages * spill.page_bytes < 40 * size


def test_spill_dir_accepts_uri_and_is_cleaned_up(tmp_path):
    spill = SpillConfig(tmp_path.as_uri(), block=64)
    text = [*prose(1, 200).encode(), 0]
    suffixes = build_suffix_array(
        SpillFile(np.int16, spill, [np.array(text)]), 256, 400
    )
    assert list(tmp_path.glob("tape-*/*"))
    assert sum(map(len, suffixes)) == len(text)
    assert_suffix_array_correct(text, 400, spill)
    del spill
    assert not list(tmp_path.iterdir())


def test_buckets_preserve_insertion_order(tmp_path):
    numbers = np.random.default_rng(0).integers(0, 1000, 500)
    buckets = BucketQueues(
        np.int64, SpillConfig(str(tmp_path), block=16), lambda values: values % 7
    )
    for chunk in np.array_split(numbers, 60):
        buckets.add(chunk)
    for bucket in range(7):
        drained = np.concatenate(list(buckets.drain(bucket)))
        assert drained.tolist() == numbers[numbers % 7 == bucket].tolist()


def test_lookup_rows_matches_array_indexing(tmp_path):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 1000, 300)
    requests = [rng.integers(0, 300, size) for size in (40, 0, 1, 90)]
    actual = lookup_rows(
        SpillFile(np.int64, SpillConfig(str(tmp_path), block=16), [values]), requests
    )
    assert [rows.tolist() for rows in actual] == [
        values[indices].tolist() for indices in requests
    ]
