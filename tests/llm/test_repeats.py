"""Test repeated-substring removal against a brute-force reference."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, rows, table, words
from tickloom.llm import queries
from tickloom.llm.repeats import _segment_texts, _slice_bytes, remove_repeats
from tickloom.llm.tapes import SpillConfig


def brute_force_remove_repeats(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed ranges and remaining bytes by counting all sliding windows."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                is_removed[start : start + width] = True
        ranges = [match.span() for match in re.finditer(b"\x01+", is_removed.tobytes())]
        results.append((ranges, np.frombuffer(data, np.uint8)[~is_removed].tobytes()))
    return results


def outcomes(result_rows) -> list[tuple[list, bytes]]:
    return [
        ([(r["start"], r["end"]) for r in row["repeats"]], row["kept_bytes"])
        for row in result_rows
    ]


def test_mean_windows_per_segment_is_about_half_the_windows_per_anchor():
    text = prose(1, 20_000).encode()
    text_indices, _ = _segment_texts(pa.array([text]), min_bytes=400, anchor_bytes=64)
    assert len(text) / len(text_indices) == pytest.approx(338 / 2, rel=0.1)


@pytest.mark.parametrize("period", [b"a", b"abcdefg"])
def test_periodic_text_produces_few_segments(period):
    text = period * (1_000_000 // len(period))
    text_indices, segments = _segment_texts(
        pa.array([text]), min_bytes=400, anchor_bytes=64
    )
    assert len(text_indices) <= 4 and (segments["start"][0], segments["end"][-1]) == (
        0,
        len(text),
    )


def test_slice_bytes_handles_many_slices(spark):
    starts = F.sequence(F.lit(0), F.length("text") - 100, F.lit(100))
    slices = _slice_bytes(
        F.col("text").cast("binary"),
        starts,
        F.transform(starts, lambda start: start + 2),
    )
    (actual,) = documents(spark, ["ab".ljust(100) * 50_000]).select(slices).first()
    assert actual == [b"ab"] * 50_000


@pytest.mark.parametrize("max_variants", [512, 3])
def test_removal_matches_brute_force_for_any_variant_limit(
    spark, tmp_path, max_variants
):
    passage, base_tokens = prose(1, 30), words(2, 300)
    edited_texts = [
        " ".join([*base_tokens[:i], "other", *base_tokens[i + 1 :]])
        for i in (10, 150, 153, 290)
    ]
    texts = [
        *(f"{prose(10 + n, 20)} {passage} {prose(30 + n, 20)}" for n in range(8)),
        *edited_texts,
        *[prose(3)] * 3,
        f"{prose(4, 25)} | {prose(5, 5)} | {prose(4, 25)}",
        "a" * 100,
        "b" * 101,
        "xyz" * 500 + prose(6, 10),
        prose(7, 40_000) + prose(8, 20),
        prose(8, 20),
        *EDGE_CASE_TEXTS,
    ]
    spill = SpillConfig(str(tmp_path), block=500)
    result_df = remove_repeats(
        documents(spark, texts), 100, max_variants=max_variants, spill=spill
    )
    assert outcomes(rows(result_df)) == brute_force_remove_repeats(texts, 100)


def test_length_threshold_document_boundaries_and_partial_utf8_characters(spark):
    at_threshold, below_threshold, split_text = (
        prose(n, 200).encode("ascii", "ignore").decode() for n in (1, 2, 3)
    )
    texts = [
        f"é{at_threshold[:399]}.",
        f"©{at_threshold[:399]},",
        f"({below_threshold[:399]})",
        f"[{below_threshold[:399]}]",
        split_text[:300],
        split_text[300:600],
        split_text[:600],
    ]
    actual = rows(remove_repeats(documents(spark, texts)))
    assert outcomes(actual) == brute_force_remove_repeats(texts, 400)
    # Both leading characters end in byte 0xA9, which extends the match to 400 bytes. Removing the
    # match leaves an incomplete UTF-8 sequence.
    assert [row["kept_bytes"] for row in actual[:2]] == [b"\xc3.", b"\xc2,"]
    assert [row["kept_text"] for row in actual] == [".", ",", *texts[2:]]


def test_distinguishes_rows_with_duplicate_or_null_ids(spark):
    texts = [
        prose(1),
        prose(1),
        prose(2),
        prose(3) + prose(4),
        prose(5),
        prose(4) + prose(6),
    ]
    result_df = remove_repeats(
        documents(spark, texts, [7, 7, 7, None, None, 8], place=list("abcdef"))
    )
    assert outcomes(rows(result_df, "place")) == brute_force_remove_repeats(texts, 400)


def test_report_matches_brute_force(spark, small_tables):
    texts = [row["text"] for row in table(small_tables, "documents")]
    report = rows(queries.repeated_passages(spark, small_tables))
    for row, text, (ranges, kept_bytes) in zip(
        report, texts, brute_force_remove_repeats(texts, 400), strict=True
    ):
        assert (row["n_bytes"], row["n_spans"]) == (len(text.encode()), len(ranges))
        assert row["n_bytes"] - row["n_removed"] == len(kept_bytes)
        assert row["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()
