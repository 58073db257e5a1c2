"""Exact substring deduplication: remove long repeated byte strings using sharded suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of one text. Its *anchor* (minimizer) is its 64-byte
substring with the smallest hash. The anchor depends only on the window, so equal windows have equal
anchors. Consecutive windows with the same anchor form a *segment*. Spark shuffles all segments of
an anchor to one shard, where the suffix array makes equal windows adjacent.

Three optimisations keep shards small without changing the result. A segment whose anchor occurs
only once can't repeat, so it is filtered out. Identical segments are counted and deduplicated, so
any number of copies costs no more than two. If an anchor is skewed, with too many distinct segments
for one shard (typical of boilerplate), they are re-segmented with longer anchors that include the
differing bytes.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickloom.functions.statistics import sum_if
from tickloom.llm.frames import (
    ROW_KEY,
    flat_map_texts,
    broadcast_if_small,
    alias_columns,
    evaluate_once,
    row_key_columns,
    to_utf8_bytes,
    join_results,
)
from tickloom.llm.induced_sort import MAX_DEPTH, build_suffix_array
from tickloom.llm.tapes import BucketQueues, SpillConfig, SpillFile, make_records
from tickloom.llm.texts import flatten, mix_hashes, run_offsets, window_starts
from tickloom.operators.frames import get_shuffle_partitions
from tickloom.sources.workspace import materialize, get_shared_dir

ANCHOR_BYTES = 64

# The second pass uses anchors this much shorter than a window; the third uses whole windows.
_MARGIN_BYTES = 31

# Anchors first seen in the same text block of this size share a shard. This co-locates the
# overlapping segments of near-duplicates, so they are merged and sorted as one excerpt.
_NEIGHBOURHOOD_BYTES = 4096

# Hashing makes a dozen passes over eight bytes per input byte, so chunks should fit in CPU cache.
_HASH_CHUNK_BYTES = 1 << 16

# In a shard's text, 0 is the end sentinel, 1 follows each excerpt, and byte values are offset by 2.
_SEPARATOR, _FIRST_BYTE = 1, 2

# Matches a truncated UTF-8 sequence at either end of a slice, with bytes decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = (
    r"^[\x80-\xBF]+|([\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"
)

# Identifies a row's text, or a slice of it starting at byte ``base``. Spans are relative to ``base``.
_TEXT_KEY = (*ROW_KEY, "base")
_SPAN_COLUMNS = (*_TEXT_KEY, "start", "end")


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    *,
    shard_bytes: int = 4 << 20,
    max_variants: int = 512,
    spill: SpillConfig | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    All occurrences are removed, including repeats within one text, and matches never cross text
    boundaries. Appends ``repeats``, the sorted maximal removed byte ranges ``[start, end)``;
    ``kept_bytes``, the exact remaining bytes; and ``kept_text``, the same without any partially
    removed characters. A null text has no bytes and a null ``kept_text``. Duplicate rows count as
    repeats of each other. Long texts are not truncated, and ids may be null or duplicated. Returns
    one row per input row, so empty input gives empty output. Existing columns with the three output
    names are replaced; others pass through.

    The remaining arguments affect only the execution plan, not the result. Each shard receives about
    ``shard_bytes`` of segments, and at most ``max_variants`` segments per anchor. ``spill`` sets
    where shards are sorted: by default in the shared directory, or in memory with a warning if
    PyArrow can't access it.
    """
    if not ANCHOR_BYTES <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be from {ANCHOR_BYTES} to {MAX_DEPTH}")
    finder = _RepeatFinder(
        min_bytes, shard_bytes, max_variants, spill or _create_shared_spill(documents)
    )
    texts_df = documents.select(
        *alias_columns(row_key_columns()), F.lit(0).cast("long").alias("base"), "text"
    )
    anchor_sizes = sorted(
        {ANCHOR_BYTES, max(min_bytes - _MARGIN_BYTES, ANCHOR_BYTES), min_bytes}
    )
    spans_df = finder.spans(texts_df.withColumn("text", to_utf8_bytes()), anchor_sizes)
    return _remove_spans(documents, _merge_spans(spans_df, *ROW_KEY))


def _create_shared_spill(documents: DataFrame) -> SpillConfig:
    shared_dir = get_shared_dir(documents.sparkSession)
    parsed_uri = urlparse(shared_dir)
    if parsed_uri.scheme in ("", "file"):
        return SpillConfig(parsed_uri.path)
    try:
        FileSystem.from_uri(shared_dir)
    except (OSError, pa.ArrowException):
        warnings.warn(
            f"tasks can't reach {shared_dir}, so shards are sorted in memory",
            stacklevel=3,
        )
        return SpillConfig()
    return SpillConfig(shared_dir)


@dataclass(frozen=True)
class _RepeatFinder:
    min_bytes: int
    shard_bytes: int
    max_variants: int
    spill: SpillConfig

    def spans(self, texts_df: DataFrame, anchor_sizes: Sequence[int]) -> DataFrame:
        """Return per-row byte spans, possibly overlapping, that cover all repeated windows."""
        anchor_bytes, *remaining_sizes = anchor_sizes
        segments_df = self._shared_segments(texts_df, anchor_bytes)
        variants_df = materialize(
            segments_df.groupBy("anchor", "variant")
            .agg(
                F.count("*").alias("copies"),
                F.min(F.struct(*_SPAN_COLUMNS)).alias("first"),
            )
            .select("anchor", "variant", "copies", "first.*")
        )
        shard_key = F.hash(
            F.min(F.struct(*_TEXT_KEY, F.floor(F.col("start") / _NEIGHBOURHOOD_BYTES)))
        )
        anchors_df = variants_df.groupBy("anchor").agg(
            F.count("*").alias("n"), shard_key.alias("home")
        )
        candidates_df = materialize(
            variants_df.join(broadcast_if_small(anchors_df.filter("n > 1")), "anchor")
        )

        is_skewed = (F.col("n") > self.max_variants) & F.lit(bool(remaining_sizes))
        n_bytes = sum_if(~is_skewed, F.col("end") - F.col("start"))
        n_bytes, n_skewed = candidates_df.agg(n_bytes, F.count_if(is_skewed)).first()
        n_shards = max(
            math.ceil(n_bytes / self.shard_bytes), get_shuffle_partitions(texts_df)
        )
        assigned_df = candidates_df.filter(~is_skewed).withColumn(
            "shard", F.pmod("home", n_shards)
        )
        excerpt_spans_df = _merge_spans(assigned_df, *_TEXT_KEY, "shard").unionByName(
            candidates_df.filter(is_skewed).select(*_SPAN_COLUMNS),
            allowMissingColumns=True,
        )
        excerpts_df = materialize(_with_span_bytes(excerpt_spans_df, texts_df))
        has_shard = F.col("shard").isNotNull()

        sharded_df = excerpts_df.filter(has_shard).repartitionById(n_shards, "shard")
        duplicates_df = broadcast_if_small(
            variants_df.filter("copies > 1").select("anchor", "variant")
        )
        matches_df = _find_repeated_spans(
            sharded_df, self.min_bytes, self.spill
        ).unionByName(
            segments_df.join(duplicates_df, ["anchor", "variant"], "semi").select(
                *_SPAN_COLUMNS
            )
        )
        spans_df = matches_df.selectExpr(
            *ROW_KEY, "base + start AS start", "base + end AS end"
        )
        if n_skewed:
            skewed_df = excerpts_df.filter(~has_shard)
            skewed_df = skewed_df.selectExpr(
                *ROW_KEY, "base + start AS base", "data AS text"
            )
            spans_df = spans_df.union(self.spans(skewed_df, remaining_sizes))
        return spans_df

    def _shared_segments(self, texts_df: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return the segments whose anchor occurs more than once."""
        key_columns = {name: F.col(name) for name in _TEXT_KEY}
        segment_fn = partial(
            _segment_texts, min_bytes=self.min_bytes, anchor_bytes=anchor_bytes
        )
        schema = "start long, end long, anchor long, variant long"
        segments_df = materialize(
            flat_map_texts(texts_df, key_columns, segment_fn, schema, _HASH_CHUNK_BYTES)
        )
        shared_anchors_df = (
            segments_df.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        return materialize(
            segments_df.join(broadcast_if_small(shared_anchors_df), "anchor", "semi")
        )


def _sliding_reduce(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Combine sliding-window aggregates over ``current_width`` positions into ones over ``width``."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _segment_texts(
    texts: pa.Array, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split texts into segments; ``variant`` is a hash of the segment's full content.

    Periodic text yields a run of identical segments. All but the first are collapsed into a single
    long duplicate, which is removed in full like any other duplicate.
    """
    data, offsets = flatten(texts)
    window_offsets = window_starts(offsets, min_bytes)
    padded = np.append(data, np.zeros(min_bytes, np.uint8))
    hashes = mix_hashes(np.ndarray(len(padded) - 7, "<u8", padded, strides=1))
    hashes = _sliding_reduce(
        hashes, 8, anchor_bytes, lambda left, right: mix_hashes(left) + right
    )

    # Pack the position into the low 32 bits so the sliding minimum picks the leftmost smallest hash.
    minimizers = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_reduce(
        minimizers, 1, min_bytes - anchor_bytes + 1, np.minimum
    )
    anchor_positions = minimizers[window_offsets].astype(np.uint32)

    anchor_runs = run_offsets(anchor_positions)
    starts = window_offsets[anchor_runs[:-1]]
    ends = window_offsets[anchor_runs[1:] - 1] + min_bytes
    content = data.tobytes()
    variants = [
        xxh3_64_intdigest(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    variants = np.array(variants, np.uint64).view(np.int64)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    variant_runs = run_offsets(text_indices, variants)
    boundaries = np.union1d(variant_runs, variant_runs[:-1] + 1)
    first_indices = boundaries[:-1]
    text_indices = text_indices[boundaries[:-1]]
    return text_indices, {
        "start": starts[first_indices] - offsets[text_indices],
        "end": ends[boundaries[1:] - 1] - offsets[text_indices],
        "anchor": hashes[anchor_positions[anchor_runs[first_indices]]].view(np.int64),
        "variant": variants[first_indices],
    }


def _merge_spans(spans_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans within each group of ``partition_cols``."""
    window_spec = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy(*partition_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _slice_bytes(data: Column, starts: Column, ends: Column) -> Column:
    """Return an array with the slice of ``data`` for each ``[start, end)`` range."""

    def slice_range(value: Column, start: Column, end: Column) -> Column:
        return F.substring(value, (start + 1).cast("int"), (end - start).cast("int"))

    return evaluate_once(
        data, lambda value: F.zip_with(starts, ends, partial(slice_range, value))
    )


def _with_span_bytes(spans_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Append each span's bytes as ``data``, emitting it once even if its source row is duplicated."""
    ranges = F.collect_list(F.struct(*spans_df.drop(*_TEXT_KEY).columns)).alias(
        "ranges"
    )
    ranges_df = broadcast_if_small(
        spans_df.groupBy(*_TEXT_KEY).agg(ranges), F.size("ranges")
    )
    slices = _slice_bytes(F.col("text"), F.col("ranges.start"), F.col("ranges.end"))
    spans_with_data = F.zip_with(
        "ranges", slices, lambda span, data: span.withField("data", data)
    )
    return (
        texts_df.join(ranges_df, list(_TEXT_KEY))
        .select(*_TEXT_KEY, F.inline(spans_with_data))
        .distinct()
    )


def _find_repeated_spans(
    excerpts_df: DataFrame, min_bytes: int, spill: SpillConfig
) -> DataFrame:
    """Return the spans covered by windows that occur more than once within their shard."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_shard_repeats(
            batches, min_bytes, SpillConfig(spill.folder, spill.block)
        )

    shards = excerpts_df.select("shard", *_SPAN_COLUMNS, "data").groupBy("shard")
    return shards.applyInArrow(
        process_shard, ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    )


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], min_bytes: int, spill: SpillConfig
) -> Iterator[pa.RecordBatch]:
    text, excerpt_metadata = _spool_shard(batches, spill)
    repeat_starts = _find_repeated_windows(text, min_bytes)
    first_excerpt = 0
    for block_idx, symbols in enumerate(text):
        last_excerpt = first_excerpt + np.count_nonzero(symbols == _SEPARATOR)
        block_excerpts = excerpt_metadata.read(
            slice(first_excerpt, min(last_excerpt + 1, len(excerpt_metadata)))
        )
        positions = np.sort(repeat_starts.take(block_idx))
        first_excerpt = last_excerpt
        excerpt_idx = np.searchsorted(block_excerpts["offset"], positions, "right") - 1
        starts = (
            positions
            - block_excerpts["offset"][excerpt_idx]
            + block_excerpts["start"][excerpt_idx]
        )
        # A match that crosses a separator does so in both occurrences, so both are discarded.
        in_bounds = starts + min_bytes <= block_excerpts["end"][excerpt_idx]
        excerpt_idx, starts = excerpt_idx[in_bounds], starts[in_bounds]
        runs = run_offsets(excerpt_idx, starts - np.arange(len(starts)))
        key_columns = {
            name: block_excerpts[name][excerpt_idx[runs[:-1]]] for name in _TEXT_KEY
        }
        range_columns = {
            "start": starts[runs[:-1]],
            "end": starts[runs[1:] - 1] + min_bytes,
        }
        yield pa.record_batch(key_columns | range_columns)


def _find_repeated_windows(text: SpillFile, min_bytes: int) -> BucketQueues:
    """Return the starts of windows that match a suffix array neighbour, bucketed by text block."""
    spill, prev_position = text.spill, 0
    starts = BucketQueues(np.int64, spill, lambda positions: positions // spill.block)
    for suffixes in build_suffix_array(text, 256 + _FIRST_BYTE, min_bytes):
        positions = np.append(np.int64(prev_position), suffixes["position"])
        matches_prev = suffixes["common"] == min_bytes
        prev_position = positions[-1]
        starts.add(
            positions[np.append(matches_prev, False) | np.append(False, matches_prev)]
        )
    return starts


def _spool_shard(
    batches: Iterator[pa.RecordBatch], spill: SpillConfig
) -> tuple[SpillFile, SpillFile]:
    """Stream a shard's excerpts into one spill file, and their offsets and source spans into another."""
    text = SpillFile(np.int16, spill)
    excerpt_metadata = SpillFile(
        [(name, np.int64) for name in ("offset", *_SPAN_COLUMNS)], spill
    )
    for batch in batches:
        data, offsets = flatten(batch["data"])
        shard_offsets = len(text) + offsets[:-1] + np.arange(len(batch))
        excerpt_metadata.append(
            make_records(
                excerpt_metadata.dtype,
                offset=shard_offsets,
                **{name: batch[name].to_numpy() for name in _SPAN_COLUMNS},
            )
        )
        text.append(
            np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
        )
    text.append(np.array([0]))
    return text, excerpt_metadata


def _remove_spans(documents: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Append each row's removed spans and the content that remains outside them."""
    ranges = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats")
    repeats_df = broadcast_if_small(
        spans_df.groupBy(*ROW_KEY).agg(ranges), F.size("repeats")
    )
    joined_df = join_results(documents, repeats_df, row_key_columns()).withColumn(
        "kept_bytes", to_utf8_bytes()
    )
    data = F.col("kept_bytes")
    repeats = F.col("repeats")
    starts = F.array_prepend(repeats["end"], F.lit(0).cast("long"))
    ends = F.array_append(repeats["start"], F.length(data).cast("long"))
    # Latin-1 maps bytes to characters one to one, which lets string functions work on bytes.
    gaps = F.transform(
        _slice_bytes(data, starts, ends), lambda gap: F.decode(gap, "ISO-8859-1")
    )
    trimmed_gaps = F.transform(
        gaps, lambda gap: F.regexp_replace(gap, _PARTIAL_UTF8_PATTERN, "")
    )

    def concat_to_bytes(parts: Column) -> Column:
        return F.when(
            repeats.isNotNull(), F.encode(F.array_join(parts, ""), "ISO-8859-1")
        )

    # Use separate projections, because a lambda would see a column replaced in the same projection.
    return (
        joined_df.withColumn(
            "kept_text",
            F.coalesce(concat_to_bytes(trimmed_gaps).cast("string"), "text"),
        )
        .withColumn("kept_bytes", F.coalesce(concat_to_bytes(gaps), data))
        .withColumn("repeats", F.coalesce(repeats, F.array()))
    )
