"""Build each document's set of word shingles, globally ordered by ascending frequency.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. A shingle is a 64-bit hash of
consecutive words; a text with too few words has its whole word sequence as its only shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tickloom.llm import varints
from tickloom.llm.frames import (
    ROW_KEY,
    flat_map_texts,
    broadcast_if_small,
    take_smallest_rows,
    alias_columns,
    row_key_columns,
    to_utf8_bytes,
)
from tickloom.llm.texts import (
    ascii_lower,
    cut,
    flatten,
    hash_strings,
    is_space,
    to_list_array,
    mix_hashes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_chunk_slices,
    to_struct_array,
    run_offsets,
    split_words,
    window_hashes,
)
from tickloom.operators.frames import get_shuffle_partitions
from tickloom.sources.workspace import materialize

# A shingle is *frequent* if at least _MIN_FREQUENT_PER_CHUNK distinct texts in a chunk contain it.
# The most frequent ones sort last and are partitioned by document to avoid skew.
_CHUNK_BYTES = 2 << 20
_MIN_FREQUENT_PER_CHUNK = 4
_MAX_FREQUENT_SHINGLES = 1 << 18
_FREQUENT_SHINGLE_COUNT = 1 << 30

# Decoding ids takes tens of bytes of memory per encoded byte, so it is done in small chunks.
_UNPACKED_BYTES = 1 << 16


@dataclass(frozen=True)
class ShingleSets:
    """``members`` has ``doc_id, n_shingles, original_id`` (the smallest id with the same set).

    ``shared`` has ``doc_id, shingle, frequency`` for shingles that occur in more than one original
    document. The rest, usually the majority, can't contribute to any overlap and are dropped.
    """

    members: DataFrame
    shared: DataFrame


def build_shingle_sets(
    documents: DataFrame, width: int, task_shingles: int
) -> ShingleSets:
    """Build the shingle sets, dropping null ids and keeping the lowest-hash text for each id."""
    documents = documents.filter(F.col("doc_id").isNotNull())
    schema = (
        "n_shingles long, content binary, popular array<struct<shingle: long, n: long>>"
    )
    kernel = partial(_summarize_shingle_sets, width=width)
    summaries = materialize(
        flat_map_texts(documents, row_key_columns(), kernel, schema, _CHUNK_BYTES)
    )
    deduplicated = (
        summaries.groupBy("row_id")
        .agg(F.min(F.struct("row_hash", "n_shingles", "content")).alias("chosen"))
        .select("row_id", "chosen.*")
    )
    min_ids = (
        deduplicated.filter("n_shingles > 0")
        .groupBy("content")
        .agg(F.min("row_id").alias("first"))
    )
    members = materialize(
        deduplicated.join(broadcast_if_small(min_ids), "content", "left").drop(
            "content"
        )
    )

    originals = members.filter("row_id = first")
    excluded_keys = summaries.select(*ROW_KEY).join(originals, list(ROW_KEY), "anti")
    texts = documents.select(
        *alias_columns(row_key_columns()), to_utf8_bytes().alias("text")
    )
    (n_shingles,) = originals.agg(F.sum("n_shingles")).first()
    n_tasks = max(
        math.ceil((n_shingles or 0) / task_shingles), get_shuffle_partitions(documents)
    )
    shared = _count_shared_shingles(
        texts.join(broadcast_if_small(excluded_keys), list(ROW_KEY), "anti"),
        width,
        _select_frequent_shingles(summaries),
        n_tasks,
    )
    members = members.select("row_id", "n_shingles", F.coalesce("first", "row_id"))
    return ShingleSets(members.toDF("doc_id", "n_shingles", "original_id"), shared)


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, shingle) pairs as two parallel arrays."""
    data, offsets = flatten(texts)
    words = split_words(ascii_lower(data), offsets, ~is_space(data))
    hashes = hash_strings(words.vocabulary)[words.codes]
    windows = window_hashes(hashes, width)
    per_text = [
        (
            np.sort(windows[start : end - width + 1])
            if end - start >= width
            else window_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]
    text_indices = offsets_to_parent_indices(sizes_to_offsets(list(map(len, per_text))))
    shingles = np.concatenate(per_text)
    distinct = run_offsets(text_indices, shingles)[:-1]
    return text_indices[distinct], shingles[distinct].view(np.int64)


def _summarize_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
    """Return each set's size and hash. The first row also holds the chunk's frequent shingles."""
    text_indices, shingles = _extract_shingles(texts, width)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    shingle_sets = np.split(shingles, offsets[1:-1])
    digests = [xxh3_128_digest(shingle_set) for shingle_set in shingle_sets]
    sorted_shingles = np.sort(
        np.concatenate(list(dict(zip(digests, shingle_sets)).values()))
    )
    runs = run_offsets(sorted_shingles)
    frequent_runs = np.flatnonzero(np.diff(runs) >= _MIN_FREQUENT_PER_CHUNK)
    frequent_counts = to_struct_array(
        {
            "shingle": sorted_shingles[runs[frequent_runs]],
            "n": np.diff(runs)[frequent_runs],
        }
    )
    return np.arange(len(texts)), {
        "n_shingles": np.diff(offsets),
        "content": pa.array(digests, pa.binary()),
        "popular": to_list_array(
            np.append(0, np.full(len(texts), len(frequent_counts))), frequent_counts
        ),
    }


def _select_frequent_shingles(summaries: DataFrame) -> pa.Array:
    """Return the most frequent shingles in ascending order of frequency."""
    counts = (
        summaries.select(F.inline("popular"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    top = take_smallest_rows(
        counts.withColumn("n", -F.col("n")), "n", _MAX_FREQUENT_SHINGLES
    ).toArrow()
    return pa.array(top["shingle"].to_numpy()[::-1], pa.int64())


def _count_shared_shingles(
    texts: DataFrame, width: int, frequent_shingles: pa.Array, n_tasks: int
) -> DataFrame:
    """Compute the document frequency of each shared shingle.

    There are as many shingles as words, so they are shuffled as one pair of packed arrays per chunk
    and task rather than as rows. Document ids mostly repeat and delta-encode to about a byte each.
    """

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                text_indices, shingles = _extract_shingles(batch["text"][rows], width)
                ids = batch["row_id"][rows].to_numpy()[text_indices]
                is_frequent = pc.is_in(shingles, frequent_shingles).to_numpy(
                    zero_copy_only=False
                )
                tasks = (
                    mix_hashes(np.where(is_frequent, ids, shingles).view(np.uint64))
                    % n_tasks
                )
                order = tasks.astype(np.min_scalar_type(n_tasks)).argsort(kind="stable")
                runs = run_offsets(tasks[order])
                yield pa.record_batch(
                    {
                        "task": tasks[order[runs[:-1]]].astype(np.int32),
                        "ids": varints.encode_deltas(ids[order], runs),
                        "shingles": cut(shingles[order], 8 * runs).cast(pa.binary()),
                    }
                )

    def count_documents(packs: pa.Table) -> pa.Table:
        ids, shingles = _unpack_recurring_shingles(packs, frequent_shingles)
        order = np.lexsort((ids, shingles))
        order = order[run_offsets(shingles[order], ids[order])[:-1]]
        ids, shingles = ids[order], shingles[order]
        doc_counts = np.diff(run_offsets(shingles)).astype(np.int32)
        frequent_ranks = (
            pc.index_in(shingles, frequent_shingles).fill_null(-1).to_numpy()
        )
        frequency = np.where(
            frequent_ranks < 0,
            doc_counts.repeat(doc_counts),
            _FREQUENT_SHINGLE_COUNT + frequent_ranks,
        )
        postings = pa.table(
            {"doc_id": ids, "shingle": shingles, "frequency": frequency}
        )
        return postings.filter(frequency > 1)

    packs = texts.select("row_id", "text").mapInArrow(
        partition_shingles, "task int, ids binary, shingles binary"
    )
    by_task = packs.repartitionById(n_tasks, "task").groupBy("task")
    return by_task.applyInArrow(
        count_documents, "doc_id long, shingle long, frequency int"
    )


def _unpack_recurring_shingles(
    packs: pa.Table, frequent_shingles: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ids and shingles, keeping only shingles that are frequent or recur in this task."""
    encoded_ids = (
        chunk[rows]
        for chunk in packs["ids"].chunks
        for rows in iter_chunk_slices(chunk, _UNPACKED_BYTES)
    )
    ids = pa.chunked_array([varints.decode_deltas(encoded) for encoded in encoded_ids])
    buffers = (flatten(chunk)[0] for chunk in packs["shingles"].chunks)
    shingles = pa.chunked_array([data.view(np.int64) for data in buffers])
    sorted_shingles = np.concatenate(shingles.chunks)
    sorted_shingles.sort()
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    keep_mask = pc.is_in(shingles, pa.chunked_array([duplicates, frequent_shingles]))
    return ids.filter(keep_mask).to_numpy(), shingles.filter(keep_mask).to_numpy()
