"""Counts of (context, word) pairs, partitioned into buckets so the table can scale to any size.

A corpus has about as many such pairs as tokens, and one row per pair would take several times the
size of the text. Pairs are therefore shuffled in *packs*: one binary-encoded row per task and
bucket, at a few bytes per pair. A task streams a bucket's packs and holds only that bucket's count
table in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm import varints
from tickloom.llm.texts import cut, flatten, sizes_to_offsets, run_offsets
from tickloom.operators.frames import get_shuffle_partitions

COUNT_PACK_SCHEMA = "bucket int, words binary, contexts binary, counts binary"
REQUEST_PACK_SCHEMA = "bucket int, words binary, contexts binary, chunk long"

_CONTEXT_BITS = 32

Batches = Iterator[pa.RecordBatch]


def encode_pair_keys(codes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Encode each word code and context as a single int64 key that sorts by word first."""
    return codes.astype(np.int64, copy=False) << _CONTEXT_BITS | contexts


@dataclass(frozen=True)
class Pairs:
    """Keys from `encode_pair_keys`, with optional counts.

    The word codes in the keys index ``vocabulary``, an array of 64-bit word hashes.
    """

    vocabulary: np.ndarray | None
    keys: np.ndarray
    counts: np.ndarray | None = None

    @property
    def codes(self) -> np.ndarray:
        return self.keys >> _CONTEXT_BITS

    @property
    def contexts(self) -> np.ndarray:
        return self.keys & (1 << _CONTEXT_BITS) - 1

    def __getitem__(self, selection: np.ndarray) -> Pairs:
        counts = None if self.counts is None else self.counts[selection]
        return Pairs(self.vocabulary, self.keys[selection], counts)

    def summed(self) -> Pairs:
        """Sum the counts by key and return the distinct keys in sorted order."""
        sorted_pairs = self[np.argsort(self.keys, kind="stable")]
        starts = run_offsets(sorted_pairs.keys)[:-1]
        return Pairs(
            self.vocabulary,
            sorted_pairs.keys[starts],
            np.add.reduceat(sorted_pairs.counts, starts),
        )

    def packs(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Encode these sorted pairs as one row per bucket, preserving order within each bucket."""
        order = np.argsort(buckets, kind="stable")
        pairs = self[order]
        offsets = run_offsets(buckets[order])
        codes, contexts = pairs.codes, pairs.contexts
        is_run_start = np.diff(codes, prepend=-1) != 0
        is_run_start[offsets[:-1]] = True
        deltas = np.where(is_run_start, contexts, np.diff(contexts, prepend=0))
        words = cut(
            self.vocabulary[codes[is_run_start]].view(np.uint8),
            8 * sizes_to_offsets(is_run_start)[offsets],
        )
        columns = {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int32),
            "words": words.cast(pa.binary()),
            "contexts": varints.encode_varints(2 * deltas + is_run_start, offsets),
        }
        if self.counts is not None:
            columns["counts"] = varints.encode_varints(pairs.counts, offsets)
        return pa.record_batch(columns)


def unpack_pairs(
    packs: pa.RecordBatch, counted: bool = True
) -> tuple[Pairs, np.ndarray]:
    """Decode packs into their concatenated pairs and the offsets that delimit each pack."""
    flagged_deltas, offsets = varints.decode_varints(packs["contexts"])
    is_run_start = (flagged_deltas & 1).astype(bool)
    prefix_sums = sizes_to_offsets(flagged_deltas >> 1)
    codes = np.cumsum(is_run_start) - 1
    keys = encode_pair_keys(
        codes, prefix_sums[1:] - prefix_sums[:-1][is_run_start][codes]
    )
    counts = varints.decode_varints(packs["counts"])[0] if counted else None
    return Pairs(flatten(packs["words"])[0].view(np.uint64), keys, counts), offsets


def aggregate_pair_counts(packs: DataFrame) -> DataFrame:
    """Merge `COUNT_PACK_SCHEMA` rows into one per bucket, summing the counts of duplicate pairs."""

    def merge_batch(acc: Pairs, batch: pa.RecordBatch) -> Pairs:
        batch_pairs, _ = unpack_pairs(batch)
        words = np.concatenate([acc.vocabulary, batch_pairs.vocabulary])
        vocabulary, codes = np.unique(words, return_inverse=True)
        codes = np.concatenate(
            [codes[acc.codes], codes[len(acc.vocabulary) + batch_pairs.codes]]
        )
        keys = encode_pair_keys(
            codes, np.concatenate([acc.contexts, batch_pairs.contexts])
        )
        return Pairs(
            vocabulary, keys, np.concatenate([acc.counts, batch_pairs.counts])
        ).summed()

    def aggregate_bucket(bucket: int, batches: Batches) -> Batches:
        table = reduce(merge_batch, batches, _empty_pairs())
        yield table.packs(np.full(len(table.keys), bucket))

    return _map_buckets(packs, aggregate_bucket, COUNT_PACK_SCHEMA)


def lookup_pair_counts(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``chunk, bucket, counts`` for each `REQUEST_PACK_SCHEMA` row; missing pairs get 0."""

    def lookup_bucket(_: int, batches: Batches) -> Batches:
        table_pairs = _empty_pairs()
        for batch in batches:
            if not batch["chunk"][0].is_valid:
                (table_pairs, _), batch = unpack_pairs(batch[:1]), batch[1:]
            requested, offsets = unpack_pairs(batch, counted=False)
            codes = places(table_pairs.vocabulary, requested.vocabulary)[
                requested.codes
            ]
            indices = places(
                table_pairs.keys, encode_pair_keys(codes, requested.contexts)
            )
            counts = varints.encode_varints(
                np.append(table_pairs.counts, 0)[indices], offsets
            )
            yield batch.select(["chunk", "bucket"]).append_column("counts", counts)

    combined = table.unionByName(requests, allowMissingColumns=True)
    return _map_buckets(
        combined, lookup_bucket, "chunk long, bucket int, counts binary", "chunk"
    )


def places(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index in an ascending array, or the array's length if not found."""
    indices = np.searchsorted(sorted_values, targets)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != targets] = len(
            sorted_values
        )
    return indices


def _empty_pairs() -> Pairs:
    return Pairs(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))


def _map_buckets(
    packs: DataFrame,
    func: Callable[[int, Batches], Batches],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        slices = (
            batch[start:stop]
            for batch in batches
            for start, stop in pairwise(run_offsets(batch["bucket"].to_numpy()))
        )
        for bucket, bucket_slices in groupby(
            slices, lambda batch_slice: batch_slice["bucket"][0].as_py()
        ):
            yield from func(bucket, bucket_slices)

    partitioned = packs.repartitionById(get_shuffle_partitions(packs), "bucket")
    return partitioned.sortWithinPartitions("bucket", *sort_cols).mapInArrow(
        process_partition, schema
    )
