"""Tokenize texts into streams and build a tree of their frequent contexts.

A *context* is the last few tokens before a position in a text. Its parent in the tree is its suffix
without the oldest token, and the root, node 0, is the empty context. A single boundary token
separates consecutive texts; no context extends back past it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm.pair_counts import Pairs, encode_pair_keys, places
from tickloom.llm.texts import (
    ascii_lower,
    flatten,
    hash_strings,
    is_space,
    mix_hashes,
    iter_chunk_slices,
    split_words,
)

BOUNDARY = 0

# Context counts keyed by hash, each with the hash of its ``oldest`` word; the root has depth 0.
CONTEXT_COUNT_SCHEMA = "depth long, context long, parent long, oldest long, n long"


def chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.Table]:
    """Rebatch rows with a binary ``text`` column into tables of about ``chunk_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch_slice in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        buffer.append(batch_slice)
        buffered_bytes += batch_slice.nbytes
        if buffered_bytes >= chunk_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def tokenize(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code's hash, and the lowercased words' codes with a `BOUNDARY` around texts."""
    data, offsets = flatten(texts.combine_chunks())
    words = split_words(ascii_lower(data), offsets, ~is_space(data))
    # Frequent words get small codes, which pack into few bytes.
    frequency_order = np.argsort(-np.bincount(words.codes), kind="stable")
    codes = np.argsort(frequency_order).astype(np.int32)[words.codes] + 1
    hashes = np.append(
        hash_strings(pa.array([b""])), hash_strings(words.vocabulary)[frequency_order]
    )
    return hashes, np.insert(codes, words.offsets, BOUNDARY)


def count_contexts(
    hashes: np.ndarray, stream: np.ndarray, max_depth: int, error_rate: float
) -> Iterator[pa.RecordBatch]:
    """Yield approximate context counts for one stream as `CONTEXT_COUNT_SCHEMA` batches.

    Every count except the root's is reduced by ``error_rate`` times the stream length. Nearly all
    contexts are rarer than that and are dropped, while a sum over all streams undercounts by at
    most the same fraction of the corpus (Misra and Gries, "Finding repeated elements").
    """
    history = stream[:-1]
    max_error = int(error_rate * (len(stream) - 1))
    column_names = [column.split()[0] for column in CONTEXT_COUNT_SCHEMA.split(",")]
    yield pa.record_batch([[0], [0], [0], [0], [len(history)]], column_names)

    is_frequent = np.bincount(history) > max_error
    positions, nodes, context_hashes = (
        np.arange(len(history)),
        np.zeros(len(history), int),
        np.zeros(1, np.uint64),
    )
    for depth in range(1, max_depth + 1):
        is_candidate = is_frequent[history[positions]]
        positions, keys = positions[is_candidate], encode_pair_keys(
            nodes[is_candidate], history[positions[is_candidate]]
        )
        candidates = Pairs(None, *np.unique(keys, return_counts=True))
        frequent = candidates[candidates.counts > max_error]
        parent_hashes, oldest_hashes = (
            context_hashes[frequent.codes],
            hashes[frequent.contexts],
        )
        context_hashes = mix_hashes(mix_hashes(parent_hashes) + oldest_hashes)
        ids = (
            column.view(np.int64)
            for column in (context_hashes, parent_hashes, oldest_hashes)
        )
        yield pa.record_batch(
            [np.full(len(context_hashes), depth), *ids, frequent.counts - max_error],
            column_names,
        )
        nodes = places(frequent.keys, keys)
        can_extend = (nodes < len(context_hashes)) & (history[positions] != BOUNDARY)
        positions = positions[can_extend] - 1
        nodes = nodes[can_extend]


@dataclass(frozen=True)
class ContextTree:
    """Contexts indexed by node id, ordered by length and then by descending frequency.

    A word's *symbol* is the node id of its single-word context, or 0 if there is none.
    ``oldest`` and ``newest`` are the first and last symbols of each context.
    """

    words: np.ndarray
    depths: np.ndarray
    parents: np.ndarray
    oldest: np.ndarray
    newest: np.ndarray

    @classmethod
    def of(cls, context_counts: pa.Table) -> ContextTree:
        """Build the tree from `CONTEXT_COUNT_SCHEMA` rows in node order, with all subcontexts."""
        depths = context_counts["depth"].to_numpy()
        context_hashes, parents, oldest = (
            context_counts[name].to_numpy().view(np.uint64)
            for name in ("context", "parent", "oldest")
        )
        words = oldest[depths == 1]
        parents = _find_indices(context_hashes, parents)
        newest = np.arange(len(depths))
        for _ in range(1, depths.max()):
            newest = np.where(depths[newest] > 1, parents[newest], newest)
        return cls(words, depths, parents, _find_indices(words, oldest) + 1, newest)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        return _find_indices(self.words, hashes) + 1

    def states(self, history: np.ndarray, is_retained: np.ndarray) -> np.ndarray:
        """Return the longest retained context ending at each symbol of a stream."""
        (multiword_nodes,) = (is_retained & (self.depths > 1)).nonzero()
        edge_keys = encode_pair_keys(
            self.parents[multiword_nodes], self.oldest[multiword_nodes]
        )
        has_children = (
            np.bincount(self.parents[multiword_nodes], minlength=len(is_retained)) > 0
        )
        states = history * is_retained[history]
        positions = np.arange(len(history))
        for lag in range(1, self.depths.max()):
            positions = positions[has_children[states[positions]]]
            edge_indices = _find_indices(
                edge_keys, encode_pair_keys(states[positions], history[positions - lag])
            )
            positions = positions[edge_indices >= 0]
            states[positions] = multiword_nodes[edge_indices[edge_indices >= 0]]
        return states

    def with_suffixes(self, keys: np.ndarray) -> Pairs:
        """Count keys from `encode_pair_keys` under their own context and each of its suffixes."""
        levels = [Pairs(None, *np.unique(keys, return_counts=True))]
        while len((non_root := levels[-1][levels[-1].contexts > 0]).keys):
            parent_keys = encode_pair_keys(
                non_root.codes, self.parents[non_root.contexts]
            )
            levels.append(Pairs(None, parent_keys, non_root.counts).summed())
        keys, counts = (
            np.concatenate(arrays)
            for arrays in zip(*((p.keys, p.counts) for p in levels))
        )
        return Pairs(None, keys, counts).summed()


def _find_indices(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index in the distinct, unsorted ``values``, or -1 if it is missing."""
    order = np.argsort(values)
    return np.append(order, -1)[places(values[order], targets)]
