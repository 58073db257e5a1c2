"""Build a trie of conversation prefixes to find shared turns and the savings from caching them.

Each conversation is encoded as a sequence of turn digests, so no text is shuffled. After sorting,
conversations with a common prefix form a contiguous range in which every adjacent pair shares at
least that prefix. Each prefix's range is found independently, by binary search in a sparse table of
longest common prefix (LCP) lengths, and all its metrics are minima and sums over that range.

The sorted data is split into blocks of one Arrow batch, even within a hot prefix or a group of
duplicates. A range that spans blocks is partially aggregated in each block and then merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    broadcast_if_small,
    configure_arrow_batch_size,
    to_utf8_bytes,
)
from tickloom.llm.range_minimum import RangeMinimum
from tickloom.llm.sorted_runs import SortedRuns
from tickloom.llm.texts import (
    flatten,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from tickloom.sources.workspace import materialize

# A node is identified by its smallest conversation id and its number of turns.
NODE_KEY = ("conv_id", "depth")

_TURN_DTYPE = np.dtype([("digest", "S12"), ("n_bytes", ">u4")])
_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")

# ``prefix`` and ``parent`` identify a node and its parent when they span multiple blocks.
_PARTIAL_NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, ends array<long>, prefix binary, parent binary"
)

_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per distinct prefix of turns, including the empty prefix.

    A node's members are the conversations with that prefix: ``conv_id`` is their smallest id and
    ``n_convs`` their count. ``parent_conv_id`` identifies the parent node. ``n_children`` counts
    the direct children, and ``n_leaves`` the leaves of the subtree. ``saved_bytes`` is the size of
    the text duplicated across members, from the node's own turn onwards.

    ``endings`` lists, in ``ends``, the conversations that end at each node. Long lists are split
    across multiple rows, each sorted ascending and non-overlapping.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie from ``conv_id, turn, role, text``; ``conversations`` adds ids without turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text digest. Duplicate
    rows count as separate turns. A null role or text is treated as empty, and texts are compared in
    full. Extra columns and rows without an integer ``conv_id`` are ignored. Empty input produces no
    nodes, not even a root.
    """
    runs = SortedRuns.of(
        _build_conversation_keys(turns, conversations), "key", "conv_id"
    )
    prev_keys = [None, *(bounds.last for bounds in runs.ends)]
    next_keys = [*(bounds.first for bounds in runs.ends[1:]), None]
    adjacent_keys_by_run = {
        bounds.run: keys for bounds, *keys in zip(runs.ends, prev_keys, next_keys)
    }

    def compute_partial_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_block = None
        for block, next_block in pairwise(chain(batches, [None])):
            prev_key, next_key = adjacent_keys_by_run[block["run"][0].as_py()]
            prev_key = prev_key if prev_block is None else prev_block["key"][-1].as_py()
            next_key = next_key if next_block is None else next_block["key"][0].as_py()
            yield _ConversationBlock(block, prev_key, next_key).parts()
            prev_block = block

    configure_arrow_batch_size()
    return _merge_partial_nodes(
        materialize(runs.rows.mapInArrow(compute_partial_nodes, _PARTIAL_NODE_SCHEMA))
    )


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per node with endings, over its sorted, comma-separated decimal ids.

    Equal digests show that two builds grouped the same conversations. Hashing is inherently
    sequential, so a node's lists are streamed through one task, one batch at a time.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for node_key, node_rows in groupby(
            rows, lambda row: {name: row[name] for name in NODE_KEY}
        ):
            digest = hashlib.sha256(next(node_rows)["ids"])
            for node_row in node_rows:
                digest.update(b"," + node_row["ids"])
            yield node_key | {"ends_sha256": digest.hexdigest()}

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    sorted_df = endings.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, F.col("ends")[0]
    )
    ids = (
        F.array_join(F.col("ends").cast("array<string>"), ",")
        .cast("binary")
        .alias("ids")
    )
    return sorted_df.select(*NODE_KEY, ids).mapInArrow(
        iter_digest_batches, "conv_id long, depth long, ends_sha256 string"
    )


def _build_conversation_keys(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return ``conv_id, key``, where the key holds one `_TURN_DTYPE` record per turn."""
    role = to_utf8_bytes("role")
    text = to_utf8_bytes("text")
    conv_id = F.col("conv_id").try_cast("long")
    digest = F.sha2(F.concat(F.sha2(role, 256).cast("binary"), text), 256)
    n_hex_digits = 2 * _TURN_DTYPE["digest"].itemsize
    turn_hex = F.concat(
        F.substring(digest, 1, n_hex_digits), F.lpad(F.hex(F.length(text)), 8, "0")
    )
    turn = F.struct("turn", role.alias("role"), turn_hex.alias("hex"))
    encoded_df = turns.select(conv_id, turn.alias("turn"))
    if conversations is not None:
        encoded_df = encoded_df.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    key = F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["hex"], ""))
    return encoded_df.dropna(subset="conv_id").groupBy("conv_id").agg(key.alias("key"))


def _merge_partial_nodes(partials_df: DataFrame) -> PrefixTrie:
    """Aggregate the few nodes that span blocks, and propagate their ids to children and endings."""
    spanning_groups = partials_df.filter(F.col("prefix").isNotNull()).groupBy(
        "prefix", "parent", "depth"
    )
    totals = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    merged_df = materialize(
        spanning_groups.agg(F.min("conv_id").alias("conv_id"), *totals)
    )
    min_ids_df = broadcast_if_small(
        merged_df.select("prefix", "conv_id").toDF("of", "least")
    )

    complete_df = partials_df.filter(F.col("prefix").isNull()).unionByName(
        merged_df, allowMissingColumns=True
    )
    nodes_df = complete_df.join(
        min_ids_df, F.col("parent") == F.col("of"), "left"
    ).select(
        *NODE_KEY,
        F.coalesce("least", "parent_conv_id").alias("parent_conv_id"),
        *_TOTAL_COLUMNS,
    )
    endings_df = partials_df.filter(F.size("ends") > 0).join(
        min_ids_df, F.col("prefix") == F.col("of"), "left"
    )
    conv_id = F.coalesce("least", "conv_id").alias("conv_id")
    return PrefixTrie(nodes_df, endings_df.select(conv_id, "depth", "ends"))


class _ConversationBlock:
    """A block of consecutive sorted conversations, with the keys just before and after it.

    ``_common`` is the LCP array: entry ``i`` counts the turns that conversation ``i`` shares with
    its predecessor, and the last entry is for the next block's first conversation. At either end
    of the dataset the entry is -1.
    """

    def __init__(
        self, batch: pa.RecordBatch, prev_key: bytes | None, next_key: bytes | None
    ) -> None:
        self._keys = batch["key"]
        self._ids = batch["conv_id"].to_numpy()
        adjacent_keys = pa.array([prev_key or b"", next_key or b""], self._keys.type)
        data, offsets = flatten(
            pa.concat_arrays([adjacent_keys[:1], self._keys, adjacent_keys[1:]])
        )
        turns = data.view(_TURN_DTYPE)
        offsets = offsets // _TURN_DTYPE.itemsize
        self._common = _common_prefix_lengths(turns, offsets)
        self._common[[0, -1]] -= [prev_key is None, next_key is None]
        self._starts = offsets[1:-2]
        self._lengths = np.diff(offsets)[1:-1]
        self._bytes_before = sizes_to_offsets(turns["n_bytes"])
        self._between, self._by_id = RangeMinimum(self._common[1:-1]), RangeMinimum(
            self._ids
        )

    def parts(self) -> pa.RecordBatch:
        """Return the block's partial aggregates for each prefix, in `_PARTIAL_NODE_SCHEMA`."""
        lcp, lengths = self._common, self._lengths
        # Emit each prefix once, at the first conversation in the block that has it.
        first_depths = np.append(0, lcp[1:-1] + 1)
        node_offsets = sizes_to_offsets(lengths + 1 - first_depths)
        row = offsets_to_parent_indices(node_offsets)
        depth = first_depths[row] + np.arange(len(row)) - node_offsets[row]
        start, stop = self._members(row, depth)
        parent_range = self._members(row, depth - 1)

        cum_leaves = sizes_to_offsets(lcp[1:] < lengths)
        cum_shared_bytes = sizes_to_offsets(
            self._bytes(np.arange(len(lengths)), lcp[:-1])
        )
        # Every member but the node's first overall duplicates its common prefix with the previous one.
        dup_start = start + (lcp[start] < depth)
        saved_bytes = (
            cum_shared_bytes[stop]
            - cum_shared_bytes[dup_start]
            - (stop - dup_start) * self._bytes(row, depth - 1)
        )
        ending_offsets = np.searchsorted(node_offsets[1:] - 1, np.arange(len(row) + 1))
        return pa.record_batch(
            {
                "conv_id": self._by_id.least(start, stop),
                "depth": depth,
                "parent_conv_id": pa.array(
                    self._by_id.least(*parent_range), mask=depth == 0
                ),
                "n_convs": stop - start,
                "n_children": self._children(start, stop, depth),
                "n_leaves": cum_leaves[stop] - cum_leaves[start],
                "saved_bytes": saved_bytes,
                "ends": to_list_array(ending_offsets, self._ids),
                "prefix": self._name_if_spanning(start, stop, depth),
                "parent": self._name_if_spanning(*parent_range, depth - 1),
            }
        )

    def _members(
        self, row: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges of conversations that share the first ``depth`` turns of ``row``."""
        return (
            self._between.reach_left(row, depth),
            self._between.reach_right(row, depth) + 1,
        )

    def _bytes(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Return the size in bytes of the text in the first ``depth`` turns of ``row``."""
        first_turn = self._starts[row]
        return (
            self._bytes_before[first_turn + np.maximum(depth, 0)]
            - self._bytes_before[first_turn]
        )

    def _children(
        self, start: np.ndarray, stop: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Count child nodes: members that branch off from their predecessor after ``depth`` turns."""
        size = len(self._common)
        (branch_rows,) = (self._common[:-1] < self._lengths).nonzero()
        branch_keys = np.sort(self._common[branch_rows] * size + branch_rows)
        lo, hi = (
            np.searchsorted(branch_keys, depth * size + bound)
            for bound in (start + 1, stop)
        )
        return (
            hi - lo + ((self._common[start] <= depth) & (depth < self._lengths[start]))
        )

    def _name_if_spanning(
        self, start: np.ndarray, stop: np.ndarray, depth: np.ndarray
    ) -> pa.Array:
        """Return the digest of each prefix that crosses a block boundary, and null otherwise."""
        first_digests, last_digests = (
            _prefix_digests(self._keys[i].as_py()) for i in (0, -1)
        )
        spans_left = self._common[start] >= depth
        spans_right = self._common[stop] >= depth
        indices = np.where(spans_left, depth, len(first_digests) + depth)
        is_spanning = (spans_left | spans_right) & (depth >= 0)
        return pa.array(first_digests + last_digests, pa.binary()).take(
            pa.array(indices, mask=~is_spanning)
        )


def _common_prefix_lengths(turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the number of leading turns that each conversation shares with the next."""
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    pair_offsets = sizes_to_offsets(lcp)
    pair_indices = offsets_to_parent_indices(pair_offsets)
    turn_indices = np.arange(len(pair_indices)) - pair_offsets[pair_indices]
    is_mismatch = (
        turns[offsets[pair_indices] + turn_indices]
        != turns[offsets[pair_indices + 1] + turn_indices]
    )
    np.minimum.at(lcp, pair_indices[is_mismatch], turn_indices[is_mismatch])
    return lcp


def _prefix_digests(key: bytes) -> list[bytes]:
    hasher = hashlib.blake2b(digest_size=16)
    digests = [hasher.digest()]
    for offset in range(0, len(key), _TURN_DTYPE.itemsize):
        hasher.update(key[offset : offset + _TURN_DTYPE.itemsize])
        digests.append(hasher.digest())
    return digests
