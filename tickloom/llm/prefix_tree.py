"""A trie of sorted sets with vectorized probing, used for one block of a Jaccard join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from tickloom.llm.texts import sizes_to_offsets, offsets_to_parent_indices

# Probes are batched so that the element-by-probe membership matrix has at most this many cells.
_MAX_CELLS = 1 << 25


@dataclass
class _Node:
    """A trie node, with ``edge`` as the label of its incoming edge.

    Every set in its subtree has at most ``longest`` more elements and a size of at least
    ``smallest``.
    """

    edge: np.ndarray
    longest: int
    smallest: int
    ending: list[int] = field(default_factory=list)
    children: dict[int, _Node] = field(default_factory=dict)


class PrefixTree:
    """A path-compressed trie of the ``stored`` sets. Stored sets and probes are indices in ``sets``.

    Each set is a non-empty ascending array of small integers. Its size in ``sizes`` may exceed its
    length: elements unique to one set count towards the union but can be omitted from the array.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, stored: np.ndarray
    ) -> None:
        self._sets, self._sizes = sets, sizes
        self._n_elements = 1 + max(int(elements[-1]) for elements in sets)
        self._top: dict[int, _Node] = {}
        for set_index in stored:
            self._insert(set_index)

    def _insert(self, set_index: int) -> None:
        suffix = self._sets[set_index]
        size = self._sizes[set_index]
        children = self._top
        while len(suffix):
            node = children.setdefault(suffix[0], _Node(suffix, 0, size))
            is_equal = node.edge[: len(suffix)] == suffix[: len(node.edge)]
            prefix_len = len(is_equal) if is_equal.all() else int(is_equal.argmin())
            if prefix_len < len(node.edge):
                tail = node.edge[prefix_len:]
                child = _Node(
                    tail, node.longest, node.smallest, node.ending, node.children
                )
                node.edge, node.ending, node.children = (
                    suffix[:prefix_len],
                    [],
                    {tail[0]: child},
                )
                node.longest += len(tail)
            suffix = suffix[prefix_len:]
            children = node.children
            node.longest, node.smallest = max(node.longest, len(suffix)), min(
                node.smallest, size
            )
        node.ending.append(set_index)

    def similar(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield stored sets, each with the probes that meet the Jaccard threshold and their overlaps."""
        batch_size = max(1, _MAX_CELLS // self._n_elements)
        for start in range(0, len(probes), batch_size):
            yield from self._traverse(probes[start : start + batch_size], threshold)

    def _traverse(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        offsets = sizes_to_offsets([len(self._sets[set_index]) for set_index in probes])
        probe_indices = offsets_to_parent_indices(offsets)
        elements = np.concatenate([self._sets[i] for i in probes])
        membership = np.zeros((self._n_elements, len(probes)), np.uint8)
        membership[elements, probe_indices] = 1
        sorted_keys = probe_indices * self._n_elements + elements
        sizes = self._sizes[probes]

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        stack = [(node, np.arange(len(probes)), 0) for node in self._top.values()]
        while stack:
            node, active, overlap = stack.pop()
            # The overlap with a path is computed once and reused for all sets in its subtree.
            overlap = (
                overlap + membership[node.edge].sum(axis=0, dtype=np.int64)[active]
            )
            suffix_starts = sorted_keys.searchsorted(
                active * self._n_elements + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                offsets[active + 1] - suffix_starts, node.longest
            )
            is_candidate = meets_threshold(max_overlap, sizes[active] + node.smallest)
            if not is_candidate.any():
                continue
            active, overlap = active[is_candidate], overlap[is_candidate]
            for set_index in node.ending:
                is_match = meets_threshold(
                    overlap, sizes[active] + self._sizes[set_index]
                )
                yield set_index, probes[active[is_match]], overlap[is_match]
            stack.extend((child, active, overlap) for child in node.children.values())
