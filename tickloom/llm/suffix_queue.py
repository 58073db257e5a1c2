"""Disk-backed priority queue for induced suffix sorting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from tickloom.llm.tapes import BucketQueues, SpillFile, concat_records, stable_argsort
from tickloom.llm.texts import sizes_to_offsets, run_offsets


class SuffixQueue:
    """Yields records in ascending or descending ``key`` order, FIFO within a key.

    ``shares`` holds the total record count of each key, indexed by *rank*: the key's position in
    pop order. Keys are partitioned into *windows* of about one block of records. Only the current
    window is in memory, with a slot for each of its records; later windows are spilled to disk. A
    key with more than a block of records gets its own window and is streamed. ``seeds`` are records
    already in pop order, so they are merged in without being stored.
    """

    def __init__(
        self,
        dtype: np.dtype,
        shares: SpillFile,
        descending: bool,
        seeds: Iterable[np.ndarray] = (),
    ) -> None:
        boundaries = _window_boundaries(shares)
        max_key = len(shares) - 1

        def get_ranks(keys: np.ndarray) -> np.ndarray:
            return max_key - keys if descending else keys

        def assign_windows(records: np.ndarray) -> np.ndarray:
            return boundaries[1:].searchsorted(get_ranks(records["key"]), "right")

        self.descending = descending
        self.turns = get_ranks
        self._shares, self._borders = shares, boundaries
        self._seeds = iter(seeds)
        self._next_seeds = np.empty(0, dtype)
        self._waiting = BucketQueues(dtype, shares.spill, assign_windows)
        self._open = slice(0, 0)
        self._slots = np.empty(0, dtype)
        self._filled = np.empty(0, np.bool_)
        self._next_slot = np.empty(0, np.int64)
        self._head = 0

    @property
    def gives_whole_keys(self) -> bool:
        """Whether the last batch held all queued records of its keys; a streamed batch may not."""
        return self._open.stop > 0

    def bypass(self, key: int, n_records: int) -> None:
        """Count records as pushed and popped right after the last batch, which ended in ``key``."""
        self._next_slot[self.turns(key) - self._open.start] += n_records
        self._head += n_records

    def push(self, records: np.ndarray) -> None:
        """Add records.

        Once popping has begun, they must be in pop order and must not precede any popped record.
        """
        n_in_window = (
            self.turns(records["key"]).searchsorted(self._open.stop)
            if self._open.stop
            else 0
        )
        if n_in_window:
            self._place(records[:n_in_window])
        self._waiting.add(records[n_in_window:])

    def __iter__(self) -> Iterator[np.ndarray]:
        """Pop all records, in batches that no later push can sort ahead of."""
        for window, (start, stop) in enumerate(pairwise(self._borders.tolist())):
            if stop - start == 1:
                self._open = slice(0, 0)
                yield from self._seeds_before(stop)
                yield from self._waiting.drain(window)
                continue
            self._load(window, slice(start, stop))
            self._head = 0
            while n_ready := int(self._filled[self._head :].argmin()):
                self._head += n_ready
                yield self._slots[self._head - n_ready : self._head]

    def _seeds_before(self, stop_rank: int) -> Iterator[np.ndarray]:
        while (seeds := self._next_seeds) is not None:
            n_ready = self.turns(seeds["key"]).searchsorted(stop_rank)
            if n_ready:
                yield seeds[:n_ready]
            if n_ready < len(seeds):
                self._next_seeds = seeds[n_ready:]
                return
            self._next_seeds = next(self._seeds, None)

    def _load(self, window: int, rank_range: slice) -> None:
        self._open, self._next_slot = rank_range, sizes_to_offsets(
            self._shares.read(rank_range)
        )
        size = self._next_slot[-1]
        self._slots, self._filled = np.empty(size, self._slots.dtype), np.zeros(
            size + 1, np.bool_
        )
        records = concat_records(
            [self._waiting.take(window), *self._seeds_before(rank_range.stop)]
        )
        self._place(
            records.take(stable_argsort(self.turns(records["key"]) - rank_range.start))
        )

    def _place(self, records: np.ndarray) -> None:
        ranks = self.turns(records["key"]) - self._open.start
        runs = run_offsets(ranks)
        run_starts = runs[:-1]
        run_lengths = runs[1:] - runs[:-1]
        distinct_ranks = ranks[run_starts]
        slots = (self._next_slot[distinct_ranks] - run_starts).repeat(
            run_lengths
        ) + np.arange(len(ranks))
        self._next_slot[distinct_ranks] += run_lengths
        self._slots.put(slots, records)
        self._filled[slots] = True


def _window_boundaries(shares: SpillFile) -> np.ndarray:
    """Return boundaries such that each window has one key or fewer than two blocks of records."""
    boundaries = []
    key_offset = 0
    block_size = shares.spill.block
    for counts in shares:
        block_starts = run_offsets(sizes_to_offsets(counts)[:-1] // block_size)[:-1]
        boundaries.append(
            key_offset + np.union1d(block_starts, np.flatnonzero(counts > block_size))
        )
        key_offset += len(counts)
    return np.concatenate([*boundaries, [key_offset]])
