"""Build the suffix array and LCP array of one shard by external-memory induced sorting (SA-IS).

A suffix is *S-type* if it is smaller than the next one and *L-type* otherwise; an S-type suffix
that follows an L-type one is *LMS* (leftmost S-type). Once the LMS suffixes are sorted, one
ascending pass over a priority queue sorts all L-type suffixes and one descending pass all S-type
ones. The LMS suffixes are sorted by recursing on the names (ranks) of the LMS substrings.

Texts, queues and results are backed by spill files, with only a few blocks in memory. Each suffix
is a record that caches its preceding symbols and longest common prefix (LCP) values, so a pass does
not read the text. Only an LMS substring longer than that cache, which is rare in prose, costs a
small extra read. Runs of one symbol, which the recursion produces from any periodic text, are
processed many symbols at a time.

See Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array construction", and
Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory".
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.suffix_queue import SuffixQueue
from tickloom.llm.tapes import (
    BucketQueues,
    SpillFile,
    concat_records,
    lookup_rows,
    make_records,
)

MAX_DEPTH = np.iinfo(np.int16).max - 2

# Number of text symbols cached in each record.
_CARRIED_SYMBOLS = 7

# Maximum number of symbols of a run processed in one step.
_STRIDE = 256


def build_suffix_array(
    text: SpillFile, n_symbols: int, depth: int
) -> Iterator[np.ndarray]:
    """Return blocks of sorted suffixes: ``position``, and ``common``, the LCP with the previous one.

    LCP values are capped at ``depth``. The text must contain only symbols below ``n_symbols``, have
    at least two symbols, and end with a unique 0 sentinel.
    """
    return _reverse_suffixes(
        _RecursionLevel(text, n_symbols, depth).descending_suffixes()
    )


def _reverse_suffixes(suffixes: SpillFile) -> Iterator[np.ndarray]:
    """Yield suffixes in reverse order, shifting each LCP so it still refers to the previous suffix."""
    carry = 0
    for block in suffixes.backwards():
        lcp = np.append(carry, block["common"])
        block["common"], carry = lcp[:-1], lcp[-1]
        yield block


class _RecursionLevel:
    """One level of the SA-IS recursion, which sorts the suffixes of one text.

    A record's ``key`` is twice its first symbol, plus one if it is S-type, and ``repeats`` is the
    run length of that symbol. The first ``left`` symbols of ``before`` precede the suffix in the
    text. See `_LmsNameTracker` and `_LcpTracker` for ``origin``, ``common`` and ``tail``.
    """

    def __init__(self, text: SpillFile, n_symbols: int, depth: int) -> None:
        self.text = text
        self.size = len(text)
        self.depth = depth
        self.spill = text.spill
        self.index = index_type = np.int32 if self.size < 2**30 else np.int64
        self.symbol = symbol_type = np.int16 if n_symbols < 2**14 else index_type
        self.suffix = np.dtype([("position", index_type), ("common", np.int16)])
        self.tuple = np.dtype(
            [
                ("position", index_type),
                ("origin", index_type),
                ("key", symbol_type),
                ("before", symbol_type, _CARRIED_SYMBOLS),
            ]
            + [(name, np.int16) for name in ("left", "repeats", "common", "tail")]
        )
        # Both list the LMS suffixes from right to left: as records, and with their leading symbols.
        self.valleys = SpillFile(self.tuple, self.spill)
        self.openings = SpillFile(
            [("position", index_type), ("symbols", symbol_type, _CARRIED_SYMBOLS)],
            self.spill,
        )
        self.upward_shares, self.downward_shares = self._shares(
            self._classify(), 2 * n_symbols
        )

    def descending_suffixes(self) -> SpillFile:
        """Return all suffixes in descending order, each with its LCP with the previous one."""
        # Recurse before creating the queue, or each level holds a window while deeper levels run.
        lms_order = SpillFile(self.suffix, self.spill, self._valley_order())
        suffixes = SpillFile(self.suffix, self.spill)
        ascending_queue = SuffixQueue(
            self.tuple, self.upward_shares, False, self._sorted_valleys(lms_order)
        )
        del lms_order
        for records in self._induce(ascending_queue, partial(_LcpTracker, self.depth)):
            positions = records["position"] % self.size
            suffixes.append(
                make_records(self.suffix, position=positions, common=records["common"])
            )
        return suffixes

    def _symbols(self, start: int, stop: int) -> np.ndarray:
        """Read a slice of the text with wraparound, so the sentinel also precedes the first symbol."""
        size = self.size
        if 0 <= start and stop <= size:
            return self.text.read(slice(start, stop))
        wrap_offsets = range(start // size * size, stop, size)
        return self.text.read(
            *(
                slice(max(start - offset, 0), min(stop - offset, size))
                for offset in wrap_offsets
            )
        )

    def _classify(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan right to left, storing the LMS suffixes and yielding each block's keys and LMS mask."""
        next_is_s_type, next_run_length = True, 0
        for block in reversed(self.spill.blocks(self.size)):
            context = self._symbols(
                block.start - _CARRIED_SYMBOLS, block.stop + _CARRIED_SYMBOLS
            )
            context = sliding_window_view(
                context.astype(self.symbol), 2 * _CARRIED_SYMBOLS + 1
            )
            previous, current, following = context.T[
                _CARRIED_SYMBOLS - 1 : _CARRIED_SYMBOLS + 2
            ]
            indices = np.arange(len(current))
            run_end = np.minimum.accumulate(
                np.where(current != following, indices, len(indices))[::-1]
            )[::-1]
            is_s_type = np.append(current < following, next_is_s_type)[run_end]
            run_lengths = (
                run_end
                - indices
                + np.where(run_end == len(indices), next_run_length, 1)
            )
            next_is_s_type = is_s_type[0]
            next_run_length = run_lengths[0]

            keys = 2 * current + is_s_type
            is_lms = is_s_type & (previous > current)
            indices = np.flatnonzero(is_lms)[::-1]
            positions = indices + block.start
            context = context[indices]
            records = make_records(
                self.tuple, position=positions, key=keys[indices], left=_CARRIED_SYMBOLS
            )
            records["before"] = context[:, :_CARRIED_SYMBOLS]
            records["repeats"] = np.minimum(run_lengths[indices], self.depth)
            self.valleys.append(records)
            self.openings.append(
                make_records(
                    self.openings.dtype,
                    position=positions,
                    symbols=context[:, _CARRIED_SYMBOLS:-1],
                )
            )
            yield keys, is_lms

    def _shares(
        self, classified: Iterable[tuple[np.ndarray, np.ndarray]], n_keys: int
    ) -> tuple[SpillFile, SpillFile]:
        """Count suffixes per key: L-type and LMS for the ascending pass, all for the descending."""
        spill = self.spill
        count_dtype = [("key", self.index), ("upward", np.int8), ("n", self.index)]
        partial_counts = BucketQueues(
            count_dtype, spill, lambda records: records["key"] // spill.block
        )
        for keys, is_lms in classified:
            flagged_keys = 2 * keys.astype(np.int64) + (is_lms | (keys & 1 == 0))
            flagged_keys, counts = np.unique(flagged_keys, return_counts=True)
            partial_counts.add(
                make_records(
                    count_dtype,
                    key=flagged_keys >> 1,
                    upward=flagged_keys & 1,
                    n=counts,
                )
            )
        ascending_counts = SpillFile(self.index, spill)
        total_counts = SpillFile(self.index, spill)
        for bucket, keys in enumerate(spill.blocks(n_keys)):
            key_counts = np.zeros(2 * (keys.stop - keys.start), self.index)
            for chunk in partial_counts.drain(bucket):
                np.add.at(
                    key_counts,
                    2 * (chunk["key"] - keys.start) + chunk["upward"],
                    chunk["n"].copy(),
                )
            ascending_counts.append(key_counts[1::2])
            total_counts.append(key_counts[::2] + key_counts[1::2])
        return ascending_counts, SpillFile(self.index, spill, total_counts.backwards())

    def _valley_order(self) -> Iterator[np.ndarray]:
        """Yield the suffix array of the reduced text, which has one name per LMS substring."""
        names, n_names = self._name_stretches()
        if n_names < len(names):
            yield from build_suffix_array(names, n_names, self.depth)
            return
        spill = self.spill
        pair_dtype = [("name", self.index), ("position", self.index)]
        by_name = BucketQueues(
            pair_dtype, spill, lambda pairs: pairs["name"] // spill.block
        )
        for rows, block in zip(spill.blocks(n_names), names):
            by_name.add(
                make_records(
                    pair_dtype, name=block, position=np.arange(rows.start, rows.stop)
                )
            )
        for pairs in map(by_name.take, range(len(spill.blocks(n_names)))):
            yield make_records(
                self.suffix, position=pairs["position"][pairs["name"].argsort()]
            )

    def _name_stretches(self) -> tuple[SpillFile, int]:
        """Return each LMS substring's rank (endpoints included) in text order, and the rank count."""
        spill = self.spill
        pair_dtype = [("position", self.index), ("from_top", self.index)]
        by_position = BucketQueues(
            pair_dtype, spill, lambda pairs: pairs["position"] // spill.block
        )
        n_names, last_origin = 0, -1
        ascending_queue = SuffixQueue(self.tuple, self.upward_shares, False)
        for records in self.valleys:
            ascending_queue.push(records)
        for records in self._induce(ascending_queue, _LmsNameTracker):
            (lms_indices,) = (records["key"] & ~_preceding_keys(records) & 1).nonzero()
            if len(lms_indices):
                origins = records["origin"][lms_indices]
                positions = records["position"][lms_indices] % self.size
                descending_ranks = (
                    n_names + (origins != _lag(origins, last_origin)).cumsum()
                )
                by_position.add(
                    make_records(
                        pair_dtype, position=positions, from_top=descending_ranks
                    )
                )
                n_names = int(descending_ranks[-1])
                last_origin = origins[-1]
        names = SpillFile(self.index, spill)
        for pairs in map(by_position.take, range(len(spill.blocks(self.size)))):
            names.append(n_names - pairs["from_top"][pairs["position"].argsort()])
        return names, n_names

    def _sorted_valleys(self, lms_order: SpillFile) -> Iterator[np.ndarray]:
        """Yield sorted LMS records. Each LCP spans whole LMS substrings plus a prefix of the next."""
        last_row = len(self.valleys) - 1

        def iter_mismatch_rows() -> Iterator[np.ndarray]:
            previous = last_row
            for block in lms_order:
                pairs = np.array([_lag(block["position"], previous), block["position"]])
                previous = pairs[1, -1]
                yield last_row - (pairs + block["common"]).ravel()

        lms_blocks = lookup_rows(
            self.valleys, (last_row - block["position"] for block in lms_order)
        )
        for records, prefixes in zip(
            lms_blocks, lookup_rows(self.openings, iter_mismatch_rows())
        ):
            left, right = prefixes.reshape(2, -1)
            shared_length = right["position"] - records["position"]
            lcp = shared_length + self._matching(
                left, right, self.depth - shared_length
            )
            records["common"] = np.minimum(lcp, self.depth)
            yield records

    def _matching(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each pair of LMS suffixes, computed at least up to the pair's limit."""
        lcp = np.zeros(len(left), np.int16)
        all_equal = np.ones(len(left), np.bool_)
        for left_symbols, right_symbols in zip(left["symbols"].T, right["symbols"].T):
            all_equal &= left_symbols == right_symbols
            lcp += all_equal
        for i in np.flatnonzero(all_equal & (limits > _CARRIED_SYMBOLS)):
            starts = int(left["position"][i]), int(right["position"][i])
            left_symbols, right_symbols = (
                self._symbols(start, start + int(limits[i])) for start in starts
            )
            lcp[i] = np.append(left_symbols == right_symbols, False).argmin()
        return lcp

    def _induce(
        self, ascending_queue: SuffixQueue, tracker_factory: Callable[[], _Tracker]
    ) -> Iterator[np.ndarray]:
        """Induce the order of all suffixes from the queued LMS suffixes; output is descending."""
        l_suffixes = SpillFile(self.tuple, self.spill)
        for records in self._sweep(ascending_queue, tracker_factory()):
            l_suffixes.append(records.compress(records["key"] & 1 == 0))
        descending_queue = SuffixQueue(
            self.tuple, self.downward_shares, True, _reverse_suffixes(l_suffixes)
        )
        return self._sweep(descending_queue, tracker_factory())

    def _sweep(self, queue: SuffixQueue, tracker: _Tracker) -> Iterator[np.ndarray]:
        """Pop suffixes in order, pushing each one's predecessor if this pass induces its type."""
        batches, n_buffered = [], 0
        for popped in queue:
            self._refill(popped)
            tracker.settle(popped)
            keys = _preceding_keys(popped)
            n_queued = len(popped)
            last_key = popped["key"][-1]
            if (
                popped["key"][0] == last_key
                and last_key & 1 == queue.descending
                and queue.gives_whole_keys
            ):
                popped = self._along_runs(
                    popped, (keys == last_key).nonzero()[0], tracker
                )
                keys = _preceding_keys(popped)
                queue.bypass(last_key, len(popped) - n_queued)
            (source_indices,) = (keys & 1 == queue.descending).nonzero()
            source_indices = source_indices[
                queue.turns(keys[source_indices]).argsort(kind="stable")
            ]
            induced = popped.take(source_indices)
            induced["key"] = keys[source_indices]
            induced["position"] -= 1
            induced["left"] -= 1
            tracker.carry(popped, source_indices, induced)
            queue.push(induced[len(popped) - n_queued :])
            if n_buffered >= self.spill.block:
                yield concat_records(batches)
                batches, n_buffered = [], 0
            batches.append(popped)
            n_buffered += len(popped)
        yield concat_records(batches)

    def _along_runs(
        self, popped: np.ndarray, run_indices: np.ndarray, tracker: _Tracker
    ) -> np.ndarray:
        """Return all queued records of one key, followed by those they would induce under that key.

        The records at ``run_indices`` are preceded by their own first symbol. Each step extends
        them by one symbol until their run ends, and nothing else can enter the queue between them.
        """
        max_steps = min(self.spill.block // len(popped), _STRIDE)
        if not 0 < len(run_indices) <= max_steps:
            return popped
        positions = popped["position"][run_indices].tolist()
        preceding = np.array(
            [
                self._symbols(pos - max_steps - _CARRIED_SYMBOLS, pos)
                for pos in positions
            ]
        )
        in_run = preceding[:, : _CARRIED_SYMBOLS - 1 : -1].T == popped["key"][0] >> 1
        is_active = np.zeros((max_steps + 1, len(popped)), np.bool_)
        is_active[0], is_active[1:, run_indices] = True, np.logical_and.accumulate(
            in_run
        )
        steps, source_indices = is_active.nonzero()

        records = popped.take(source_indices)
        added = slice(len(popped), None)
        records["position"] -= steps
        rows = run_indices.searchsorted(source_indices[added])
        columns = max_steps - steps[added]
        records["before"][added] = preceding[
            rows[:, None], columns[:, None] + np.arange(_CARRIED_SYMBOLS)
        ]
        records["left"][added] = _CARRIED_SYMBOLS
        tracker.settle_laps(records, steps, source_indices, len(popped))
        return records

    def _refill(self, records: np.ndarray) -> None:
        """Reload the preceding symbols of records whose cache is exhausted."""
        (exhausted,) = (records["left"] == 0).nonzero()
        if len(exhausted):
            positions = records["position"][exhausted].tolist()
            records["before"][exhausted] = [
                self._symbols(pos - _CARRIED_SYMBOLS, pos) for pos in positions
            ]
            records["left"][exhausted] = _CARRIED_SYMBOLS


def _preceding_keys(records: np.ndarray) -> np.ndarray:
    """Return the keys of the suffixes that start one position earlier."""
    # ``before`` follows ``key``, so in a flat view the preceding symbol is ``left`` past the key.
    symbol_type, offset = records.dtype.fields["key"]
    flat = records.view(symbol_type)
    step = records.itemsize // symbol_type.itemsize
    base_keys = (
        2
        * flat[
            np.arange(offset // symbol_type.itemsize, len(flat), step) + records["left"]
        ]
    )
    return base_keys + (base_keys < records["key"])


def _lag(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift values right by one, with ``fill_value`` in the first position."""
    lagged = np.empty(len(values), values.dtype)
    lagged[0], lagged[1:] = fill_value, values[:-1]
    return lagged


class _LmsNameTracker:
    """Assigns names to popped suffixes; those equal up to their next LMS position share a name.

    In a queued record, ``origin`` is the name of the suffix that induced it. Once the record is
    popped, ``origin`` is its own name.
    """

    def __init__(self) -> None:
        self._key, self._origin, self._name = -1, 0, 0

    def settle(self, popped: np.ndarray) -> None:
        keys, origins = popped["key"], popped["origin"]
        is_new = (keys != _lag(keys, self._key)) | (
            origins != _lag(origins, self._origin)
        )
        names = self._name + is_new.cumsum()
        self._key, self._origin, self._name = keys[-1], origins[-1], names[-1]
        popped["origin"] = names

    def settle_laps(
        self,
        records: np.ndarray,
        steps: np.ndarray,
        source_indices: np.ndarray,
        n_finalized: int,
    ) -> None:
        """Name the records added by run expansion; equal neighbours stay equal at every step."""
        first_name, last_name = records["origin"][[0, n_finalized - 1]].tolist()
        sparse_names = records["origin"] + steps * (
            last_name - first_name + (first_name != self._origin)
        )
        records["origin"] = names = (
            first_name + (sparse_names != _lag(sparse_names, first_name)).cumsum()
        )
        self._origin, self._name = names[source_indices == source_indices[-1]][-2:]

    def carry(
        self, popped: np.ndarray, source_indices: np.ndarray, induced: np.ndarray
    ) -> None:
        induced["origin"] = popped["origin"][source_indices]


class _LcpTracker:
    """Derives the LCP values of induced suffixes from those of the suffixes that induced them.

    The LCP of two suffixes pushed consecutively under one key is one, for their first symbol, plus
    the minimum LCP popped between the two pushes. A record stores its batch index in ``origin``,
    the minimum since the batch's start or the previous such push in ``common``, and the minimum
    over the rest of the batch in ``tail``. There is no per-key state, only a minimum per batch.
    """

    def __init__(self, depth: int) -> None:
        self._depth, self._n_batches = depth, 0
        self._last = {"key": -2, "origin": 0, "repeats": 0, "tail": 0}
        # Sparse table: entry [b, k] is the minimum over the 2 ** k batches ending at batch b.
        self._least = np.zeros((1, 1), np.int16)

    def carry(
        self, popped: np.ndarray, source_indices: np.ndarray, induced: np.ndarray
    ) -> None:
        extended_lcp = np.minimum(popped["common"] + 1, self._depth)
        prefix_min = np.minimum.accumulate(extended_lcp)
        if len(induced):
            keys = induced["key"]
            next_lcp = np.append(extended_lcp[1:], np.int16(self._depth))
            range_min = _lag(np.minimum.reduceat(next_lcp, source_indices), 0)
            induced["common"] = np.where(
                keys == _lag(keys, -1), range_min, prefix_min[source_indices]
            )
            induced["tail"] = np.minimum.accumulate(next_lcp[::-1])[::-1][
                source_indices
            ]
            induced["origin"] = self._n_batches
            run_lengths = induced["repeats"] * (keys == popped["key"][source_indices])
            induced["repeats"] = np.minimum(run_lengths + 1, self._depth)
        self._add_batch(prefix_min[-1])

    def settle(self, popped: np.ndarray) -> None:
        """Finalize ``common`` now that each record's predecessor in sort order is known."""
        current = {name: popped[name].copy() for name in self._last}
        previous = {
            name: _lag(current[name], last) for name, last in self._last.items()
        }
        self._last = {name: values[-1] for name, values in current.items()}
        # Neighbours with different keys can share only a run of their first symbol.
        same_key = current["key"] == previous["key"]
        same_symbol = current["key"] ^ previous["key"] == 1
        run_lcp = np.minimum(current["repeats"], previous["repeats"]) * same_symbol
        lcp = np.where(same_key, popped["common"], run_lcp)
        (cross_batch,) = (
            same_key & (current["origin"] != previous["origin"])
        ).nonzero()
        if len(cross_batch):
            range_min = self._between(
                previous["origin"][cross_batch], current["origin"][cross_batch]
            )
            lcp[cross_batch] = np.minimum(
                np.minimum(previous["tail"][cross_batch], range_min), lcp[cross_batch]
            )
        popped["common"], popped["origin"] = lcp, 0

    def settle_laps(
        self,
        records: np.ndarray,
        steps: np.ndarray,
        source_indices: np.ndarray,
        n_finalized: int,
    ) -> None:
        """Finalize the records added by run expansion, where each step adds one to the LCP.

        LCP values are laid out as if no run ever ended, then the minimum is taken over each gap.
        """
        base_lcp = records["common"][:n_finalized].astype(np.int64)
        last = self._last
        (range_min,) = self._between(
            np.array([last["origin"]]), np.array([self._n_batches])
        )
        base_lcp[0] = min(base_lcp[0], last["tail"] - 1, range_min - 1)
        flat_indices = steps * n_finalized + source_indices
        dense_lcp = np.add.outer(np.arange(steps[-1] + 1), base_lcp).ravel()[
            : flat_indices[-1] + 1
        ]
        lcp = np.minimum.reduceat(dense_lcp, flat_indices[n_finalized - 1 : -1] + 1)
        records["common"][n_finalized:] = np.minimum(lcp, self._depth)
        records["repeats"] = np.minimum(records["repeats"] + steps, self._depth)
        last.update(origin=self._n_batches, repeats=records["repeats"][-1])

    def _between(
        self, start_batches: np.ndarray, end_batches: np.ndarray
    ) -> np.ndarray:
        """Return the minimum over the batches strictly between each start and end batch."""
        gaps = end_batches - start_batches - 1
        level = np.frexp(gaps | 1)[1] - 1
        left_end = start_batches + np.minimum(1 << level, gaps)
        minima = self._least[left_end, level], self._least[end_batches - 1, level]
        return np.where(gaps, np.minimum(*minima), self._depth)

    def _add_batch(self, min_lcp: int) -> None:
        batch_index, row = self._n_batches, [int(min_lcp)]
        if batch_index == len(self._least):
            self._least = np.pad(self._least, ((0, batch_index), (0, 1)))
        for level in range((batch_index + 1).bit_length() - 1):
            row.append(
                min(row[-1], self._least.item(batch_index - (1 << level), level))
            )
        self._least[batch_index, : len(row)] = row
        self._n_batches += 1


_Tracker = _LmsNameTracker | _LcpTracker
