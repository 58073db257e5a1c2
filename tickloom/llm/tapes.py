"""Spill storage for records that exceed task memory: appended to a shared folder, read in blocks."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from operator import itemgetter

import numpy as np
from numpy.typing import ArrayLike, DTypeLike
from pyarrow.fs import FileSystem

from tickloom.llm.texts import run_offsets

_PAGE_BYTES_PER_RECORD = 8

# A bucket's row range within one sorted run, and the index of its previous extent (-1 if none).
_EXTENT_DTYPE = [("start", np.int64), ("stop", np.int64), ("previous", np.int64)]


class SpillConfig:
    """The spill location and the number of records per in-memory ``block``.

    ``folder`` is a mounted path or a URI that PyArrow can write to. If unset, nothing is spilled.
    Storage is opened lazily on the first full page, so each task's copy gets its own files.
    """

    def __init__(self, folder: str | None = None, block: int = 1 << 15) -> None:
        self.folder = folder
        self.block = block
        self.page_bytes = _PAGE_BYTES_PER_RECORD * block
        self._pages = None
        self._n_pages = 0
        self._free = []

    def blocks(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]

    def write(self, data: memoryview) -> int:
        """Write a page, reusing a released slot if available, and return its page id."""
        if not self._pages:
            folder, page_bytes = self.folder, self.page_bytes
            self._pages = (
                _RemotePageStore(folder)
                if "://" in folder
                else _MountedPageStore(folder, page_bytes)
            )
        page_id = self._free.pop() if self._free else self._n_pages
        self._n_pages = max(self._n_pages, page_id + 1)
        self._pages.write(page_id, data)
        return page_id

    def read(self, page_id: int, offset: int, buffer: memoryview) -> None:
        self._pages.read(page_id, offset, buffer)

    def release(self, page_ids: Iterable[int | None]) -> None:
        self._free += [page_id for page_id in page_ids if page_id is not None]


class _MountedPageStore:
    """Stores pages in one anonymous temp file, which is removed even if the process is killed."""

    def __init__(self, folder: str, page_bytes: int) -> None:
        self._file = tempfile.TemporaryFile(dir=folder)
        self._page_bytes = page_bytes
        weakref.finalize(self, self._file.close)

    def write(self, page_id: int, data: memoryview) -> None:
        if os.pwrite(self._file.fileno(), data, page_id * self._page_bytes) < len(data):
            raise OSError("a page was written only in part")

    def read(self, page_id: int, offset: int, buffer: memoryview) -> None:
        if os.preadv(
            self._file.fileno(), [buffer], page_id * self._page_bytes + offset
        ) < len(buffer):
            raise OSError("a page was read only in part")


class _RemotePageStore:
    """Stores one file per page in a new folder, for filesystems without in-place updates."""

    def __init__(self, folder: str) -> None:
        self._files, self._folder = FileSystem.from_uri(
            f"{folder}/tape-{uuid.uuid4().hex}"
        )
        self._files.create_dir(self._folder)
        weakref.finalize(self, self._files.delete_dir, self._folder)

    def write(self, page_id: int, data: memoryview) -> None:
        with self._files.open_output_stream(f"{self._folder}/{page_id}") as file:
            file.write(data)

    def read(self, page_id: int, offset: int, buffer: memoryview) -> None:
        with self._files.open_input_file(f"{self._folder}/{page_id}") as file:
            buffer[:] = file.read_at(len(buffer), offset)


class SpillFile:
    """An append-only record file. When spilling, only the last, partial page stays in memory."""

    def __init__(
        self, dtype: DTypeLike, spill: SpillConfig, batches: Iterable[np.ndarray] = ()
    ) -> None:
        self.dtype, self.spill = np.dtype(dtype), spill
        self._pages = []
        self._rest = bytearray()
        self._spent = Counter()
        weakref.finalize(self, spill.release, self._pages)
        for batch in batches:
            self.append(batch)

    def __len__(self) -> int:
        return (
            len(self._pages) * self.spill.page_bytes + len(self._rest)
        ) // self.dtype.itemsize

    def append(self, records: np.ndarray) -> None:
        data = np.ascontiguousarray(records, self.dtype).view(np.uint8).data
        while self.spill.folder and len(data) >= (
            free_bytes := self.spill.page_bytes - len(self._rest)
        ):
            page = (
                memoryview(self._rest + data[:free_bytes])
                if self._rest
                else data[:free_bytes]
            )
            self._pages.append(self.spill.write(page))
            self._rest, data = bytearray(), data[free_bytes:]
        self._rest += data

    def read(self, *ranges: slice, once: bool = False) -> np.ndarray:
        """Read and concatenate the given row ranges. With ``once``, release fully consumed pages."""
        records = np.empty(sum(rows.stop - rows.start for rows in ranges), self.dtype)
        buffer = records.view(np.uint8).data
        itemsize = self.dtype.itemsize
        spilled_bytes = len(self._pages) * self.spill.page_bytes
        for rows in ranges:
            pos = rows.start * itemsize
            end = rows.stop * itemsize
            while pos < end:
                page_index, offset = divmod(pos, self.spill.page_bytes)
                size = min(end - pos, self.spill.page_bytes - offset)
                if page_index < len(self._pages):
                    self.spill.read(self._pages[page_index], offset, buffer[:size])
                else:
                    buffer[:size] = self._rest[
                        pos - spilled_bytes : pos - spilled_bytes + size
                    ]
                if once:
                    self._spend(page_index, size)
                pos, buffer = pos + size, buffer[size:]
        return records

    def _spend(self, page_index: int, n_bytes: int) -> None:
        self._spent[page_index] += n_bytes
        if self._spent[page_index] == self.spill.page_bytes and page_index < len(
            self._pages
        ):
            self.spill.release([self._pages[page_index]])
            self._pages[page_index] = None
            del self._spent[page_index]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.read, self.spill.blocks(len(self)))

    def backwards(self) -> Iterator[np.ndarray]:
        """Consume all records in reverse order, one block at a time."""
        for rows in reversed(self.spill.blocks(len(self))):
            yield self.read(rows, once=True).take(
                np.arange(rows.stop - rows.start)[::-1]
            )


class BucketQueues:
    """One FIFO queue per bucket id, all backed by a single spill file.

    Records are buffered in memory and flushed as runs sorted by bucket, so draining the buckets in
    ascending order reads each run once, sequentially. A bucket's extents form a linked list in a
    second spill file, so only one index per bucket is kept in memory.
    """

    def __init__(
        self,
        dtype: DTypeLike,
        spill: SpillConfig,
        bucket_fn: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        self._tape = SpillFile(dtype, spill)
        self._bucket_of = bucket_fn
        self._block = spill.block
        self._gathered = bytearray()
        self._extents = SpillFile(_EXTENT_DTYPE, spill)
        self._last_extent = {}

    def add(self, records: np.ndarray) -> None:
        self._gathered += records.view(np.uint8).data
        if len(self._gathered) >= self._block * records.itemsize:
            self._write_run()

    def drain(self, bucket: int) -> Iterator[np.ndarray]:
        """Consume a bucket's records in blocks, including any added during iteration."""
        while pending := self._claim(bucket):
            while pending:
                ranges, n_records = [], 0
                while pending and n_records < self._block:
                    ranges.append(pending.pop())
                    n_records += ranges[-1].stop - ranges[-1].start
                yield self._tape.read(*ranges, once=True)

    def take(self, bucket: int) -> np.ndarray:
        """Remove and return all of a bucket's records. The bucket must fit in memory."""
        return self._tape.read(*reversed(self._claim(bucket)), once=True)

    def _claim(self, bucket: int) -> list[slice]:
        """Empty a bucket and return the row ranges of its records, newest first."""
        self._write_run()
        ranges = []
        extent_index = self._last_extent.pop(bucket, -1)
        while extent_index >= 0:
            start, stop, extent_index = self._extents.read(
                slice(extent_index, extent_index + 1)
            ).item()
            ranges.append(slice(start, stop))
        return ranges

    def _write_run(self) -> None:
        if not self._gathered:
            return
        records, self._gathered = (
            np.frombuffer(self._gathered, self._tape.dtype),
            bytearray(),
        )
        buckets = self._bucket_of(records)
        order = stable_argsort(buckets)
        bucket_offsets = run_offsets(buckets[order])
        bucket_ids = buckets[order[bucket_offsets[:-1]]].tolist()
        bounds = bucket_offsets + len(self._tape)
        previous = [self._last_extent.get(bucket, -1) for bucket in bucket_ids]
        self._last_extent.update(zip(bucket_ids, count(len(self._extents))))
        extents = make_records(
            _EXTENT_DTYPE, start=bounds[:-1], stop=bounds[1:], previous=previous
        )
        self._extents.append(extents)
        batch_size = self._tape.spill.page_bytes // records.itemsize + 1
        for start in range(0, len(order), batch_size):
            self._tape.append(records.take(order[start : start + batch_size]))


def lookup_rows(
    table: SpillFile, requests: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the rows for each array of row indices, serving all requests in one table scan.

    The scan consumes the table so that its pages can be reused for the results.
    """

    def restore_order(response: np.ndarray) -> np.ndarray:
        order = np.empty(len(response), np.intp)
        order[response["place"]] = np.arange(len(response))
        return response["record"][order].view(table.dtype)

    responses, n_requests = _gather_requested_rows(table, requests)
    yield from map(restore_order, map(responses.take, range(n_requests)))


def _gather_requested_rows(
    table: SpillFile, requests: Iterable[np.ndarray]
) -> tuple[BucketQueues, int]:
    """Return the rows, bucketed by request and tagged with their position, and the request count."""
    spill = table.spill
    key_fields = [("request", np.int32), ("place", np.int32)]
    lookup_dtype = np.dtype([*key_fields, ("row", np.int64)])
    response_dtype = np.dtype([*key_fields, ("record", np.void, table.dtype.itemsize)])
    lookups = BucketQueues(
        lookup_dtype, spill, lambda batch: batch["row"] // spill.block
    )
    n_requests = 0
    for rows in requests:
        lookups.add(
            make_records(
                lookup_dtype, row=rows, request=n_requests, place=np.arange(len(rows))
            )
        )
        n_requests += 1
    responses = BucketQueues(response_dtype, spill, itemgetter("request"))
    for block_index, rows in enumerate(spill.blocks(len(table))):
        block = table.read(rows, once=True)
        for batch in lookups.drain(block_index):
            matched = block.view(response_dtype["record"]).take(
                batch["row"] - block_index * spill.block
            )
            responses.add(
                make_records(
                    response_dtype,
                    record=matched,
                    **{name: batch[name] for name, _ in key_fields},
                )
            )
    return responses, n_requests


def make_records(dtype: DTypeLike, **fields: ArrayLike) -> np.ndarray:
    """Build a structured array with the length of the first field. Omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes to avoid NumPy's field-by-field copy."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, downcasting so that small values use radix sort."""
    return values.astype(np.min_scalar_type(values.max(initial=0))).argsort(
        kind="stable"
    )
