"""NumPy and Arrow helpers for processing batches of UTF-8 text inside Python tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Processing takes tens of bytes of memory per byte of text, so Arrow batches are split into chunks.
CHUNK_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class ByteClass:
    """A callable that returns a boolean mask of the bytes matching a single-byte regex."""

    def __init__(self, pattern: bytes) -> None:
        self._table = bytes(
            bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)
        )

    def __call__(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._table), np.bool_)


is_space = ByteClass(rb"[\x20\x09-\x0D]")


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets. Inverse of :func:`flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``chunk_bytes``. A longer text gets its own slice.

    Workers are reused across tasks, so unused Arrow memory is released to the OS at the end.
    """
    _, offsets = flatten(texts)
    start = 0
    while start < len(texts):
        budget_stop = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        )
        stop = max(budget_stop, start + 1)
        yield slice(start, stop)
        start = stop
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets: their prefix sums, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the offset range that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values within each offset range."""
    sums = np.add.reduceat(np.append(values, False), offsets[:-1], dtype=np.int64)
    return np.where(np.diff(offsets) > 0, sums, 0)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per offset range."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(dict(fields)).to_struct_array()


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    np.not_equal(keys[0][1:], keys[0][:-1], out=is_boundary[1:-1])
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = hashes * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into a single hash."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for shift in range(1, width):
        combined = mix_hashes(combined) + hashes[shift : shift + n_windows]
    return combined


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of each ``width``-element window that fits within one offset range."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(width, len(ends) + width) <= ends)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch: text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``.

    Codes index into ``vocabulary``, so string operations only run once per distinct word.
    """

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> TokenizedTexts:
    """Split each flattened text into words, the maximal runs of bytes where ``word_mask`` is true."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    gaps_and_words = cut(data, np.append(0, np.column_stack([starts, ends])))
    words = gaps_and_words.take(
        np.arange(1, len(gaps_and_words), 2)
    ).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(), np.searchsorted(starts, offsets), words.dictionary
    )
