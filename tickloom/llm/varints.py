"""Varint (LEB128) encoding of integer lists: 7 bits per byte, low bits first, plus a continuation bit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickloom.llm.texts import cut, flatten, sizes_to_offsets


def encode_varints(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode values as one byte string per offset range, or a single one if no offsets are given."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    remaining = values
    while len(positions):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return cut(data, byte_offsets[[0, -1] if offsets is None else offsets]).cast(
        pa.binary()
    )


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint byte strings into a flat array of values and the list offsets."""
    data, offsets = flatten(encoded)
    (ends,) = (data < 128).nonzero()
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, sizes.max(initial=0)):
        (pending,) = (sizes > offset_from_end).nonzero()
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 127
        )
    return values, np.searchsorted(ends, offsets)


def encode_deltas(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode non-empty lists of arbitrary 64-bit integers. A small delta takes one byte."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    # Zigzag encoding moves the sign to the lowest bit, so small negative deltas stay small.
    return encode_varints((deltas << 1 ^ deltas >> 63).view(np.uint64), offsets)


def decode_deltas(encoded: pa.Array) -> np.ndarray:
    """Decode the output of `encode_deltas` into a flat array of the original values."""
    zigzag, offsets = decode_varints(encoded)
    prefix_sums = sizes_to_offsets(
        (zigzag.view(np.uint64) >> 1).view(np.int64) ^ -(zigzag & 1)
    )
    return prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(np.diff(offsets))
