"""Cached tokenization that encodes each distinct word once, for ``SPLIT_PATTERN`` tokenizers."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tickloom.llm.texts import ByteClass, cut, flatten, is_space

# The standard pre-tokenization pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The concatenated 32-bit token ids of several texts, and the offsets that delimit the texts.
TokenIds = tuple[np.ndarray, np.ndarray]

# Enough for about a million typical words.
_MAX_CACHE_BYTES = 48 << 20

_is_alphanumeric = ByteClass(rb"[0-9A-Za-z]")
_is_punctuation = ByteClass(rb"[!-/:-@\[-`{-~]")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_may_end_wide_space = ByteClass(rb"[\x80\x81\x9A\xC2]")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def create_worker_cache() -> Broadcast:
    """Broadcast an empty per-job cache, which each Python worker reuses across tasks.

    The cache is only an optimization: a restarted worker produces the same ids.
    """
    return SparkSession.active().sparkContext.broadcast({})


def encode_by_chunks(
    texts: pa.Array, encode_fn: Callable[[list[str]], TokenIds], cache: dict
) -> TokenIds:
    """Encode texts chunk by chunk, calling ``encode_fn`` only on chunks missing from ``cache``.

    A chunk ends where whitespace follows non-whitespace, or punctuation follows a letter or digit.
    No match of the split pattern crosses or looks past such a boundary, so encoding the chunks
    gives the same ids as encoding the whole text.
    """
    data, offsets = flatten(texts)
    boundaries = _find_chunk_boundaries(data, offsets)
    chunks = cut(data, boundaries).dictionary_encode()
    packed_ids, byte_offsets = flatten(
        _encode_with_cache(chunks.dictionary, encode_fn, cache).take(chunks.indices)
    )
    return (
        packed_ids.view(np.int32),
        byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
    )


def _encode_with_cache(
    chunks: pa.Array, encode_fn: Callable[[list[str]], TokenIds], cache: dict
) -> pa.Array:
    """Return the packed ids of distinct chunks. The cache is two arrays, cleared when full."""
    if not cache or cache["chunks"].nbytes + cache["ids"].nbytes > _MAX_CACHE_BYTES:
        cache.update(chunks=chunks[:0], ids=chunks[:0])
    input_indices = pc.index_in(cache["chunks"], chunks).fill_null(-1).to_numpy()
    cache_indices = np.full(len(chunks), -1)
    hit_indices = np.flatnonzero(input_indices >= 0)
    cache_indices[input_indices[hit_indices]] = hit_indices

    uncached_chunks = chunks.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(input_indices) + np.arange(
        len(uncached_chunks)
    )
    ids, offsets = encode_fn(
        uncached_chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    )
    cache.update(
        chunks=pa.concat_arrays([cache["chunks"], uncached_chunks]),
        ids=pa.concat_arrays([cache["ids"], cut(ids, 4 * offsets)]),
    )
    return cache["ids"].take(cache_indices)


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    space_mask = is_space(data)
    maybe_space_mask = space_mask.copy()
    maybe_space_mask[1:] |= (data[1:] >= 0x80) & _may_end_wide_space(data[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~maybe_space_mask[:-1]
    is_boundary[1:-1] |= _is_punctuation(data[1:]) & _is_alphanumeric(data[:-1])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
