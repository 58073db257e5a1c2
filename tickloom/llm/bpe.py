"""Byte-level byte-pair encoding (BPE) from a rank table, near-linear in the pre-token length.

Within a pre-token, the adjacent pair whose concatenated bytes have the lowest rank is merged first,
with ties going to the leftmost pair. A token's id is its rank.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.chunks import (
    SPLIT_PATTERN,
    TokenIds,
    encode_by_chunks,
    create_worker_cache,
)
from tickloom.llm.frames import text_udf, to_utf8_bytes
from tickloom.llm.texts import (
    cut,
    flatten,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
)

Ranks = Mapping[bytes, int]

# Letters and numbers assigned after Unicode 16. The reference encoders for rank files use that
# version, so they split these code points like punctuation.
_NEWER_CODE_POINTS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(ranks: Ranks, text_col: str = "text") -> Column:
    """Encode a text column as token ids, without special tokens. Null or empty text gives no ids.

    Texts and pre-tokens are never truncated. The result does not depend on other rows or columns.
    """
    return text_udf(_make_encoder(ranks), "array<int>")(to_utf8_bytes(text_col))


def decode(ranks: Ranks, ids_col: str = "ids") -> Column:
    """Decode token ids to bytes. A null list gives empty bytes; an unknown id raises an error."""
    return F.arrow_udf(_make_decoder(ranks), "binary")(ids_col)


def encode_and_decode(ranks: Ranks, text_col: str = "text") -> Column:
    """Return a struct of ``ids`` and ``decoded`` bytes, for a round-trip check in one UDF pass."""
    encode_batch = _make_encoder(ranks)
    decode_batch = _make_decoder(ranks)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts)
        return to_struct_array({"ids": ids, "decoded": decode_batch(ids)})

    return text_udf(round_trip, "ids array<int>, decoded binary")(
        to_utf8_bytes(text_col)
    )


def _make_encoder(ranks: Ranks) -> Callable[[pa.Array], pa.Array]:
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for every single byte")
    encoder = BpeEncoder(ranks)
    cache = create_worker_cache()

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = encode_by_chunks(texts, encoder.encode_all, cache.value)
        return to_list_array(offsets, ids)

    return encode_batch


def _make_decoder(ranks: Ranks) -> Callable[[pa.Array], pa.Array]:
    token_by_rank = {rank: token for token, rank in ranks.items()}
    vocabulary = pa.array(
        map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        tokens = vocabulary.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, token_offsets = flatten(tokens)
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        return cut(data, token_offsets[sizes_to_offsets(sizes)]).cast(pa.binary())

    return decode_batch


def _compile_pinned_pattern() -> regex.Pattern:
    """Compile the split pattern with its letter and number classes pinned to Unicode 16."""
    newer_chars = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
    )
    pinned_pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{newer_chars}]]", SPLIT_PATTERN
    )
    return regex.compile(pinned_pattern, regex.VERSION1)


class RankQueue:
    """A priority queue of positions ordered by merge rank, leftmost first within a rank.

    Each rank has a bucket of positions, and a hierarchical bitmap marks the non-empty buckets. Each
    64-bit word has one bit on the next level, so the lowest rank costs a find-first-set per level.
    """

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._levels = [[0] * -(-n_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
            return
        self._buckets[rank] = [position]
        for words in self._levels:
            words[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop ``(rank, position)`` pairs until empty, including those pushed during iteration."""
        buckets, levels = self._buckets, self._levels
        while buckets:
            rank = 0
            for words in reversed(levels):
                word = words[rank]
                rank = (rank << 6) + (word & -word).bit_length() - 1
            position = heappop(buckets[rank])
            if not buckets[rank]:
                del buckets[rank]
                bit = rank
                for words in levels:
                    words[bit >> 6] ^= 1 << (bit & 63)
                    bit >>= 6
                    if words[bit]:
                        break
            yield rank, position


class BpeEncoder:
    """Encodes text as token ids using a rank table."""

    def __init__(self, ranks: Ranks) -> None:
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)

    def encode_all(self, texts: list[str]) -> TokenIds:
        """Split each text into pre-tokens and apply BPE merges to each one."""
        default_pattern = regex.compile(SPLIT_PATTERN)
        pinned_pattern = _compile_pinned_pattern()
        ids, offsets = array("i"), [0]
        for text in texts:
            for pre_token in (
                default_pattern if text.isascii() else pinned_pattern
            ).findall(text):
                ids.extend(self.merge(pre_token.encode()))
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)

    def merge(self, pre_token: bytes) -> list[int]:
        """Return the ids of one pre-token. Its parts form a linked list indexed by start offset."""
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(pre_token)
        if (token_id := get_rank(pre_token)) is not None:
            return [token_id]
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        # The rank of each part merged with the next. Queue entries that don't match it are stale.
        pair_ranks: list[int | None] = [None] * size

        def enqueue_pair(start: int) -> None:
            end = next_start[next_start[start]]
            pair_ranks[start] = rank = (
                get_rank(pre_token[start:end]) if end <= size else None
            )
            if rank is not None:
                push(rank, start)

        for start in range(size - 1):
            enqueue_pair(start)
        for rank, start in self._queue.drain():
            if pair_ranks[start] == rank:
                right_start = next_start[start]
                next_start[start], pair_ranks[right_start] = (
                    next_start[right_start],
                    None,
                )
                prev_start[next_start[start]] = start
                enqueue_pair(start)
                if start:
                    enqueue_pair(prev_start[start])

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(pre_token[start : next_start[start]]))
            start = next_start[start]
        return ids
