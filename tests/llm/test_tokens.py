"""Test tokenization against reference libraries, and token files with write/read round trips."""

from __future__ import annotations

import hashlib
import random
import zlib
from functools import cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, prose, rows, table
from tickloom.llm import bpe, queries
from tickloom.llm.chunks import SPLIT_PATTERN, encode_by_chunks, resolve_tokenizer_path
from tickloom.llm.seekable import CorruptFile, FrameReader
from tickloom.llm.token_files import ShardLayout, read_tokens, write_tokens

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "it's 'tis we'll  've I'M x's.'s 1's",
    "a  \n\n b   c　\n\x85 d\x1c e   f   ",
    "<|endoftext|> naïve é è, 3.14%!!  ",
    "a" * 5001,
]

# Shared across Hypothesis examples, just as a worker's cache is shared across its tasks.
CHUNK_CACHE: dict = {}


@cache
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))


@cache
def library_encoding() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "x", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


def encode_with_reference_tokenizer(
    texts: list[str | None], tokenizer_name: str
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def collect_token_ids(df) -> list[list[int]]:
    return [np.frombuffer(row["ids"], "<u4").tolist() for row in rows(df, "start")]


def test_pre_tokenization_matches_tiktoken_for_all_code_points():
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    byte_ranks = {bytes([n]): n for n in range(256)}
    is_single_pre_token = bpe._compile_pinned_pattern().fullmatch
    for pattern, example in (
        (r"\p{L}+", "a"),
        (r"\p{N}+", "1"),
        (r"[^\s\p{L}\p{N}]+", "!"),
    ):
        # tiktoken drops any characters that its pattern doesn't match.
        encoding = tiktoken.Encoding(
            "x", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matching_chars = {
            character
            for character in all_chars
            if is_single_pre_token(example + character)
        }
        assert matching_chars == set(
            encoding.decode(encoding.encode_ordinary(all_chars))
        )
    text = "a\u0558's 1\U00011de0'll"
    assert bpe.BpeEncoder(ranks()).encode_all([text])[
        0
    ].tolist() == library_encoding().encode(text)


def test_rank_queue_pop_order_matches_heapq():
    rng = random.Random(0)
    queue = bpe.RankQueue(300_000)
    heap = [(299_999, 0)]
    queue.push(*heap[0])
    for count, popped in enumerate(queue.drain()):
        assert popped == heappop(heap)
        for _ in range(3 if count < 2000 else 0):
            entry = (rng.randrange(rng.choice([70, 300_000])), rng.randrange(50))
            queue.push(*entry)
            heappush(heap, entry)
    assert not heap


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ast'l1.! \n\t\x1c\x85\xa0  éè漢😀", max_size=30), min_size=1))
def test_chunked_encoding_matches_whole_text_encoding(texts):
    ids, offsets = encode_by_chunks(
        pa.array(texts), bpe.BpeEncoder(ranks()).encode_all, CHUNK_CACHE
    )
    expected = [library_encoding().encode_ordinary(text) for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_encodes_and_decodes_edge_case_texts(spark):
    texts = [*TOKENIZER_EDGE_CASES, prose(1, 4000).replace(" ", "")]
    encoded_df = documents(spark, texts).withColumn("ids", bpe.encode(ranks()))
    actual = rows(encoded_df.withColumn("decoded", bpe.decode(ranks())))
    assert [row["ids"] for row in actual] == [
        library_encoding().encode(t or "") for t in texts
    ]
    assert [row["decoded"].decode() for row in actual] == [text or "" for text in texts]


def test_very_long_pre_token_round_trips():
    pre_token = prose(1, 40_000).replace(" ", "").encode()
    tokens_by_id = {v: k for k, v in ranks().items()}
    ids = bpe.BpeEncoder(ranks()).merge(pre_token)
    assert (
        b"".join(map(tokens_by_id.get, ids)) == pre_token
        and len(ids) < len(pre_token) / 2
    )


def test_decode_rejects_unknown_token_ids(spark):
    df = spark.createDataFrame([(0, None), (1, [10**6])], "doc_id long, ids array<int>")
    assert column(
        df.filter("doc_id = 0").withColumn("x", bpe.decode(ranks())), "x"
    ) == [b""]
    with pytest.raises(Exception, match="out of bounds"):
        df.select(bpe.decode(ranks())).collect()


def test_round_trip_report(spark, small_tables):
    report = rows(queries.token_round_trip(spark, small_tables))
    for row, document in zip(report, table(small_tables, "documents"), strict=True):
        ids = library_encoding().encode_ordinary(document["text"])
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(document["text"].encode()).hexdigest()
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_match_reference_tokenizer_in_doc_id_order(spark, tmp_path, name):
    texts = [
        *TOKENIZER_EDGE_CASES,
        *(prose(n, 3 * n) for n in range(40)),
        "twice",
        "twice",
        "last",
    ]
    doc_ids = [*range(-3, len(texts) - 6), 99, 99, None]
    df = documents(spark, texts[::-1], doc_ids[::-1])
    write_tokens(
        df, str(tmp_path), resolve_tokenizer_path(name), 2, ShardLayout(200, 1500)
    )
    stored_df = read_tokens(spark, str(tmp_path))
    expected = encode_with_reference_tokenizer(texts, name)
    assert collect_token_ids(stored_df) == expected
    starts = np.cumsum([0, *map(len, expected)])
    assert [(row["doc_id"], row["start"]) for row in rows(stored_df, "start")] == [
        *zip(doc_ids, starts)
    ]
    assert len(list(tmp_path.glob("shards/*"))) > 3


def test_write_handles_very_long_text_and_column_name_collisions(spark, tmp_path):
    texts = [prose(1, 150_000), None]
    name = queries.TRAINING_TOKENIZER
    df = documents(
        spark, texts, **dict.fromkeys(["shard", "start", "n_tokens"], ["x", "y"])
    )
    write_tokens(df, str(tmp_path), resolve_tokenizer_path(name), 2)
    assert collect_token_ids(
        read_tokens(spark, str(tmp_path))
    ) == encode_with_reference_tokenizer(texts, name)


def test_reads_only_requested_frames_and_detects_corruption(spark, tmp_path):
    texts = [prose(n, 300) for n in range(12)]
    name = queries.TRAINING_TOKENIZER
    write_tokens(
        documents(spark, texts),
        str(tmp_path),
        resolve_tokenizer_path(name),
        2,
        ShardLayout(100),
    )
    first_shard = min(tmp_path.glob("shards/*"))
    expected = encode_with_reference_tokenizer(texts, name)
    with zstandard.open(first_shard) as reader:
        assert np.frombuffer(reader.read(20), "<u2").tolist() == expected[0][:10]

    # Simulate an orphaned file from a failed task and a bit flip in the first document's frame.
    Path(f"{first_shard}.zst").write_bytes(b"unfinished")
    content = bytearray(first_shard.read_bytes())
    content[200] ^= 1
    first_shard.write_bytes(content)
    requested_df = documents(spark, [""] * 5, [1, 3, 3, 11, 500])
    assert collect_token_ids(read_tokens(spark, str(tmp_path), requested_df)) == [
        expected[n] for n in (1, 3, 11)
    ]
    with pytest.raises(Exception, match="CorruptFile: frame 0"):
        read_tokens(spark, str(tmp_path)).collect()
    with pytest.raises(CorruptFile, match="seek table"):
        FrameReader(pa.BufferReader(content[:-1]))


def test_write_fails_fast_on_unsupported_filesystem(spark):
    with pytest.raises(ValueError, match="can't reach madeup://tokens"):
        write_tokens(documents(spark, ["a"]), "madeup://tokens", "unread.json", 2)


def test_empty_input_round_trips(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    write_tokens(documents(spark, [], shard=[]), str(tmp_path), tokenizer_path, 2)
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_stored_tokens_report(spark, small_tables):
    texts = [row["text"] for row in table(small_tables, "documents")]
    expected = encode_with_reference_tokenizer(texts, queries.TRAINING_TOKENIZER)
    start = 0
    for row, ids in zip(
        rows(queries.stored_tokens(spark, small_tables)), expected, strict=True
    ):
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            start,
            len(ids),
            checksum,
        )
        start += len(ids)
