"""Compressed token id storage with cheap random access to individual documents.

A folder contains ``shards/*.zst`` in the seekable Zstandard format. Each frame stores whole
documents as little-endian unsigned ids, and a shard's last frame is a footer listing its documents,
so shards are self-contained. Two Parquet tables describe the dataset: ``index`` maps each document
to its shard, and ``manifest`` records each shard's global token offset.

Each task attempt writes its own files, which only become part of the dataset when Spark commits
the index. Orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import json
import uuid
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.chunks import TokenIds, encode_by_chunks, create_worker_cache
from tickloom.llm.frames import configure_arrow_batch_size, to_utf8_bytes
from tickloom.llm.seekable import FrameReader, FrameWriter
from tickloom.llm.texts import cut, sizes_to_offsets, iter_chunk_slices, run_offsets
from tickloom.operators.frames import get_shuffle_partitions

# A document's id and its token ids.
EncodedDocument = tuple[int | None, np.ndarray]

# Each chunk is matched against the entire cache; for small chunks that would cost more than encoding.
_CHUNK_BYTES = 4 << 20

# The tokenizer holds far more than the ids for each call, so keep batches small to limit memory.
_TEXTS_PER_CALL = 512

_INDEX_SCHEMA = "doc_id long, n_tokens long, shard string"
_MANIFEST_SCHEMA = "shard string, n_documents long, n_tokens long, start long"


@dataclass(frozen=True)
class ShardLayout:
    """Target token counts. A frame or shard is closed after the document that reaches its target."""

    frame_tokens: int = 1 << 15
    shard_tokens: int = 1 << 26


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize documents using a ``tokenizers`` file and write them in ascending ``doc_id`` order.

    ``folder`` must be an unused absolute path or URI accessible to both Spark and PyArrow.
    ``eos_id`` is appended to every document and is the only token of a null or empty text. Special
    token strings are encoded as plain text. Rows with the same id are ordered by text hash, and
    null ids sort last. Long texts are never split or truncated, other columns are ignored, and an
    empty input produces no shards.
    """
    try:
        FileSystem.from_uri(folder)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"shards are written by PyArrow, which can't reach {folder}"
        ) from error
    configure_arrow_batch_size()
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    cache = create_worker_cache()
    texts = documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    )
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(f"{folder}/shards")
        encoded_docs = _encode_documents(batches, tokenizer_json, eos_id, cache.value)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for shard_number, first_doc in enumerate(encoded_docs):
            fs.create_dir(root)
            shard_name = f"{partition_id:09d}-{shard_number:06d}-{attempt_id}.zst"
            with fs.open_output_stream(
                f"{root}/{shard_name}", compression=None
            ) as stream:
                doc_index = _write_shard(
                    FrameWriter(stream), chain([first_doc], encoded_docs), layout
                )
            yield doc_index.append_column(
                "shard", pa.repeat(shard_name, len(doc_index))
            )

    partitioned = texts.repartitionByRange(get_shuffle_partitions(texts), *sort_keys)
    partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")

    index = documents.sparkSession.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    shards = index.groupBy("shard").agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read stored documents, optionally only those whose ``doc_id`` appears in ``doc_ids``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers. Only frames containing a requested document are fetched.
    A frame checksum mismatch raises an error.
    """
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    if doc_ids is not None:
        index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
        matched = index.join(doc_ids.select("doc_id"), "doc_id", "semi")
        doc_ids_by_shard = matched.groupBy("shard").agg(
            F.collect_set("doc_id").alias("wanted")
        )
        shards = shards.join(doc_ids_by_shard, "shard")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(f"{folder}/shards")
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{shard['shard']}") as file:
                yield from _read_shard(
                    FrameReader(file), shard["start"], shard.get("wanted")
                )

    partitioned = shards.repartition(get_shuffle_partitions(shards))
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, eos_id: int, cache: dict
) -> Iterator[EncodedDocument]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = _build_encoder(tokenizer, json.loads(tokenizer_json), cache)
    id_dtype = (
        "<u2" if max(tokenizer.get_vocab_size(), eos_id + 1) <= 1 << 16 else "<u4"
    )
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            ids, offsets = encoder(batch["text"][rows])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(id_dtype)
            split_points = (offsets + np.arange(len(offsets)))[1:-1]
            yield from zip(
                batch["doc_id"][rows].to_pylist(), np.split(ids_with_eos, split_points)
            )


def _build_encoder(
    tokenizer: Tokenizer, config: dict, cache: dict
) -> Callable[[pa.Array], TokenIds]:
    """Return a cached per-word encoder if that gives identical ids, otherwise a per-text encoder."""

    def encode_texts(texts: list[str]) -> TokenIds:
        ids = array("i")
        sizes = np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            np.add.at(sizes[start:], np.array(encoding.word_ids, np.intp), 1)
        return np.array(ids, np.int32), sizes_to_offsets(sizes)

    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_non_special_tokens = not all(
        token["special"] for token in config["added_tokens"]
    )
    if uses_byte_level_regex and not modifies_text and not has_non_special_tokens:
        return lambda texts: encode_by_chunks(texts, encode_texts, cache)
    return lambda texts: encode_texts(texts.cast(pa.string()).to_pylist())


def _write_shard(
    writer: FrameWriter, encoded_docs: Iterator[EncodedDocument], layout: ShardLayout
) -> pa.RecordBatch:
    """Write documents until the shard is full and return its document index."""
    doc_ids = []
    sizes = []
    frame = bytearray()
    n_tokens = 0
    for doc_id, ids in encoded_docs:
        if len(frame) >= layout.frame_tokens * ids.itemsize:
            writer.write(frame)
            frame.clear()
        frame += ids.tobytes()
        doc_ids.append(doc_id)
        sizes.append(len(ids))
        n_tokens += len(ids)
        if n_tokens >= layout.shard_tokens:
            break
    writer.write(frame)

    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "n_tokens": pa.array(sizes, pa.int64()),
    }
    doc_index = pa.record_batch(columns, metadata={"ids": ids.dtype.str})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, doc_index.schema) as stream:
        stream.write_batch(doc_index)
    writer.write(sink.getvalue().to_pybytes())
    writer.finish()
    return doc_index


def _read_shard(
    reader: FrameReader, start_offset: int, doc_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    doc_index = pa.ipc.open_stream(reader.read(len(reader) - 1)).read_next_batch()
    id_dtype = np.dtype(doc_index.schema.metadata[b"ids"].decode())
    offsets = sizes_to_offsets(doc_index["n_tokens"].to_numpy())
    frame_offsets = reader.offsets // id_dtype.itemsize
    selected_rows = np.arange(len(doc_index))
    if doc_ids is not None:
        selected_rows = np.flatnonzero(
            pc.is_in(doc_index["doc_id"], pa.array(doc_ids, pa.int64()))
        )
    frame_indices = np.searchsorted(frame_offsets, offsets[selected_rows], "right") - 1
    for start, stop in pairwise(run_offsets(frame_indices)):
        rows = selected_rows[start:stop]
        frame_index = frame_indices[start]
        ids = np.frombuffer(reader.read(frame_index), id_dtype).astype("<u4")
        doc_tokens = cut(
            ids, 4 * (offsets[rows[0] : rows[-1] + 2] - frame_offsets[frame_index])
        )
        yield pa.record_batch(
            {
                "doc_id": doc_index["doc_id"].take(rows),
                "start": start_offset + offsets[rows],
                "n_tokens": doc_index["n_tokens"].take(rows),
                "ids": doc_tokens.take(rows - rows[0]).cast(pa.binary()),
            }
        )
