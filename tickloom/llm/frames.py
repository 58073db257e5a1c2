"""DataFrame helpers for deriving columns from documents and joining results back to them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.texts import CHUNK_BYTES, iter_chunk_slices
from tickloom.sources.workspace import materialize

# Join key that links a result to its source row.
ROW_KEY = ("row_id", "row_hash")

# At a few numbers per entry, this limit keeps a broadcast within tens of megabytes.
MAX_BROADCAST_ENTRIES = 400_000

_SKETCH_ERROR = 1e-4

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Spark's default suits narrow rows. With whole documents, each task holds several copies of a
    batch off-heap, each tens of megabytes in size.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)


def to_utf8_bytes(name: str = "text") -> Column:
    """Convert a column to valid UTF-8 bytes. Null becomes empty and malformed sequences U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).cast(
        "binary"
    )


def row_key_columns(*extra_cols: str) -> dict[str, Column]:
    """Return the ``ROW_KEY`` columns, which include a text hash in case IDs are null or repeat."""
    return {
        "row_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)),
        "row_hash": F.xxhash64("text", *extra_cols),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in a ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Use this when ``func`` references a large value inside a higher-order array function. Spark
    would otherwise recompute or copy it for each element, which is quadratic in the text length.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to the bytes of texts, one chunk at a time."""
    configure_arrow_batch_size()

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(texts[chunk])
            for texts in batches
            for chunk in iter_chunk_slices(texts)
        )

    return apply_in_chunks


def flat_map_texts(
    frame: DataFrame,
    key: Mapping[str, Column],
    kernel: Callable[
        [pa.Array], tuple[np.ndarray, Mapping[str, np.ndarray | pa.Array]]
    ],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each text to zero or more rows, each with the text's ``key`` and the ``schema`` columns.

    ``kernel`` takes a chunk of texts and returns the index of each output row's source text, along
    with the output columns. A binary ``text`` column is passed to it unchanged.
    """
    configure_arrow_batch_size()
    key_names = list(key)
    is_binary = ("text", "binary") in frame.dtypes
    keyed = frame.select(
        *alias_columns(key), "text" if is_binary else to_utf8_bytes().alias("text")
    )

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], chunk_bytes):
                text_indices, columns = kernel(batch["text"][chunk])
                keys = {
                    name: batch[name][chunk].take(text_indices) for name in key_names
                }
                yield pa.record_batch({**keys, **columns})

    return keyed.mapInArrow(
        flat_map_batches, f"{keyed.drop('text').schema.toDDL()}, {schema}"
    )


def append_struct_fields(frame: DataFrame, record: Column) -> DataFrame:
    """Append the fields of an expensive struct. ``explode`` stops Spark from recomputing it."""
    temp_name = unused_column_name(frame)
    with_struct = frame.withColumn(temp_name, F.explode(F.array(record)))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_results(
    frame: DataFrame, results: DataFrame, key: Mapping[str, Column]
) -> DataFrame:
    """Left-join the non-key columns of ``results``, which must have at most one row per ``key``.

    The key is computed before the join, so a text that is only needed for its hash isn't shuffled.
    """
    key_name = unused_column_name(frame)
    keyed = frame.withColumn(key_name, F.struct(*alias_columns(key)))
    result_name = unused_column_name(keyed)
    result_struct = F.col(result_name)
    join_conditions = [F.col(key_name)[field] == result_struct[field] for field in key]
    joined = keyed.join(
        results.select(F.struct("*").alias(result_name)), join_conditions, "left"
    )
    result_columns = {
        field: result_struct[field] for field in results.columns if field not in key
    }
    return joined.withColumns(result_columns).drop(key_name, result_name)


def broadcast_if_small(
    table: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Materialize a narrow table for a join, and add a broadcast hint if it is small enough.

    ``entries_per_row`` gives the size of rows that hold an array. A larger table is shuffled; since
    it is no longer an aggregate, adaptive query execution can split the other side's skewed keys.
    """
    table = materialize(table)
    (n_entries,) = table.agg(
        F.count("*") if entries_per_row is None else F.sum(entries_per_row + 1)
    ).first()
    return F.broadcast(table) if (n_entries or 0) <= MAX_BROADCAST_ENTRIES else table


def take_smallest_rows(table: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest values of a numeric column, in sorted order.

    A plain limit would send that many rows from every task to a single one. Filtering first on an
    approximate quantile, padded for the sketch's error, leaves only slightly more rows than needed.
    """
    table = materialize(table)
    quantile = min(max_rows / max(table.count(), 1) + 2 * _SKETCH_ERROR, 1.0)
    bounds = table.approxQuantile(column, [quantile], _SKETCH_ERROR)
    return (
        table.filter(F.col(column) <= max(bounds, default=0))
        .orderBy(column)
        .limit(max_rows)
    )


def hash_sample(frame: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by smallest hash, appending the hash as ``draw``.

    The sample doesn't depend on partitioning, and only hashes are sorted, never texts.
    """
    hashed = frame.withColumn("draw", F.xxhash64(*frame.columns))
    smallest_hashes = take_smallest_rows(
        hashed.select("draw").distinct(), "draw", max_rows
    )
    (max_hash,) = smallest_hashes.agg(F.max("draw")).first()
    return hashed.filter(F.col("draw") <= F.lit(max_hash).cast("long")).distinct()


def unused_column_name(frame: DataFrame) -> str:
    """Return a column name that doesn't collide with any in ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    name = "_spare"
    while name in existing_names:
        name += "_"
    return name
