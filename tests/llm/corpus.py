"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ke ri so mu tan pel gor vi zé ñu qua dro fen".split()

# Null, empty, whitespace-only, control-character, non-ASCII and very short inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "\t\x0b\x0c\r",
    "\x00",
    "é",
    "漢字 😀 x",
    "1 2 3",
]


def words(seed: int, count: int) -> list[str]:
    """Generate random nonsense words. Different seeds share no long n-grams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(count)]


def prose(seed: int, count: int = 80) -> str:
    return " ".join(words(seed, count))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    /,
    **extra_cols: Sequence[str | None],
) -> DataFrame:
    """Build a documents DataFrame with optional extra string columns. Default ids start at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    columns |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_cols}.items()
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def rows(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect all rows sorted by ``sort_cols`` (default ``doc_id``), with nulls last."""
    sort_keys = [(name, "ascending") for name in sort_cols or ["doc_id"]]
    return df.toArrow().sort_by(sort_keys).to_pylist()


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in rows(df)]


def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table and return its rows sorted by the first column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
