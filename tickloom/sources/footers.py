"""Read schemas and row counts from Parquet footers in bulk through Spark's file systems.

Only footer bytes are sent to Python, and tasks never open paths directly, so this works on any
storage Spark can read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.operators.frames import empty_dataframe
from tickloom.sources.files import FileSystem, map_paths_concurrently, literal
from tickloom.sources.listing import FileListing, read_binary_files

# Tasks can only fetch entire files. Above this size, the driver reads just the footer instead.
MAX_FETCHED_BYTES = 32 << 20

# A Parquet file ends with its footer, a 4-byte footer length and the 4-byte magic number.
_MAGIC, _TRAILER_BYTES = b"PAR1", 8

_COLUMN_TYPE = pa.struct({"name": pa.string(), "type": pa.string()})
_FILE_METADATA_SCHEMA = pa.schema(
    {"file": pa.string(), "columns": pa.list_(_COLUMN_TYPE), "n_rows": pa.int64()}
)


def read_file_metadata(listing: FileListing) -> DataFrame:
    """Return ``file, columns, n_rows`` for each ``wanted`` file. Fail on invalid Parquet files."""
    spark = listing.files.sparkSession
    is_large = F.col("length") > MAX_FETCHED_BYTES
    fs = FileSystem(spark, listing.root)
    schema = from_arrow_schema(_FILE_METADATA_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_parse_footers(zip(*batch.to_pydict().values())) for batch in batches)

    def read_footer(entry: Row) -> tuple[str, bytes]:
        trailer = fs.read_bytes(entry.file, entry.length - _TRAILER_BYTES)
        footer_size = (
            int.from_bytes(trailer[:4], "little") if trailer.endswith(_MAGIC) else 0
        )
        return entry.file, fs.read_bytes(
            entry.file, entry.length - _TRAILER_BYTES - footer_size
        )

    metadata_df = empty_dataframe(spark, schema)
    if (
        large_files := listing.files.where(F.col("wanted") & is_large)
        .select("file", "length")
        .collect()
    ):
        metadata_df = spark.createDataFrame(
            pa.table(_parse_footers(map_paths_concurrently(read_footer, large_files)))
        )
    for small_files in listing.with_columns(
        wanted=F.col("wanted") & ~is_large
    ).paths_by(F.lit("small")):
        footers = read_binary_files(
            spark, list(map(literal, small_files.paths))
        ).select("file", _extract_footer())
        metadata_df = metadata_df.union(footers.mapInArrow(parse_batches, schema))
    return metadata_df


def _extract_footer() -> Column:
    size_bytes = F.concat(
        *(F.substring("content", -offset, 1) for offset in range(5, _TRAILER_BYTES + 1))
    )
    size = F.conv(F.hex(size_bytes), 16, 10).try_cast("int") + _TRAILER_BYTES
    return F.when(
        F.substring("content", -4, 4) == _MAGIC, F.substring("content", -size, size)
    )


def _parse_footers(footers: Iterable[tuple[str, bytes | None]]) -> pa.RecordBatch:
    def parse_footer(file: str, footer: bytes | None) -> dict:
        try:
            metadata = pq.read_metadata(pa.BufferReader(_MAGIC + (footer or b"")))
        except (pa.ArrowInvalid, OSError):
            raise ValueError(f"{file} is not a whole Parquet file") from None
        columns = [
            (c.path, f"{c.physical_type} {c.logical_type}") for c in metadata.schema
        ]
        return {"file": file, "columns": columns, "n_rows": metadata.num_rows}

    return pa.RecordBatch.from_pylist(
        [parse_footer(*pair) for pair in footers], _FILE_METADATA_SCHEMA
    )
