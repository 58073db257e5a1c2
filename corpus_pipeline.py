"""Turn raw documents into token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns and keep ``n_chars`` in sync with the text.
Stages accept nulls, very long texts, duplicate rows and extra columns of any name. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import find_leaks
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.quality_rules import apply_quality_rules
from tickloom.llm.queries import round_trip
from tickloom.llm.repeats import remove_repeats
from tickloom.session import build_session
from tickloom.sources.tables import Tables
from tickloom.sources.workspace import new_temp_path

# About fifty short words: long enough that a passage is unlikely to repeat by chance.
MIN_PASSAGE_BYTES = 250


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and drop documents that are null, short, repetitive or mostly stripped.

    Line frequencies are counted per ``source``; rows with a null source form their own group.
    """
    return _unwrap_with_kept_text(
        apply_quality_rules(_wrap_input_rows(docs, "source")).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id. Null ids are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages and drop any documents that become empty as a result."""
    deduped_df = remove_repeats(_wrap_input_rows(docs), MIN_PASSAGE_BYTES)
    return _unwrap_with_kept_text(
        deduped_df.filter("size(repeats) = 0 OR length(kept_bytes) > 0")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    flagged_df = find_leaks(
        _wrap_input_rows(docs), Tables(spark, sf_dir).read("benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("original.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids plus hashes of the ids and decoded text. Null text is treated as empty."""
    return round_trip(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = Tables(spark, sf_dir).read("documents")
    staging_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on a folder of tables and write the last stage's rows."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


def _wrap_input_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select operator inputs plus the full row as a struct, so outputs cannot overwrite it."""
    return docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("original"))


def _unwrap_with_kept_text(result_df: DataFrame) -> DataFrame:
    """Restore the original rows, replacing ``text`` with ``kept_text``."""
    row = F.col("original").withField("text", F.col("kept_text"))
    if "n_chars" in result_df.schema["original"].dataType.names:
        row = row.withField("n_chars", F.length("kept_text").cast("long"))
    return result_df.select(row.alias("original")).select("original.*")


if __name__ == "__main__":
    main()
