"""Rule-based quality filters for short or repetitive texts and per-host boilerplate lines."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    alias_columns,
    evaluate_once,
    row_key_columns,
    text_udf,
    to_utf8_bytes,
    append_struct_fields,
    join_results,
)
from tickloom.llm.text_stats import (
    COUNT_COLUMNS,
    split_on_whitespace,
    compute_text_counts,
)
from tickloom.llm.texts import to_struct_array
from tickloom.sources.workspace import materialize


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A text fails if it has fewer than ``min_words`` words, or if more than ``max_repeated_percent``
    of them are repeated. A line is boilerplate if it appears in more than ``max_line_documents`` of
    a host's documents and in more than ``max_line_share`` of them. A document is also rejected if
    less than ``min_remaining_share`` of its word characters remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_line_documents: int = 3
    max_line_share: float = 0.01
    min_remaining_share: float = 0.5


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Evaluate the quality rules on each document and strip its host's boilerplate lines.

    Appends the counts from :func:`compute_text_counts`, ``base_failed`` (too short or repetitive),
    ``removed_lines`` (zero-based line numbers), ``removed_chars``, ``kept`` (passed the base rules
    and has enough text left) and ``kept_text``. A null text has no words, fails, and has an empty
    ``kept_text``.

    Line comparison ignores case and whitespace and treats all numbers as equal; blank lines are
    never removed. Identical texts count as one document, so duplicates don't inflate line
    frequencies. Rows with a null host are grouped as one host. Long texts are not truncated, and a
    value exactly at a threshold passes. Returns one row per input row. Existing columns with the
    output names are replaced; others pass through.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts_df = append_struct_fields(
        documents, text_udf(_compute_text_counts, schema)(to_utf8_bytes())
    )
    boilerplate_df = broadcast_if_small(
        _find_boilerplate_lines(documents, rules, host), F.size("removed_lines")
    )
    joined_df = join_results(counts_df, boilerplate_df, row_key_columns(host))

    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    removed_chars = F.coalesce("removed_chars", F.lit(0))
    has_excess_boilerplate = (
        word_chars - removed_chars < rules.min_remaining_share * word_chars
    )
    flagged_df = joined_df.withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "removed_chars": removed_chars,
            "base_failed": base_failed,
            "kept": ~base_failed & ~has_excess_boilerplate,
        }
    )
    return flagged_df.withColumn("kept_text", _remove_lines(F.col("removed_lines")))


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    return to_struct_array(compute_text_counts(texts, split_on_whitespace(texts)))


def _split_lines() -> Column:
    return F.split(to_utf8_bytes().cast("string"), "\n")


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the given lines from the text in linear time."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(F.size(line_numbers) == 0, to_utf8_bytes().cast("string")).otherwise(
        evaluate_once(_split_lines(), join_remaining_lines)
    )


def _find_boilerplate_lines(
    documents: DataFrame, rules: QualityRules, host: str
) -> DataFrame:
    """Find the boilerplate lines of each row that has any. Shuffles line hashes rather than text."""
    stripped_line = F.regexp_replace("line", r"[\x20\x09-\x0D]+", "")
    normalised_line = F.regexp_replace(F.lower("squeezed"), "[0-9]+", "0")
    lines_df = materialize(
        documents.select(
            *alias_columns(row_key_columns(host)),
            F.xxhash64(host).alias("host"),
            _split_lines().alias("lines"),
        )
        .select(*ROW_KEY, "host", F.posexplode_outer("lines").alias("number", "line"))
        .filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("squeezed", stripped_line)
        .withColumns(
            {"line": F.xxhash64(normalised_line), "chars": F.length("squeezed")}
        )
        .drop("squeezed")
    )
    n_texts = F.count_distinct("row_hash")
    host_counts_df = lines_df.groupBy("host").agg(n_texts.alias("n_host"))
    frequent_lines_df = (
        lines_df.groupBy("host", "line")
        .agg(n_texts.alias("n"))
        .filter(F.col("n") > rules.max_line_documents)
        .join(
            broadcast_if_small(
                host_counts_df.filter(F.col("n_host") > rules.max_line_documents)
            ),
            "host",
        )
        .filter(F.col("n") > rules.max_line_share * F.col("n_host"))
    )
    matched_df = lines_df.join(
        broadcast_if_small(frequent_lines_df.select("host", "line")),
        ["host", "line"],
        "semi",
    )
    return (
        matched_df.distinct()
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            F.sum("chars").alias("removed_chars"),
        )
    )
