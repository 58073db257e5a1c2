"""Test all operators on null IDs, duplicate rows, empty input and column name collisions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, rows
from tickloom.llm import bpe, queries
from tickloom.llm.chunks import resolve_tokenizer_path
from tickloom.llm.decontamination import find_leaks
from tickloom.llm.extraction import extract_main_text, fit_weights
from tickloom.llm.language import TrainingConfig, fit_language_model, identify_languages
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.near_duplicates import near_duplicate_groups
from tickloom.llm.quality_model import fit_quality_model, score_quality
from tickloom.llm.quality_rules import apply_quality_rules
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.suffix_model import fit_suffix_model, score_texts

# Column names that the operators use internally, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "row_id row_hash _spare _SPARE_ start word line label shard draw first a.b".split()
)


def encoded(frame):
    ranks = bpe.read_ranks(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))
    return frame.withColumn("ids", bpe.encode(ranks))


# Operators, keyed by the name of one of their output columns.
OPERATORS = {
    "text": lambda frame: extract_main_text(frame, fit_weights(frame)),
    "repeats": remove_repeats,
    "matches": scan_licenses,
    "leaks": lambda frame: find_leaks(
        frame, frame.limit(3).withColumnRenamed("doc_id", "item_id")
    ),
    "removed_lines": apply_quality_rules,
    "lang_pred": lambda frame: identify_languages(
        frame, fit_language_model(frame, TrainingConfig(passes=1))
    ),
    "component_id": near_duplicate_groups,
    "ids": encoded,
    "score": lambda frame: score_quality(frame, fit_quality_model(frame, frame)),
    "base_score": lambda frame: score_texts(frame, fit_suffix_model(frame)),
}


@pytest.fixture(scope="module")
def odd(spark):
    texts = [
        prose(1),
        prose(1),
        prose(2),
        prose(3),
        prose(4, 150_000),
        *EDGE_CASE_TEXTS,
    ]
    ids = [
        1,
        1,
        1,
        None,
        np.iinfo(np.int64).max,
        *range(-5, -5 - len(EDGE_CASE_TEXTS), -1),
    ]
    nullable_labels = ["x" if i % 4 < 2 else None for i in range(len(texts))]
    sort_keys = [f"{i:02d}" for i in range(len(texts))]
    extra_columns = dict.fromkeys(["place", *PASSTHROUGH_COLUMNS], sort_keys)
    return documents(
        spark,
        texts,
        ids,
        html=texts,
        lang=nullable_labels,
        source=nullable_labels,
        **extra_columns,
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_each_input_row_is_returned_exactly_once(odd, result):
    input_df = odd.withColumn(result, F.lit("stale"))
    actual = rows(OPERATORS[result](input_df), "place")
    unchanged_columns = [name for name in input_df.columns if name != result]
    for before, after in zip(rows(input_df, "place"), actual, strict=True):
        assert [after[name] for name in unchanged_columns] == [
            before[name] for name in unchanged_columns
        ]
        assert after[result] != "stale"
        assert after[result] is not None or (result, after["doc_id"]) == (
            "component_id",
            None,
        )
    assert actual[0][result] == actual[1][result]


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_output(odd, result):
    actual = OPERATORS[result](odd.filter("place = 'none'")).toArrow()
    assert result in actual.column_names and len(actual) == 0


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Deliberately corrupted text: a lone continuation byte between two letters.
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("618062")).cast("string").alias("text")
    )
    replaced_df = documents(spark, ["a�b"])
    assert (
        encoded(malformed_df).select("ids").collect()
        == encoded(replaced_df).select("ids").collect()
    )
