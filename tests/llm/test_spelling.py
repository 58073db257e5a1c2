"""Test spelling variant groups against brute-force pairwise comparison, using synthetic words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, rows, table
from tests.support import assert_same_rows, run_sql
from tickloom.llm import queries, statements
from tickloom.llm.spelling import (
    VariantRule,
    group_spelling_variants,
    extract_words,
    build_trie_paths,
)

PERMISSIVE_RULE = VariantRule(min_length=1, min_count=1, min_ratio=2)


def are_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_spelling_groups(
    counts: dict[str, int], rule: VariantRule
) -> list[dict]:
    words = sorted(
        w for w in counts if len(w) >= rule.min_length and counts[w] >= rule.min_count
    )
    rows_by_word = {}
    for word in words:
        neighbors = [other for other in words if are_one_edit_apart(word, other)]
        preferred_form = min(
            neighbors, key=lambda other: (-counts[other], other), default=None
        )
        if (
            preferred_form is not None
            and counts[preferred_form] < rule.min_ratio * counts[word]
        ):
            preferred_form = None
        rows_by_word[word] = {
            "word": word,
            "form": preferred_form,
            "root": word,
            "n": counts[word],
        }
        rows_by_word[word] |= {
            "n_near": len(neighbors),
            "form_n": counts.get(preferred_form),
        }
    for row in rows_by_word.values():
        while rows_by_word[row["root"]]["form"] is not None:
            row["root"] = rows_by_word[row["root"]]["form"]
    return list(rows_by_word.values())


def collect_spelling_groups(
    spark, counts: dict[str | None, int], rule: VariantRule
) -> list[dict]:
    words = pa.array(Counter(counts).elements(), pa.string())
    return rows(
        group_spelling_variants(spark.createDataFrame(pa.table({"word": words})), rule),
        "word",
    )


def make_similar_word_counts(seed: int, count: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = ("".join(rng.choices("aabé😀", k=rng.randint(1, 6))) for _ in range(count))
    return {word: rng.choice([1, 1, 2, 2, 4, 9, 20, 45]) for word in words}


def test_groups_match_brute_force_across_runs_and_batches(spark, tiny_batches):
    counts = make_similar_word_counts(1, 700)
    assert collect_spelling_groups(
        spark, counts, PERMISSIVE_RULE
    ) == brute_force_spelling_groups(counts, PERMISSIVE_RULE)


def test_trie_nodes_map_one_to_one_to_prefixes(spark, tiny_batches):
    words = ["shared-stem-" + word for word in make_similar_word_counts(2, 200)] + [
        "s",
        "z",
    ]
    ranked_df = spark.createDataFrame(
        pa.table({"rank": range(len(words)), "word": words})
    )
    prefix_node_pairs = {
        (words[row["rank"]][:length], node)
        for row in rows(build_trie_paths(ranked_df), "rank")
        for length, node in enumerate(row["path"])
    }
    prefixes = {word[:length] for word in words for length in range(len(word) + 1)}
    assert (
        len(prefix_node_pairs)
        == len(prefixes)
        == len({node for _, node in prefix_node_pairs})
    )


def test_groups_match_hand_computed_example(spark):
    counts = {
        "acomodate": 2,
        "accomodate": 20,
        "accommodate": 200,
        "accommodata": 21,
        "tiedword": 2,
        "tiedwerd": 20,
        "tiedwurd": 20,
        "onlyonce": 1,
        "short": 9,
        None: 5,
    }
    assert [
        tuple(row.values())
        for row in collect_spelling_groups(spark, counts, VariantRule())
    ] == [
        ("accommodata", None, "accommodata", 21, 1, None),
        ("accommodate", None, "accommodate", 200, 2, None),
        ("accomodate", "accommodate", "accommodate", 20, 2, 200),
        ("acomodate", "accomodate", "accommodate", 2, 1, 20),
        ("tiedwerd", None, "tiedwerd", 20, 2, None),
        ("tiedword", "tiedwerd", "tiedwerd", 2, 2, 20),
        ("tiedwurd", None, "tiedwurd", 20, 2, None),
    ]


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"a" * (length + 1): 2**length for length in range(10)}
    assert {
        row["root"] for row in collect_spelling_groups(spark, counts, PERMISSIVE_RULE)
    } == {"a" * 10}


def test_handles_edge_case_documents_and_very_long_words(spark):
    long_word = "ab" * 40_000
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_word} " * 20,
        long_word[1:],
        long_word[1:],
        "ÉTÉxxxX-ÉtÉxxxx9Éxxxxx",
    ]
    ids = [None] * len(texts)
    input_df = documents(spark, texts, ids, word=texts, rank=texts, n=texts)
    actual = rows(group_spelling_variants(extract_words(input_df)), "word")
    assert [(row["word"], row["root"], row["n"]) for row in actual] == [
        (long_word, long_word, 20),
        (long_word[1:], long_word, 2),
        ("ÉtÉxxxx", "ÉtÉxxxx", 2),
    ]
    assert group_spelling_variants(
        extract_words(input_df.filter(F.lit(False)))
    ).isEmpty()


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark, small_tables):
    texts = (
        row["text"].encode().lower().decode()
        for row in table(small_tables, "documents")
    )
    letter_runs = (run for text in texts for run in re.findall("[a-z\xc0-\xff]+", text))
    actual = extract_words(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    ).toArrow()
    assert Counter(actual["word"].to_pylist()) == Counter(
        run for run in letter_runs if len(run) >= 7
    )


def test_report_matches_reference_sql(spark, small_tables):
    expected = run_sql(small_tables, statements.SPELLING_VARIANTS)
    assert_same_rows(queries.spelling_variants(spark, small_tables), expected)


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="ratio above 1"):
        VariantRule(min_ratio=1)
