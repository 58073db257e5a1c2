"""Test the quality rules on hand-computed cases and the classifier on held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    prose,
    rows,
    table,
    words,
)
from tests.support import assert_same_rows, run_sql
from tickloom.llm import queries, statements
from tickloom.llm.quality_model import (
    count_above_thresholds,
    build_training_data,
    estimate_prior,
    fit_quality_model,
    non_negative_risk,
    score_quality,
    sample_trusted_documents,
)
from tickloom.llm.quality_rules import QualityRules, apply_quality_rules
from tickloom.llm.text_stats import (
    doubled_words,
    split_on_whitespace,
    compute_text_counts,
)


def junk(seed: int) -> str:
    """Generate synthetic spam: symbol-heavy text, all-caps text or a repeated phrase."""
    variants = [
        "$$ ".join(words(seed, 80)),
        "!! ".join(words(seed, 80)).upper(),
        prose(seed, 8) * 10,
    ]
    return variants[seed % 3]


def test_text_counts_match_hand_computed_values():
    texts = ["a b c x a b c", "a a a a", "é#\n \né#\n \né# \n", "", "a b", "c a b", "c"]
    encoded = pa.array([text.encode() for text in texts])
    counts = compute_text_counts(encoded, split_on_whitespace(encoded))
    assert doubled_words(split_on_whitespace(encoded)).tolist() == [0, 3, 2, 0, 0, 0, 0]
    assert {name: values.tolist() for name, values in counts.items()} == {
        "n_words": [7, 4, 3, 0, 2, 3, 1],
        "word_chars": [7, 4, 6, 0, 2, 3, 1],
        "n_symbols": [0, 0, 3, 0, 0, 0, 0],
        "n_dup_lines": [0, 0, 1, 0, 0, 0, 0],
        "n_repeat_words": [6, 4, 0, 0, 0, 0, 0],
    }


def test_base_rules_at_threshold_boundaries(spark):
    at_repeat_limit = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    over_repeat_limit = f"{prose(3, 15)} {prose(4, 29)} {prose(3, 15)}"
    texts = [prose(5, 49), prose(6, 50), at_repeat_limit, over_repeat_limit, None]
    result_df = apply_quality_rules(documents(spark, texts, source=["a"] * 5))
    assert [(row["base_failed"], row["kept"]) for row in rows(result_df)] == [
        (failed, not failed) for failed in (True, False, False, True, True)
    ]


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark,
):
    boilerplate = prose(99, 70)
    cases = [
        *((f"{prose(n)}\n\nPage {n}  of 4\npage 77 OF 9", "a") for n in range(4)),
        *((f"{prose(10 + n)}\nPage {n} of 4", "b") for n in range(3)),
        *((f"{boilerplate}\n{prose(20 + n, 20 if n else 90)}", None) for n in range(4)),
        *[(prose(30), "c")] * 6,
    ]
    texts, hosts = zip(*cases)
    actual = rows(apply_quality_rules(documents(spark, texts, source=hosts)))
    assert [row["removed_lines"] for row in actual] == [[2, 3]] * 4 + [[]] * 3 + [
        [0]
    ] * 4 + [[]] * 6
    assert [row["kept"] for row in actual] == [True] * 8 + [False] * 3 + [True] * 6
    assert (actual[0]["kept_text"], actual[0]["removed_chars"]) == (f"{prose(0)}\n", 17)


def test_line_frequency_threshold_scales_with_host_size(spark):
    texts = [f"{prose(n)}\n{'rare' if n < 4 else 'common'}" for n in range(20)]
    df = documents(spark, texts, source=["a"] * 20)
    result_df = apply_quality_rules(df, QualityRules(max_line_share=0.2))
    assert column(result_df, "removed_lines") == [[]] * 4 + [[1]] * 16


def test_handles_document_with_many_frequent_lines(spark):
    texts = [*(f"{prose(n)}\nShare" for n in range(4)), "Share\nx\n" * 100_000]
    result_df = apply_quality_rules(documents(spark, texts, source=["a"] * 5))
    assert column(result_df, "kept_text") == [*map(prose, range(4)), "x\n" * 100_000]


def test_rules_match_reference_implementation_on_generated_pages(spark):
    rng = random.Random(2)
    rules = QualityRules(min_words=12, max_line_share=0.15)
    line_pool = [
        *(prose(n, 1 + n % 7) for n in range(25)),
        "Page 1",
        "page  22",
        "",
        " ",
    ]
    texts = [
        "\n".join(rng.choices([*line_pool, *[prose(99 + n, 9)] * 6], k=6))
        for n in range(150)
    ]
    hosts = rng.choices(["a", "b", None], [6, 2, 1], k=150)

    def normalize(line: str) -> str:
        return re.sub("[0-9]+", "0", "".join(line.lower().split()))

    texts_by_line = defaultdict(set)
    for text, host in zip(texts, hosts):
        for line in ["", *text.split("\n")]:
            texts_by_line[host, normalize(line)].add(text)

    def apply_reference_rules(text: str, host: str | None) -> tuple[bool, str]:
        limit = max(3, 0.15 * len(texts_by_line[host, ""]))
        tokens = text.split()
        kept_lines = [
            x
            for x in text.split("\n")
            if not normalize(x) or len(texts_by_line[host, normalize(x)]) <= limit
        ]
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        repeat_starts = [
            i for i, trigram in enumerate(trigrams) if Counter(trigrams)[trigram] > 1
        ]
        repeat_positions = {i + offset for i in repeat_starts for offset in range(3)}
        has_enough_text = 2 * len("".join("".join(kept_lines).split())) >= len(
            "".join(tokens)
        )
        return len(tokens) >= 12 and 2 * len(repeat_positions) <= len(
            tokens
        ) and has_enough_text, "\n".join(kept_lines)

    actual = rows(apply_quality_rules(documents(spark, texts, source=hosts), rules))
    assert [(row["kept"], row["kept_text"]) for row in actual] == list(
        map(apply_reference_rules, texts, hosts)
    )
    assert 10 < sum(row["kept"] for row in actual) < 140


def test_quality_verdicts_match_reference_sql(spark, medium_tables):
    expected = run_sql(medium_tables, statements.QUALITY_VERDICTS)
    assert sum(expected["n_removed_lines"].to_pylist()) > 0
    assert_same_rows(queries.quality_verdicts(spark, medium_tables), expected)


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_estimates_prior_of_known_mixture(prior):
    rng = np.random.default_rng(0)
    unlabelled = rng.normal(4.0 * (rng.random(20_000) < prior))
    positive = rng.normal(4, 1, 20_000)
    counts = (
        count_above_thresholds(np.sort(positive), scores)
        for scores in (positive, unlabelled)
    )
    assert estimate_prior(*counts) == pytest.approx(prior, abs=0.03)


@pytest.mark.parametrize("prior", [0.3, 0.99])
def test_risk_uses_all_web_rows_and_gradient_matches_finite_differences(spark, prior):
    web_texts = [prose(n, 40 + n % 90) if n % 2 else junk(n) for n in range(1000, 1200)]
    trusted_df = documents(spark, [*map(prose, range(60))])
    training_data, featurizer = build_training_data(
        trusted_df, documents(spark, web_texts), 20
    )
    trusted_features = training_data.basis(training_data.trusted[:, 1:])
    web_features = training_data.basis(
        featurizer.describe(pa.array(web_texts, pa.binary()))[:, 1:]
    )

    def reference_risk(weights: np.ndarray) -> float:
        trusted_mean, web_mean = (
            np.mean(1 / (1 + np.exp(-features @ weights)))
            for features in (trusted_features, web_features)
        )
        return prior * (1 - trusted_mean) + max(web_mean - prior * trusted_mean, 0)

    weights = np.random.default_rng(0).normal(
        training_data.basis.presumption() / 50, 0.002
    )
    (risk,), (gradient,), _ = non_negative_risk(training_data, weights[None], prior)
    steps = 1e-7 * np.eye(len(weights))
    numerical_gradient = [
        (reference_risk(weights + step) - reference_risk(weights - step)) / 2e-7
        for step in steps
    ]
    assert len(trusted_features) == 20 and risk == pytest.approx(
        reference_risk(weights)
    )
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_detects_spam_without_negative_labels(spark):
    trusted_df = documents(spark, [prose(n, 40 + n % 90) for n in range(400)] + [None])
    web_texts = [
        prose(n, 40 + n % 90) if n % 10 < 6 else junk(n) for n in range(1000, 1800)
    ]
    model = fit_quality_model(
        trusted_df, documents(spark, web_texts), max_documents=500
    )
    assert model.prior == pytest.approx(0.6, abs=0.08)
    refit_model = fit_quality_model(
        trusted_df.repartition(5), documents(spark, web_texts[::-1]), 500
    )
    np.testing.assert_allclose(refit_model.weights, model.weights, atol=1e-6)

    test_texts = [
        *map(prose, range(5000, 5030)),
        *map(junk, range(6000, 6030)),
        *EDGE_CASE_TEXTS,
    ]
    scores = column(score_quality(documents(spark, test_texts), model), "score")
    assert min(scores[:30]) > 0.5 > 0.3 > max(scores[30:60])
    assert scores[60:62] == [0, 0] and all(0 <= score <= 1 for score in scores)


def test_trusted_sample_is_bounded_and_order_independent(spark):
    corpus_df = documents(spark, [prose(n, 5) for n in range(30)])
    ids = [None, *range(20), *range(20)]
    samples = [
        column(
            sample_trusted_documents(
                corpus_df, documents(spark, [None] * 41, ordered_ids), 8
            ),
            "doc_id",
        )
        for ordered_ids in (ids, ids[::-1])
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 8 and max(samples[0]) < 20


def test_empty_trusted_set_gives_neutral_score(spark):
    model = fit_quality_model(
        documents(spark, []), documents(spark, [prose(1), prose(2)])
    )
    assert column(score_quality(documents(spark, [prose(3)]), model), "score") == [0.5]


def test_gibberish_with_prose_structure_scores_low(spark, medium_tables):
    web_df = spark.read.parquet(f"{medium_tables}/documents.parquet")
    positive_labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet").filter(
        "quality = 1"
    )
    trusted_df = sample_trusted_documents(web_df, positive_labels_df)
    rng = random.Random(0)
    # Deliberately corrupted: trusted texts with every ASCII lowercase letter replaced at random.
    texts = [text for text in column(trusted_df, "text") if len(text) >= 100]
    gibberish_df = documents(
        spark, [re.sub("[a-z]", lambda _: rng.choice("qxzjkvw"), t) for t in texts]
    )
    assert (
        max(
            column(
                score_quality(gibberish_df, fit_quality_model(trusted_df, web_df)),
                "score",
            )
        )
        < 0.3
    )


def test_predicts_held_out_labels(spark, medium_tables):
    true_labels = {
        row["doc_id"]: row["quality"] for row in table(medium_tables, "labels")
    }
    held_out_rows = [
        row
        for row in rows(queries.quality_scores(spark, medium_tables))
        if row["held_out"]
    ]
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in held_out_rows
            if true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean(is_correct) > 0.9
