"""Test language identification on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, rows, table
from tickloom.llm import language as identification
from tickloom.llm import queries
from tickloom.llm.language import TrainingConfig, fit_language_model, identify_languages

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "ab": ["ta", "ko", "mi"],
    "ba": ["at", "ok", "im"],
    "han": ["漢", "字", "語"],
}


def make_sentence(language: str, seed: int, count: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(count)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    cases = [
        (make_sentence(name, seed), name) for name in SYLLABLES for seed in range(100)
    ]
    texts, languages = zip(
        *cases, (None, "xx"), ("123", "yy"), ("tako", None), cases[0]
    )
    return documents(spark, texts, lang=languages)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(
        labelled, TrainingConfig(max_documents=200, passes=2, shards=2)
    )


def test_classifies_unseen_and_edge_case_texts(spark, model):
    mixed_text = f"{make_sentence('ab', 1, 200)} {make_sentence('han', 2, 100_000)}"
    texts = [*(make_sentence(name, 999).upper() for name in SYLLABLES), mixed_text]
    texts += [None, "", "12 — 3 😀"]
    predictions = rows(identify_languages(documents(spark, texts), model))
    assert model.languages == tuple(SYLLABLES)
    assert [row["lang_pred"] for row in predictions] == [
        *SYLLABLES,
        "han",
        "und",
        "und",
        "und",
    ]
    assert all(0.9 < row["score"] <= 1 for row in predictions[:3])
    assert [row["score"] for row in predictions[4:]] == [0, 0, 0]


def test_model_does_not_depend_on_partitioning(labelled, model):
    refit_model = fit_language_model(
        labelled.repartition(7), TrainingConfig(max_documents=200, passes=2, shards=2)
    )
    np.testing.assert_allclose(refit_model.weights, model.weights, atol=1e-6)
    assert refit_model.temperature == model.temperature != 1


def test_stronger_l1_penalty_increases_sparsity(labelled, model):
    sparse_model = fit_language_model(
        labelled, TrainingConfig(max_documents=200, passes=1, shards=2, l1=0.5)
    )
    assert (
        1 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_tf_idf_matches_naive_ngram_counts():
    def hash_ngram(ngram: str) -> int:
        hashed = 0
        for character in ngram:
            hashed = (hashed + ord(character)) * 0x9E3779B1 % 2**32
        return hashed >> 32 - identification.FEATURE_BITS

    idf = np.random.default_rng(0).uniform(1, 5, identification.N_FEATURES)
    offsets, features, actual = identification._tf_idf(
        pa.array([b"x", "TaTa, 7漢".encode()]), idf
    )
    padded = "  tata   漢    "
    counts = Counter(
        hash_ngram(padded[i : i + n]) for i in range(12) for n in (1, 2, 3)
    )
    expected = [
        (1 + math.log(counts[feature])) * idf[feature] for feature in sorted(counts)
    ]
    assert features[offsets[1] :].tolist() == sorted(counts)
    np.testing.assert_allclose(
        actual[offsets[1] :], expected / np.linalg.norm(expected), rtol=1e-6
    )


def test_unregularized_ftrl_matches_adagrad():
    rng = np.random.default_rng(1)
    config = TrainingConfig(l1=0, l2=0)
    z, n, weights, grad_sq_sum = np.zeros((4, 6, 3))
    for label in rng.integers(0, 3, 40):
        features = rng.choice(6, 4, replace=False)
        values = rng.random(4)
        identification._ftrl_update(z, n, features, values, label, config)
        exp_logits = np.exp(values @ weights[features])
        gradient = np.outer(values, exp_logits / exp_logits.sum() - np.eye(3)[label])
        grad_sq_sum[features] += gradient**2
        weights[features] -= (
            config.alpha * gradient / (config.beta + grad_sq_sum[features] ** 0.5)
        )
    np.testing.assert_allclose(config.weights(z, n), weights)


def test_ties_are_broken_alphabetically(spark, labelled):
    untrained_model = fit_language_model(labelled, TrainingConfig(passes=0))
    (row,) = rows(identify_languages(documents(spark, ["漢字"]), untrained_model))
    assert (row["lang_pred"], row["score"]) == ("ab", pytest.approx(1 / 3))


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="at most 128 languages"):
        fit_language_model(
            documents(spark, ["tako"] * 129, lang=list(map(str, range(129))))
        )


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(
        documents(spark, [], lang=[]), TrainingConfig(passes=1)
    )
    (row,) = rows(identify_languages(documents(spark, ["tako"]), empty_model))
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_held_out_accuracy_and_calibration(spark, medium_tables):
    report = rows(queries.predicted_languages(spark, medium_tables))
    pairs = zip(report, table(medium_tables, "documents"), strict=True)
    held_out = [
        (row["lang_pred"] == d["lang"], row["score"])
        for row, d in pairs
        if row["held_out"]
    ]
    accuracy, confidence = np.mean(held_out, axis=0)
    assert 150 < len(held_out) < 250
    assert accuracy > 0.97 and confidence == pytest.approx(accuracy, abs=0.03)
