"""Test the suffix tree model against a reference implementation and on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, rows, table, words
from tickloom.llm import queries, varints
from tickloom.llm.suffix_model import TreeConfig, fit_suffix_model, score_texts

END_TOKEN = b""


class ReferenceContextTree:
    """In-memory reference model that counts every context of every token in dictionaries."""

    def __init__(self, texts: list[str | None], rule: TreeConfig) -> None:
        self.rule = rule
        self.following = defaultdict(Counter)
        for token, history in (pair for text in texts for pair in self.places(text)):
            for start in range(len(history) + 1):
                self.following[history[start:]][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.following.items()}
        )
        min_support = max(rule.min_count, rule.min_share * self.totals[()])
        frequent = [
            context
            for context, n in self.totals.items()
            if context and n >= min_support
        ]
        divergent = [c for c in frequent if self.divergence(c) >= rule.min_divergence]
        self.retained = {()} | {c[start:] for c in divergent for start in range(len(c))}

    def places(self, text: str | None) -> list[tuple[bytes, tuple]]:
        tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
        depth = self.rule.max_depth
        return [
            (tokens[n], tuple(tokens[max(n - depth, 0) : n]))
            for n in range(1, len(tokens))
        ]

    def chance(self, token: bytes, context: tuple, left_out: int = 0) -> float:
        counts = self.following[context]
        total = self.totals[context] - left_out
        count = counts[token] - left_out
        discount = self.rule.discount
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        n_distinct = len(counts) - (left_out and count == 0)
        backoff_prob = self.chance(token, context[1:], left_out)
        return (max(count - discount, 0) + discount * n_distinct * backoff_prob) / total

    def divergence(self, context: tuple) -> float:
        gains = (
            count
            * math.log(
                self.chance(token, context, 1) / self.chance(token, context[1:], 1)
            )
            for token, count in self.following[context].items()
        )
        return sum(gains) / self.totals[context]

    def scores(self, text: str | None) -> list[float]:
        def find_longest_context(history: tuple) -> tuple:
            return (
                history
                if history in self.retained
                else find_longest_context(history[1:])
            )

        token_histories = self.places(text)
        return [
            len(token_histories),
            sum(token in self.following[()] for token, _ in token_histories),
            sum(math.log10(self.chance(token, ())) for token, _ in token_histories),
            sum(
                math.log10(self.chance(token, find_longest_context(history)))
                for token, history in token_histories
            ),
        ]


def to_score_matrix(scored_rows: list[dict]) -> np.ndarray:
    names = ("n_tokens", "n_known", "base_score", "score")
    return np.array([[row[name] for name in names] for row in scored_rows])


def make_texts_with_phrases(seed: int, count: int) -> list[str]:
    """Generate random texts that include two phrases whose last word depends on their first."""
    rng = random.Random(seed)
    fragments = ["Red fox of old runs", "blue fox of old sits", "the", *words(0, 300)]
    weights = [40, 40, 150, *(30 / rank for rank in range(1, 301))]
    return [
        " ".join(rng.choices(fragments, weights, k=rng.randint(0, 60)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "rule",
    [TreeConfig(), TreeConfig(min_share=0.004, chunk_bytes=1, bucket_tokens=500)],
    ids=["usual", "many chunks and buckets"],
)
def test_scores_match_reference_tree(spark, tiny_batches, rule):
    train_texts = make_texts_with_phrases(1, 200) + EDGE_CASE_TEXTS[:3]
    test_texts = make_texts_with_phrases(2, 30) + EDGE_CASE_TEXTS
    model = fit_suffix_model(documents(spark, train_texts), rule)
    reference = ReferenceContextTree(train_texts, rule)
    actual = rows(score_texts(documents(spark, train_texts + test_texts), model))
    assert (model.train_tokens, model.retained.sum()) == (
        reference.totals[()],
        len(reference.retained),
    )
    assert to_score_matrix(actual) == approx(
        np.array(list(map(reference.scores, train_texts + test_texts)))
    )


def test_retains_long_contexts_only_when_predictive(spark):
    model = fit_suffix_model(documents(spark, make_texts_with_phrases(3, 400)))
    texts = ["red fox of old runs", "red fox of old sits", "old runs of red fox"]
    matched_score, mismatched_score, shuffled_score = column(
        score_texts(documents(spark, texts), model), "score"
    )
    assert matched_score > mismatched_score + 2 and mismatched_score > shuffled_score
    assert model.retained.mean() < 0.25


def test_reference_tree_probabilities_sum_to_one():
    reference = ReferenceContextTree(make_texts_with_phrases(4, 50), TreeConfig())
    tokens = [*reference.following[()], b"unknown"]
    for context in reference.retained:
        assert sum(reference.chance(token, context) for token in tokens) == approx(1)


def test_empty_training_set_gives_zero_log_likelihood(spark):
    input_df = documents(spark, ["some words", None])
    actual = rows(
        score_texts(input_df, fit_suffix_model(input_df.filter("doc_id < 0")))
    )
    assert to_score_matrix(actual).tolist() == [[3, 0, 0, 0], [1, 0, 0, 0]]


def test_report_holds_out_one_seventh_and_beats_unigram_baseline(spark, small_tables):
    input_rows = table(small_tables, "documents")
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in input_rows]
    reference = ReferenceContextTree(
        [
            row["text"]
            for row, is_held_out in zip(input_rows, held_out)
            if not is_held_out
        ],
        TreeConfig(),
    )
    actual = rows(queries.text_likelihoods(spark, small_tables))
    assert [row["held_out"] for row in actual] == held_out
    assert {row["train_tokens"] for row in actual} == {reference.totals[()]}
    assert to_score_matrix(actual) == approx(
        np.array([reference.scores(row["text"]) for row in input_rows])
    )
    _, _, base_score, score = to_score_matrix(actual)[held_out].sum(axis=0)
    assert score > base_score


def test_varints_round_trip():
    values = np.array([0, 127, 128, 16_383, 16_384, 2**62, 5])
    offsets = np.array([0, 0, 3, 3, 7])
    for actual, expected in zip(
        varints.decode_varints(varints.encode_varints(values, offsets)),
        (values, offsets),
    ):
        np.testing.assert_array_equal(actual, expected)
