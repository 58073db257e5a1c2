"""Test the Jaccard similarity join and connected components against a brute-force reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, prose, rows, words
from tests.support import assert_same_rows, run_sql, values
from tickloom.llm import near_duplicates, queries, statements
from tickloom.llm.components import connected_components
from tickloom.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tickloom.llm.prefix_tree import PrefixTree


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def all_links(texts: list[str | None]) -> dict[tuple[int, int], float]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= 80 * len(a | b)
    }


def compute_component_labels(n_nodes: int, edges) -> list[int]:
    labels = np.arange(n_nodes)
    for edge in edges:
        labels[np.isin(labels, labels[list(edge)])] = labels[list(edge)].min()
    return labels.tolist()


@pytest.fixture(scope="module")
def families() -> list[str | None]:
    """Return variants around the threshold, chained overlapping texts, duplicates and edge cases."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A  b", "a\nB", "É", "a b c"]
    for seed in range(3):
        for _ in range(25):
            edited = words(seed, 120)
            for i in rng.sample(range(120), rng.randint(0, 4)):
                edited[i] = rng.choice(["one", "two"])
            texts.append(" ".join(edited))
    texts += [" ".join(words(9, 400)[i : i + 100]) for i in range(0, 300, 10)]
    texts += [f"{prose(7, 60)} {prose(20 + n, 9)}" for n in range(10)]
    rng.shuffle(texts)
    return texts


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_matches_brute_force(entries, threshold):
    sizes = np.array([len(elements) + n_unindexed for elements, n_unindexed in entries])
    set_ids = np.arange(len(entries))
    tree = PrefixTree(
        [np.array(sorted(elements)) for elements, _ in entries], sizes, set_ids
    )
    actual = {
        (a, b, n)
        for a, *hits in tree.similar(set_ids, threshold)
        for b, n in zip(*hits)
    }
    overlaps = [
        (a, b, len(entries[a][0] & entries[b][0]))
        for a, b in product(set_ids, repeat=2)
    ]
    assert actual == {
        (a, b, n) for a, b, n in overlaps if n >= threshold * (sum(sizes[[a, b]]) - n)
    }


@pytest.mark.parametrize("block_shingles", [1 << 17, 600])
def test_groups_match_brute_force_for_any_block_size(spark, families, block_shingles):
    rule = SimilarityRule(block_shingles=block_shingles)
    actual = rows(near_duplicate_groups(documents(spark, families), rule))
    assert [row["n_shingles"] for row in actual] == [
        len(shingles(text)) for text in families
    ]
    assert [row["component_id"] for row in actual] == compute_component_labels(
        len(families), all_links(families)
    )


def test_cluster_with_dissimilar_leader_avoids_pairwise_comparison(spark, monkeypatch):
    # Text 0 contains the cluster's shared passage and is the leader for its shingles, but is too
    # long to match the cluster's members.
    passage, suffix = prose(1, 100), prose(2, 100)
    texts = [f"{passage} {suffix}", f"{passage} {suffix} end"]
    texts += [f"{passage} word{n}" for n in range(400)]
    texts += [f"{prose(100 + n, 200)} {suffix}" for n in range(500)]
    probe_counts = []
    original_against_all = near_duplicates._SimilarityJoin._against_all

    def spy_against_all(join, probes, assignments):
        probe_counts.append(probes.count())
        return original_against_all(join, probes, assignments)

    monkeypatch.setattr(
        near_duplicates._SimilarityJoin, "_against_all", spy_against_all
    )
    grouped_df = near_duplicate_groups(
        documents(spark, texts), SimilarityRule(block_shingles=5000)
    )
    assert column(grouped_df, "component_id") == [0, 0, *[2] * 400, *range(402, 902)]
    assert probe_counts == [2]


def test_templated_texts_are_partitioned_without_missing_pairs(spark, monkeypatch):
    rng, texts = random.Random(3), []
    for _ in range(700):
        tokens = words(1, 100)
        tokens[5::10] = (f"value{rng.randrange(6)}" for _ in range(10))
        texts.append(" ".join(tokens[: rng.choice([100, 100, 98])]))
    texts += [text.replace("value1", "value2", 2) for text in texts[:100]]
    shuffled_row_counts = []
    original_against_all = near_duplicates._SimilarityJoin._against_all

    def spy_against_all(*args):
        blocks = original_against_all(*args)
        shuffled_row_counts.append(sum(values(blocks.count(), "count")))
        return blocks

    monkeypatch.setattr(
        near_duplicates._SimilarityJoin, "_against_all", spy_against_all
    )
    grouped_df = near_duplicate_groups(
        documents(spark, texts), SimilarityRule(block_shingles=3000)
    )
    edges = all_links(texts)
    assert (
        column(grouped_df, "component_id")
        == compute_component_labels(len(texts), edges)
        and len(edges) > 50
    )
    assert shuffled_row_counts[0] < 30 * len(texts)


def test_similar_pairs_and_members_cover_all_edges(spark, families):
    pairs_df, members_df = find_similar_pairs(
        documents(spark, families), SimilarityRule(block_shingles=2000)
    )
    original_ids = column(members_df, "original_id")
    expected_pairs = {
        (*sorted((original_ids[i], original_ids[j])), jaccard)
        for (i, j), jaccard in all_links(families).items()
        if jaccard < 1
    }
    assert values(pairs_df, "left_id", "right_id", "jaccard") == sorted(expected_pairs)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_tokens = words(3, 30_000)
    token_lists = [words(1, 104), words(1, 84), words(2, 104), words(2, 83)]
    token_lists += [
        long_tokens,
        long_tokens[:20_000] + words(4, 10_000),
        words(5, 1000) + long_tokens[1000:],
    ]
    grouped_df = near_duplicate_groups(
        documents(spark, [" ".join(tokens) for tokens in token_lists])
    )
    assert column(grouped_df, "component_id") == [0, 0, 2, 3, 4, 5, 4]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = [prose(1), prose(1), prose(1, 79), prose(1), prose(2), None, None]
    df = documents(spark, texts, [5, 5, 9, None, 6, 7, 8], component_id=list("aabcdef"))
    deduplicated = values(drop_near_duplicates(df), "doc_id", "component_id")
    assert deduplicated == [(None, "c"), (5, "a"), (6, "d"), (7, "e"), (8, "f")]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((499, leaf) for leaf in range(300, 499)),
        (250, 250),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        pair
        for pair in enumerate(compute_component_labels(500, edges))
        if pair[0] != pair[1]
    ]
    assert values(components_df, "node", "component") == expected


def test_report_matches_reference_sql(spark, medium_tables):
    expected = run_sql(medium_tables, statements.NEAR_DUPLICATES)
    assert_same_rows(queries.near_duplicates(spark, medium_tables), expected)
