"""Test the prefix trie against a brute-force reference. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import rows, table
from tickloom.llm import queries
from tickloom.llm.conversations import build_prefix_trie
from tickloom.llm.range_minimum import RangeMinimum

Chats = dict[int, list[tuple[str, str]]]

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def brute_force_trie_report(chats: Chats) -> list[dict]:
    members = defaultdict(list)
    children = defaultdict(list)
    report = []
    for conv_id, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        terminal_ids = ",".join(
            str(member) for member in members[node] if len(chats[member]) == len(node)
        )
        saved_tokens = (
            (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        )
        row = {
            "conv_id": members[node][0],
            "depth": len(node),
            "parent_conv_id": members[node[:-1]][0] if node else None,
            "n_convs": len(members[node]),
            "n_children": len(children[node]),
            "n_leaves": sum(child["n_leaves"] for child in children[node]) or 1,
            "saved_tokens": saved_tokens
            + sum(child["saved_tokens"] for child in children[node]),
            "ends_sha256": hashlib.sha256(terminal_ids.encode()).hexdigest(),
        }
        children[node[:-1]].append(row)
        report.append(row)
    return sorted(report, key=lambda row: (row["conv_id"], row["depth"]))


def make_turns_df(spark, turns: list[tuple]):
    records = [dict(zip(TURN_SCHEMA.names, turn)) for turn in turns]
    return spark.createDataFrame(pa.Table.from_pylist(records, TURN_SCHEMA))


def build_trie_from_chats(spark, chats: Chats):
    turns = [
        (id_, i, *turn) for id_, chat in chats.items() for i, turn in enumerate(chat)
    ]
    conv_ids_df = make_turns_df(spark, [(id_, None, None, None) for id_ in chats])
    return build_prefix_trie(make_turns_df(spark, turns), conv_ids_df)


def collect_trie_report(trie) -> list[dict]:
    return rows(queries.trie_report(trie), "conv_id", "depth")


def random_chats(seed: int) -> Chats:
    """Generate chats where a third are duplicates and the rest branch early and often."""
    rng = random.Random(seed)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "héllo"), ("user", "")]
    ids = rng.sample(range(-50, 5000), 300)
    chats = {id_: rng.choices(turns, [6, 2, 1, 1], k=rng.randint(0, 6)) for id_ in ids}
    return chats | dict.fromkeys(ids[:100], turns[:2])


def test_trie_matches_brute_force(spark):
    assert collect_trie_report(
        build_trie_from_chats(spark, random_chats(1))
    ) == brute_force_trie_report(random_chats(1))


def test_hot_prefixes_and_duplicates_are_split_across_batches(spark, tiny_batches):
    trie = build_trie_from_chats(spark, random_chats(2))
    assert collect_trie_report(trie) == brute_force_trie_report(random_chats(2))
    assert max(len(row.ends) for row in trie.endings.collect()) <= tiny_batches


@pytest.mark.parametrize(
    "chats",
    [
        {},
        {4: [], 2: []},
        {1: [("user", "x" * 3_000_000)] * 2, 2: [("user", "x")] * 1500},
    ],
    ids=["no conversations", "no turns", "very long"],
)
def test_handles_empty_and_very_long_conversations(spark, chats):
    assert collect_trie_report(
        build_trie_from_chats(spark, chats)
    ) == brute_force_trie_report(chats)


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    turns = [
        (1, 5, "user", "b"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "b"),
        (2, 1, "user", "b"),
        (3, 0, "user", "b"),
        (3, 0, "assistant", "z"),
        (4, 0, "assistantz", ""),
        (None, 0, "user", "lost"),
    ]
    input_df = make_turns_df(spark, turns).selectExpr(
        "*", "1 AS key", "2 AS run", "3 AS depth"
    )
    assert collect_trie_report(build_prefix_trie(input_df)) == brute_force_trie_report(
        {
            1: [("", ""), ("user", "b")],
            2: [("", ""), ("user", "b"), ("user", "b")],
            3: [("assistant", "z"), ("user", "b")],
            4: [("assistantz", "")],
        }
    )


def test_report_matches_brute_force_on_full_table(spark, small_tables):
    chats = defaultdict(list)
    for row in sorted(
        table(small_tables, "conversations"), key=lambda row: row["turn"]
    ):
        chats[row["conv_id"]].append((row["role"], row["text"]))
    actual = rows(
        queries.conversation_prefixes(spark, small_tables), "conv_id", "depth"
    )
    assert actual == brute_force_trie_report(chats)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 33])
def test_sparse_table_matches_linear_scan(size):
    values = np.random.default_rng(size).integers(0, 6, size)
    range_min = RangeMinimum(values)
    positions = np.arange(size + 1)
    starts, stops = np.triu_indices(size + 1, 1)
    assert list(range_min.least(starts, stops)) == [
        min(values[a:b]) for a, b in zip(starts, stops)
    ]
    for bound in range(7):
        bounds = np.full(size + 1, bound)
        left = [
            min(a for a in range(b + 1) if all(values[a:b] >= bound)) for b in positions
        ]
        right = [
            max(b for b in positions[a:] if all(values[a:b] >= bound))
            for a in positions
        ]
        assert list(range_min.reach_left(positions, bounds)) == left
        assert list(range_min.reach_right(positions, bounds)) == right
