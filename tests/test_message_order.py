"""Test that depth messages are ordered in time blocks without being materialized."""

from __future__ import annotations

import random

import pytest

from tests.builders import level, levels, random_timestamps
from tests.support import assert_same_rows, to_pandas
from tickloom.operators import ordered
from tickloom.operators.depth import with_previous_message


def test_previous_message_is_found_across_blocks_without_materializing(
    spark, monkeypatch
):
    rng = random.Random(2)
    update_ids = [None, 1, 2, 3, 4]
    timestamps = random_timestamps(rng, 150) * 3
    updates_df = levels(
        spark,
        [
            level(ms, "bid", 1.0, 1.0, *rng.choices(update_ids, k=2))
            for ms in timestamps
        ],
    )
    expected = to_pandas(with_previous_message(updates_df))
    monkeypatch.setattr(
        ordered, "materialize", lambda _: pytest.fail("the messages were stored")
    )
    assert_same_rows(with_previous_message(updates_df, n_tasks=3), expected)
