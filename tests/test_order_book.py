"""Test that order book reconstruction keeps task size bounded as update volume grows."""

from __future__ import annotations

import random
import re

from tests.builders import level, levels
from tests.support import DAY, MIDNIGHT, get_executed_plan, values
from tests.test_market import replay_order_books
from tickloom.operators import order_book
from tickloom.sources.workspace import materialize


def test_partition_count_scales_with_update_volume(spark, monkeypatch):
    rng, rows = random.Random(5), []
    for u in range(3000):
        side = rng.choice(["bid", "ask"])
        size = rng.choice([0.0, 1.0, 2.0])
        rows.append(
            level(MIDNIGHT + 1100 * u, side, float(rng.randrange(400)), size, u, u)
        )
    n_tasks = spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr(order_book, "TASK_CHANGES", len(rows) // n_tasks)
    snapshots = materialize(order_book.build_book_snapshots(levels(spark, rows)))
    assert snapshots.rdd.getNumPartitions() >= n_tasks
    assert values(
        snapshots, "ts", "side", "level", "price", "size"
    ) == replay_order_books(rows, 10)


def test_level_update_shuffles_use_explicit_partition_count(spark, monkeypatch):
    plans = {}

    def materialize_spy(df):
        plans[df.columns[-1]] = get_executed_plan(df)
        return materialize(df)

    monkeypatch.setattr(order_book, "materialize", materialize_spy)
    updates = [(0.0, 1.0), (5.0, 2.0), (-0.0, 0.0), (5.0, 3.0)]
    rows = [
        level(MIDNIGHT + DAY * u, "bid", *update, u, u)
        for u, update in enumerate(updates)
    ]
    snapshots = order_book.build_book_snapshots(levels(spark, rows))
    assert values(
        snapshots, "ts", "side", "level", "price", "size"
    ) == replay_order_books(rows, 10)
    shuffle_origins = re.findall(
        r"Exchange hashpartitioning\(.*side#.*\), (\w+),", plans["stop"]
    )
    assert shuffle_origins == ["REPARTITION_BY_NUM"] * 2
