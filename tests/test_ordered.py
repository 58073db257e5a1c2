"""Test that block-wise windows match a single window over the whole series for any block size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import frame, random_timestamps
from tests.support import HOUR, assert_same_rows, values
from tickloom.functions.statistics import ntile_of_position, ntile_start
from tickloom.operators.neighbours import find_affected_partitions
from tickloom.operators.ordered import (
    OrderedFrame,
    forward_fill,
    running_max,
    running_sum,
)

SERIES_KEY = ("exchange", "symbol")
BLOCK_SIZES = [1, 1500, HOUR]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    records = [
        ("venue", symbol, ms, rng.choice([None, None, float(rng.randint(-9, 9))]))
        for symbol, count in (("LONG", 400), ("SHORT", 4), ("LONE", 1))
        for ms in set(random_timestamps(rng, count))
    ]
    return frame(
        spark, records, "exchange string, symbol string, ts bigint, x double"
    ).repartition(3)


def unblocked_series_window():
    return Window.partitionBy(*SERIES_KEY).orderBy(F.unix_millis("ts"))


@pytest.mark.parametrize("block_ms", BLOCK_SIZES)
def test_row_frames_span_block_boundaries(rows, block_ms):
    def add_window_columns(df, window):
        diff_df = df.withColumn("step", F.col("x") - F.lag("x").over(window))
        return diff_df.select(
            "*",
            F.sum("step").over(window.rowsBetween(-3, 2)).alias("steps"),
            F.lead("ts", 7).over(window).alias("later"),
        )

    blockwise = OrderedFrame.by_time(rows, block_ms=block_ms).over_rows(
        add_window_columns, behind=4, ahead=7
    )
    assert_same_rows(
        blockwise.rows(), add_window_columns(rows, unblocked_series_window())
    )


@pytest.mark.parametrize("block_ms", [300, 1500, HOUR])
def test_range_frames_span_block_boundaries(rows, block_ms):
    def add_rolling_sum(df, window):
        return df.withColumn("near", F.sum("x").over(window.rangeBetween(-1000, 400)))

    blockwise = OrderedFrame.by_time(rows, block_ms=block_ms).over_clock(
        add_rolling_sum, 1000, 400
    )
    assert_same_rows(blockwise.rows(), add_rolling_sum(rows, unblocked_series_window()))


@pytest.mark.parametrize("block_ms", BLOCK_SIZES)
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_span_block_boundaries(rows, block_ms, include_current):
    x = F.col("x")
    columns = {
        "total": running_sum(x),
        "peak": running_max(x),
        "filled": forward_fill(x),
    }
    blockwise = OrderedFrame.by_time(rows, block_ms=block_ms).running(
        columns, include_current
    )
    running_window = unblocked_series_window().rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    expected_df = rows.select(
        "*",
        F.coalesce(F.sum(x).over(running_window), F.lit(0.0)).alias("total"),
        F.max(x).over(running_window).alias("peak"),
        F.last(x, ignorenulls=True).over(running_window).alias("filled"),
    )
    assert_same_rows(blockwise.rows(), expected_df)


def test_row_numbering_splits_skewed_values_across_blocks(spark):
    skewed_df = spark.range(200_000).withColumn(
        "x", F.when(F.col("id") % 3 > 0, F.hash("id")).otherwise(0)
    )
    ordered = OrderedFrame.by_value(skewed_df, (), ["x", "id"])
    assert ordered.frame.where("x = 0").select("_block").distinct().count() > 1
    numbered = (
        ordered.numbered("position", count="n")
        .rows()
        .toPandas()
        .sort_values(["x", "id"])
    )
    assert list(numbered["position"]) == list(range(200_000))
    assert set(numbered["n"]) == {200_000}


@pytest.mark.parametrize("parts", [2, 5, 10])
def test_ntile_helpers_match_spark_ntile(spark, parts):
    positions_df = spark.range(1, 24).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS position"
    )
    expected_tile = F.ntile(parts).over(Window.partitionBy("n").orderBy("position"))
    tiles_df = positions_df.withColumns(
        {
            "tile": expected_tile,
            "part": ntile_of_position(F.col("position"), F.col("n"), parts),
        }
    )
    assert tiles_df.where("tile != part").isEmpty()
    starts_df = tiles_df.groupBy("n", "part").agg(F.min("position").alias("start"))
    assert starts_df.where(
        F.col("start") != ntile_start(F.col("part"), F.col("n"), parts)
    ).isEmpty()


def test_affected_partitions_are_selected_by_row_count(spark):
    row_counts = {1: 50, 2: 8, 3: 2, 5: 9, 6: 1, 7: 4, 8: 30}
    sizes_df = frame(
        spark,
        [(k, *c) for k in "ab" for c in row_counts.items()],
        "k string, day int, count long",
    )
    affected_df = find_affected_partitions(
        sizes_df, frame(spark, [("a", 4)], "k string, day int"), ["k"], ["day"], 10
    )
    assert values(affected_df.where("before AND NOT changed"), "k", "day") == [
        ("a", 2),
        ("a", 3),
    ]
    assert values(affected_df.where("after AND NOT changed"), "k", "day") == [
        ("a", 5),
        ("a", 6),
    ]
    assert values(affected_df.where("changed"), "k", "day") == [("a", 4)]
