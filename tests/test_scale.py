"""Test the query plan properties that determine scalability on a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.builders import quotes, tick
from tests.support import HOUR, MIDNIGHT
from tickloom.operators import frames
from tickloom.operators.execution import with_prevailing_quote
from tickloom.operators.ordered import OrderedFrame
from tickloom.operators.predictive import compute_rank_correlations
from tickloom.plans.features import queries as features
from tickloom.plans.samples import queries as samples
from tickloom.sources.quotes import scan_quotes
from tickloom.sources.workspace import materialize, get_shared_dir


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def test_window_partitions_are_bounded_by_block_size(spark):
    bars_per_hour = HOUR // 200
    series_df = spark.range(20 * bars_per_hour).select(
        F.lit("venue").alias("exchange"),
        F.lit("AAA").alias("symbol"),
        F.timestamp_millis(F.col("id") * 200).alias("ts"),
    )

    def add_partition_size(df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn("held", F.count("*").over(unbounded_window))

    sizes_df = (
        OrderedFrame.by_time(series_df)
        .over_rows(add_partition_size, behind=10, ahead=10)
        .rows()
    )
    assert {row.held for row in sizes_df.select("held").distinct().collect()} == {
        bars_per_hour,
        800,
    }


@pytest.mark.parametrize(
    "query",
    [features.l2_best_quotes, samples.baseline_samples, samples.tob_logistic_samples],
)
def test_chained_windows_scan_input_once(spark, small_tables, query):
    plan = get_final_plan(query(spark, small_tables))
    assert plan.count("FileScan") == 1
    assert "SinglePartition" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables, capsys):
    scan_quotes(spark, f"{small_tables}/tob_ticks.parquet", date="2025-03-04").explain(
        "formatted"
    )
    assert f"GreaterThanOrEqual(ts_recv_ms,{MIDNIGHT})" in capsys.readouterr().out
    features.trade_flow_buckets(spark, small_tables).explain("formatted")
    [read_schema] = [
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    ]
    assert "notional_usdt" in read_schema and "price" not in read_schema


def test_trade_bursts_and_tied_values_use_skew_join(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "2k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    ids_df = session.range(0, 8000, numPartitions=8)
    key_exprs = ["'venue' exchange", "'AAA' symbol"]
    burst_df = ids_df.selectExpr(
        *key_exprs, "5L ts_trade_ms", "id price", "1 qty", "true is_buyer_maker"
    )
    joined_df = with_prevailing_quote(materialize(burst_df), quotes(session, [tick(1)]))
    assert "skew=true" in get_final_plan(joined_df)

    book_exprs = ["100d mid", "100d microprice", "1d spread_bps", "id / 8000 imb"]
    constant_mid_df = ids_df.selectExpr(
        *key_exprs, f"timestamp_millis(id * {HOUR // 100}) ts", *book_exprs
    )
    assert "skew=true" in get_final_plan(
        compute_rank_correlations(materialize(constant_mid_df), ["imb"], [1])
    )


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    def has_broadcast_hint(n_rows):
        df = frames.broadcast_if_small(spark.range(n_rows))
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(frames.MAX_BROADCAST_ROWS) and not has_broadcast_hint(
        frames.MAX_BROADCAST_ROWS + 1
    )


def test_cluster_requires_checkpoint_dir():
    def make_fake_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:/work/"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))
