"""Streaming model features, trading signals from saved models, and signal hit rates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import prices, trading
from tickloom.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    date_hour_partition_columns,
    period_start,
    add_millis,
)
from tickloom.functions.statistics import all_not_null
from tickloom.learning.logistic import with_probabilities
from tickloom.operators.bars import with_quote_metrics
from tickloom.operators.ledger import scores_to_signals
from tickloom.operators.ordered import OrderedFrame
from tickloom.operators.samples import (
    LOOKBACK_ROWS,
    ORDER_FLOW_FEATURES,
    with_order_flow,
)
from tickloom.settings import SERIES, SIGNAL_THRESHOLD, BarSpec
from tickloom.sources.files import ScratchDirectory, parent
from tickloom.sources.store import (
    DAILY_PARTITION_COLUMNS,
    HOURLY_PARTITION_COLUMNS,
    ParquetStore,
)
from tickloom.streaming.bars import to_single_tick_bars
from tickloom.streaming.job import StreamJob
from tickloom.streaming.upsert import (
    upsert_aggregates,
    cached,
    upsert_rows,
    upsert_with_lookback,
    with_batch_id,
)

_BAR_STATE_COLUMNS = ("ts", *HOURLY_PARTITION_COLUMNS, "tick")


def live_features(quotes: DataFrame, root: str, width_ms: int = 200) -> StreamJob:
    """Create a job that computes order-flow features from normalized quotes, as in training."""

    def view(df: DataFrame) -> DataFrame:
        return df.select(*SERIES, "ts", *ORDER_FLOW_FEATURES)

    return _create_recompute_job(quotes, root, width_ms, _compute_features, view)


def live_signals(
    quotes: DataFrame,
    models: DataFrame,
    root: str,
    width_ms: int = 200,
    threshold: float = SIGNAL_THRESHOLD,
) -> StreamJob:
    """Create a job that emits probabilities and a signal per bar with all features and a model.

    The first run snapshots ``models`` into the table directory and later runs reuse the snapshot,
    so retraining never changes the signals of an existing table.
    """
    store = ParquetStore(quotes.sparkSession, root, HOURLY_PARTITION_COLUMNS)
    snapshot_path = store.state_path("models")
    if not store.files.exists(snapshot_path):
        staging_dir = ScratchDirectory(store.spark, parent(snapshot_path))
        models.write.parquet(staging_dir.path)
        staging_dir.rename(staging_dir.path, snapshot_path)
    models = quotes.sparkSession.read.parquet(snapshot_path)

    def score_bars(bars: DataFrame) -> DataFrame:
        scored_df = with_probabilities(
            _compute_features(bars), models, SERIES, ORDER_FLOW_FEATURES, how="left"
        )
        is_complete = all_not_null([*ORDER_FLOW_FEATURES, "p_up"])
        return scored_df.withColumn(
            "signal", F.when(is_complete, trading.signal(threshold))
        )

    def view(df: DataFrame) -> DataFrame:
        signals = df.filter(F.col("signal").isNotNull())
        return signals.select(*SERIES, "ts", "p_up", "p_flat", "p_down", "signal")

    return _create_recompute_job(quotes, root, width_ms, score_bars, view)


def live_hit_rate(
    quotes: DataFrame,
    scores: DataFrame,
    root: str,
    spec: BarSpec = BarSpec(),
    threshold: float = SIGNAL_THRESHOLD,
) -> StreamJob:
    """Create a job that evaluates signals in ``scores`` after one horizon, per series and minute.

    Bars and signals are buffered in a state table, so either can arrive first. Each batch
    recomputes the hours whose signals it can affect.
    """
    signals = scores_to_signals(scores, threshold).withColumns(
        date_hour_partition_columns("ts")
    )
    bars = to_single_tick_bars(quotes, spec.width_ms).drop("n_ticks")
    events = bars.unionByName(signals, allowMissingColumns=True)
    spark = quotes.sparkSession
    summary_store = ParquetStore(
        spark,
        root,
        DAILY_PARTITION_COLUMNS,
        ("minute_start",),
        _summarize_signal_outcomes(events, spec).schema,
    )
    event_store = ParquetStore(
        spark,
        summary_store.state_path("marks"),
        HOURLY_PARTITION_COLUMNS,
        ("ts",),
        with_batch_id(events).schema,
    )

    def get_hour_partitions(df: DataFrame, *offsets_ms: int) -> DataFrame:
        shifted_df = df.withColumn(
            "ts", F.explode(F.array(*(add_millis("ts", ms) for ms in offsets_ms)))
        )
        hour_starts = shifted_df.select(
            *SERIES, period_start("ts", HOUR_MS).alias("ts")
        ).distinct()
        return hour_starts.withColumns(date_hour_partition_columns("ts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_aggregates(
            event_store, batch_df, batch_id, ["ts"], {"tick": F.max, "side": F.max}
        )
        with cached(
            get_hour_partitions(batch_df, -spec.horizon_ms, 0)
        ) as affected_hours:
            context_df = event_store.read_folders(
                get_hour_partitions(affected_hours, 0, HOUR_MS)
            )
            summary_df = _summarize_signal_outcomes(context_df, spec).join(
                affected_hours, list(HOURLY_PARTITION_COLUMNS), "left_semi"
            )
            upsert_rows(summary_store, summary_df, ["minute_start"])

    def view(df: DataFrame) -> DataFrame:
        return df.select(*SERIES, *df.drop(*HOURLY_PARTITION_COLUMNS).columns)

    return StreamJob.for_each_batch(events, summary_store, process_batch, view)


def _create_recompute_job(
    quotes: DataFrame,
    root: str,
    width_ms: int,
    transform: Callable[[DataFrame], DataFrame],
    view: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    bars = to_single_tick_bars(quotes, width_ms).select(*_BAR_STATE_COLUMNS)
    store = ParquetStore(
        quotes.sparkSession,
        root,
        HOURLY_PARTITION_COLUMNS,
        ("ts",),
        transform(bars).schema,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_with_lookback(
            store,
            _merge_bars(batch_df),
            SERIES,
            lambda df: transform(_merge_bars(df)),
            LOOKBACK_ROWS,
        )

    return StreamJob.for_each_batch(bars, store, process_batch, view)


def _merge_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy("ts", *HOURLY_PARTITION_COLUMNS).agg(
        F.max("tick").alias("tick")
    )


def _compute_features(bars: DataFrame) -> DataFrame:
    def with_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_order_flow(df, window, cap_spread_first=True)

    features = OrderedFrame.by_time(with_quote_metrics(bars)).over_rows(
        with_features, behind=LOOKBACK_ROWS
    )
    return features.rows().select(*_BAR_STATE_COLUMNS, *ORDER_FLOW_FEATURES)


def _summarize_signal_outcomes(events: DataFrame, spec: BarSpec) -> DataFrame:
    """Aggregate outcomes by minute. A signal enters at its bar and exits at the horizon's last bar."""

    def with_exit_price(df: DataFrame, window: WindowSpec) -> DataFrame:
        horizon_window = window.rangeBetween(1, spec.horizon_ms)
        return df.withColumn(
            "exit", F.last("mid", ignorenulls=True).over(horizon_window)
        )

    mid = prices.mid(F.col("tick.bid"), F.col("tick.ask"))
    ordered = OrderedFrame.by_time(
        events.select(*SERIES, "ts", "side", mid.alias("mid"))
    )
    entry_mid, exit_mid = F.col("mid"), F.col("exit")
    raw_gross_bps = trading.gross_bps(
        prices.simple_return(exit_mid, entry_mid), F.col("side")
    )
    gross_bps = F.when((entry_mid > 0) & (exit_mid > 0), raw_gross_bps)
    return (
        ordered.over_clock(with_exit_price, ahead_ms=spec.horizon_ms)
        .rows()
        .filter(F.col("side").isNotNull())
        .groupBy(*SERIES, period_start("ts", MINUTE_MS).alias("minute_start"))
        .agg(
            F.count("*").alias("n_signals"),
            F.count(gross_bps).alias("n_settled"),
            F.count_if(gross_bps > 0).alias("n_hits"),
            F.avg(gross_bps).alias("avg_gross_bps"),
        )
        .withColumns(date_hour_partition_columns("minute_start"))
    )
