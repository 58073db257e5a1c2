"""End-to-end research pipelines, from raw feeds to published metrics, each in one application."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.jobs.evaluation import (
    compare_book_pressure,
    evaluate_maker,
    evaluate_taker,
    publish_grid,
)
from tickloom.jobs.features import (
    build_depth_features,
    build_quote_features,
    build_trade_features,
)
from tickloom.operators.depth import preview_markouts
from tickloom.operators.order_book import build_book_snapshots, compute_depth_pressure
from tickloom.operators.sweeps import Strategy, both_grids
from tickloom.settings import DEPTH_BARS, BarSpec, Fees, Folds
from tickloom.sources.quotes import ALL_DATES
from tickloom.sources.reports import publish, utc_stamp
from tickloom.sources.ticks import DEPTH
from tickloom.sources.workspace import materialize
from tickloom.streaming import job
from tickloom.streaming.ingest import ingest_depth, ingest_quotes, ingest_trades


def run_research(
    ticker_feed: DataFrame,
    trade_feed: DataFrame,
    output_dir: str,
    spec: BarSpec = BarSpec(),
    fees: Fees = Fees(),
    folds: Folds | None = None,
    collect_seconds: float = 0.0,
) -> DataFrame:
    """Ingest two streams, build both feature stores, and publish and return the taker/maker grids.

    The streams run for ``collect_seconds`` and are then drained. All output is written under
    ``output_dir``. A failed stage aborts the run, and rerunning resumes it: ingestion continues
    from its checkpoints, and every later stage overwrites its own results.
    """
    spark = ticker_feed.sparkSession
    quotes_path = f"{output_dir}/quotes"
    trades_path = f"{output_dir}/trades"
    metrics_path = f"{output_dir}/metrics"

    ingest_streams = [
        ingest_quotes(ticker_feed, quotes_path),
        ingest_trades(trade_feed, trades_path),
    ]
    job.run(ingest_streams, collect_seconds)
    quote_store = build_quote_features(
        spark, quotes_path, f"{output_dir}/quote_features", spec, ALL_DATES
    )
    trade_store = build_trade_features(
        quote_store, trades_path, f"{output_dir}/trade_features", spec
    )

    run_timestamp = utc_stamp()
    taker_grid = evaluate_taker(quote_store.bars(spec), spec, fees, folds)
    taker_grid = publish_grid(
        taker_grid, Strategy.taker(spec, fees), metrics_path, run_timestamp
    )
    maker_grid = evaluate_maker(trade_store.bars(spec), spec, fees, folds)
    maker_grid = publish_grid(
        maker_grid, Strategy.maker(spec, fees), metrics_path, run_timestamp
    )
    return both_grids(taker_grid, maker_grid)


def run_depth_research(
    depth_feed: DataFrame,
    store_path: str,
    output_dir: str,
    fees: Fees = Fees(),
    folds: Folds = Folds(),
    collect_seconds: float = 0.0,
) -> DataFrame:
    """Ingest a depth stream into ``store_path`` and evaluate book pressure on the whole store.

    The features, their preview and the result of `compare_book_pressure` are written under
    ``output_dir``. Failure and resume behaviour is the same as in `run_research`.
    """
    spark = depth_feed.sparkSession
    run_timestamp = utc_stamp()
    job.run([ingest_depth(depth_feed, store_path)], collect_seconds)
    features_df = build_depth_features(
        spark, [store_path], f"{output_dir}/depth_features"
    ).bars(DEPTH_BARS)
    publish(
        preview_markouts(features_df),
        f"{output_dir}/previews",
        "depth_features",
        run_timestamp,
    )
    pressure_df = compute_depth_pressure(
        build_book_snapshots(DEPTH.read(spark, store_path))
    )
    comparison_df = materialize(
        compare_book_pressure(features_df, pressure_df, fees, folds)
    )
    publish(
        comparison_df, f"{output_dir}/metrics", "book_pressure_folds", run_timestamp
    )
    return comparison_df
