"""Training and evaluation of price direction models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from tickloom.jobs.research import run_depth_research, run_research
from tickloom.operators import samples
from tickloom.operators.feeds import decode_trades
from tickloom.operators.folds import assign_folds
from tickloom.operators.samples import ORDER_FLOW_FEATURES, TAKER_FEATURES
from tickloom.plans import inputs
from tickloom.settings import DEPTH_BARS, LOGISTIC_FOLDS, SERIES, Folds
from tickloom.sources.tables import Tables
from tickloom.sources.ticks import DEPTH
from tickloom.sources.workspace import new_temp_path

HOLDOUT_START = dt.datetime(2025, 3, 20, tzinfo=dt.UTC)

_PROBABILITY_COLUMNS = ("p_up", "p_flat", "p_down")


def feeds_to_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Run the research pipeline from the raw quote and trade feeds to both evaluation grids."""
    feeds = Tables(spark, folder, streaming=True).feeds("ticker", "trade")
    return run_research(
        feeds["ticker"], feeds["trade"], new_temp_path(spark, "research")
    )


def depth_research_run(spark: SparkSession, folder: str) -> DataFrame:
    """Append the depth feed to the store and compare the baseline with and without book data."""
    store_path = new_temp_path(spark, "depth")
    DEPTH.append(Tables(spark, folder).levels(), store_path)
    feed = Tables(spark, folder, streaming=True).feed("depth")
    return run_depth_research(feed, store_path, new_temp_path(spark, "depth-research"))
