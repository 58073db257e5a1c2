"""Input DataFrames and stores shared across query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import features
from tickloom.operators.bars import build_quote_bars
from tickloom.operators.feeds import decode_quotes
from tickloom.operators.normalize import normalize_quotes
from tickloom.sources.features import FeatureStore
from tickloom.sources.quotes import ALL_DATES
from tickloom.sources.tables import Tables
from tickloom.sources.ticks import QUOTES, append_flat_quotes
from tickloom.sources.workspace import new_temp_path


def bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build unlabelled 200 ms bars from the stored quote ticks."""
    return build_quote_bars(Tables(spark, folder).quotes())


def read_feed_quotes(tables: Tables) -> DataFrame:
    """Decode and normalize quotes from the raw top-of-book feed."""
    return normalize_quotes(decode_quotes(tables.feed("ticker")))


def build_mixed_layout_store(spark: SparkSession, folder: str) -> str:
    """Build a new quote store with both hourly and flat daily layouts and return its path."""
    tables = Tables(spark, folder)
    root = new_temp_path(spark, "quotes")
    QUOTES.append(tables.read("tob_ticks"), root)
    append_flat_quotes(tables.read("tob_flat"), root)
    return root


def build_quote_feature_store(spark: SparkSession, folder: str) -> FeatureStore:
    """Build a new store of quote features for all dates."""
    ticks_path = Tables(spark, folder).path("tob_ticks")
    root = new_temp_path(spark, "quote-features")
    return features.build_quote_features(spark, ticks_path, root, date=ALL_DATES)


def build_trade_feature_store(spark: SparkSession, folder: str) -> FeatureStore:
    """Build a new store of quote features enriched with trade flow."""
    trades_path = Tables(spark, folder).path("trade_ticks")
    root = new_temp_path(spark, "trade-features")
    return features.build_trade_features(
        build_quote_feature_store(spark, folder), trades_path, root
    )


def build_depth_feature_store(spark: SparkSession, folder: str) -> FeatureStore:
    """Build a new store of depth features.

    Updates are read from the hourly ``depth_levels`` store if it exists, otherwise from the table.
    """
    source_paths = [
        f"{folder}/depth_levels",
        Tables(spark, folder).path("depth_levels"),
    ]
    return features.build_depth_features(
        spark, source_paths, new_temp_path(spark, "depth-features")
    )
