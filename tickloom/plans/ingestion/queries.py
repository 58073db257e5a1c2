"""Queries that ingest raw feeds into tick stores and audit message outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.maintenance import audit_feeds
from tickloom.operators.sketches import compute_feed_latency
from tickloom.sources.tables import Tables
from tickloom.sources.workspace import new_temp_path
from tickloom.streaming import ingest


def ingest_book_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the top-of-book feed into an hourly tick store and return its contents."""
    feed = Tables(spark, folder, streaming=True).feed("ticker")
    return ingest.ingest_quotes(feed, new_temp_path(spark, "quotes")).drain()


def ingest_agg_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the aggregate-trade feed into an hourly tick store and return its contents."""
    feed = Tables(spark, folder, streaming=True).feed("trade")
    return ingest.ingest_trades(feed, new_temp_path(spark, "trades")).drain()


def ingest_depth_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order book feed into an hourly store of level updates and return its contents."""
    feed = Tables(spark, folder, streaming=True).feed("depth")
    return ingest.ingest_depth(feed, new_temp_path(spark, "depth")).drain()


def feed_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages from all feeds by validation status and quarantine the rejected ones."""
    return audit_feeds(
        Tables(spark, folder).feeds(), new_temp_path(spark, "quarantine")
    )


def approx_feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trade and depth feed latency percentiles per exchange and hour."""
    return compute_feed_latency(Tables(spark, folder).feeds("trade", "depth"))
