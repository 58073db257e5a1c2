"""Streaming queries that process all available input and return the output as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tickloom.operators.feeds import decode_depth, decode_trades
from tickloom.plans import inputs
from tickloom.sources.tables import Tables
from tickloom.sources.workspace import new_temp_path
from tickloom.streaming import bars, signals
from tickloom.streaming.ingest import distinct_trades
from tickloom.streaming.outages import live_outages


def stream_tob_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build 200 ms quote bars incrementally from the raw quote feed."""
    quotes = inputs.read_feed_quotes(Tables(spark, folder, streaming=True))
    return bars.live_bars(quotes, new_temp_path(spark, "live-bars")).drain()


def stream_trade_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate aggressor notional per 200 ms bucket incrementally from the raw trade feed."""
    trades = decode_trades(Tables(spark, folder, streaming=True).feed("trade"))
    return bars.live_flow(trades, new_temp_path(spark, "live-flow")).drain()


def stream_quote_trade_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join quote bars to subsequent trade flow from two independent streams."""
    streams = Tables(spark, folder, streaming=True)
    quotes = inputs.read_feed_quotes(streams)
    trades = decode_trades(streams.feed("trade"))
    return bars.live_bars_with_flow(
        quotes, trades, new_temp_path(spark, "live-join")
    ).drain()


def stream_order_book(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest size at each price level from the raw depth feed."""
    levels = decode_depth(Tables(spark, folder, streaming=True).feed("depth"))
    return bars.live_book(levels, new_temp_path(spark, "live-book")).drain()


def stream_trade_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate trades that the raw feed redelivers after a reconnect."""
    feed = Tables(spark, folder, streaming=True).feed("trade")
    return distinct_trades(feed, new_temp_path(spark, "distinct-trades")).drain()


def stream_feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps longer than five seconds on each subscription of the three feeds."""
    feeds = Tables(spark, folder, streaming=True).feeds()
    return live_outages(feeds, new_temp_path(spark, "outages")).drain()


def stream_order_flow_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the eleven backward-looking model features incrementally from a tick stream."""
    quotes = Tables(spark, folder, streaming=True).quotes()
    return signals.live_features(quotes, new_temp_path(spark, "live-features")).drain()


def stream_live_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a live model's hit rate per minute from the score and tick streams."""
    streams = Tables(spark, folder, streaming=True)
    root = new_temp_path(spark, "hit-rate")
    return signals.live_hit_rate(streams.quotes(), streams.scores(), root).drain()
