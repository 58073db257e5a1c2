"""Approximate aggregations using sketches, which keep per-group state small at any tick volume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import prices
from tickloom.functions.clock import HOUR_MS, epoch_day, format_epoch_day, floor_to
from tickloom.operators.feeds import extract_event_times
from tickloom.operators.frames import tagged_union
from tickloom.settings import SERIES

# Represents "all" in the key columns of rollup rows.
WILDCARD = "*"

# Both quantile sketches have a rank error of up to about 1/2000 of the group's row count.
_QUANTILE_ACCURACY = 2000
_KLL_SIZE = 8192

# With 2**14 registers, distinct counts have a standard error of 0.8%.
_HLL_BITS = 14


def compute_spread_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate spread quantiles of quotes with positive prices at day, series and exchange level.

    Each tick is added to one daily sketch, and rollups are computed by merging those sketches.
    """
    bid, ask = F.col("bid"), F.col("ask")
    daily_sketches = (
        quotes.filter((bid > 0) & (ask > 0))
        .select(
            *SERIES,
            epoch_day("ts").alias("day"),
            prices.spread_bps(bid, ask).alias("spread"),
        )
        .groupBy(*SERIES, "day")
        .agg(
            F.count("*").alias("n_ticks"),
            F.kll_sketch_agg_double("spread", _KLL_SIZE).alias("spreads"),
        )
    )
    symbol = F.col("symbol")
    date = format_epoch_day("day")
    wildcard = F.lit(WILDCARD)
    rollup_keys = [
        F.struct(symbol_key.alias("symbol"), date_key.alias("date"))
        for symbol_key, date_key in (
            (symbol, date),
            (symbol, wildcard),
            (wildcard, wildcard),
        )
    ]
    merged_sketch = F.kll_merge_agg_double("spreads", _KLL_SIZE)
    return (
        daily_sketches.select(
            "exchange", F.inline(F.array(*rollup_keys)), "n_ticks", "spreads"
        )
        .groupBy(*SERIES, "date")
        .agg(
            F.sum("n_ticks").alias("n_ticks"),
            *(
                F.kll_sketch_get_quantile_double(merged_sketch, F.lit(p / 100)).alias(
                    f"p{p}"
                )
                for p in (50, 90, 99)
            ),
        )
    )


def compute_feed_latency(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize latency from exchange event time to receive time, per feed, exchange and hour."""
    latency = F.col("ts_recv_ms") - F.col("ts_event_ms")
    hour_start = F.timestamp_millis(floor_to(F.col("ts_recv_ms"), HOUR_MS)).alias(
        "hour_start"
    )
    by_hour = extract_event_times(tagged_union(feeds, "feed")).groupBy(
        "feed", "exchange", hour_start
    )
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        latency, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return by_hour.agg(
        F.count("*").alias("n_messages"),
        F.min(latency).alias("min_ms"),
        F.max(latency).alias("max_ms"),
        *(estimates[index].alias(f"p{p}_ms") for index, p in enumerate(percentiles)),
    )


def count_price_levels(levels: DataFrame) -> DataFrame:
    """Count updates, removals and approximate distinct prices per book side, daily and overall."""
    day = epoch_day(F.timestamp_millis("ts_event_ms")).alias("date")
    daily_sketches = levels.groupBy(*SERIES, "side", day).agg(
        F.count("*").alias("n_updates"),
        F.count_if(F.col("size") <= 0).alias("n_removals"),
        F.hll_sketch_agg(F.xxhash64("price"), _HLL_BITS).alias("prices"),
    )
    rollup_rows = daily_sketches.withColumn(
        "date", F.explode(F.array(format_epoch_day("date"), F.lit(WILDCARD)))
    )
    return rollup_rows.groupBy(*SERIES, "side", "date").agg(
        F.sum("n_updates").alias("n_updates"),
        F.sum("n_removals").alias("n_removals"),
        F.hll_sketch_estimate(F.hll_union_agg("prices")).alias("n_levels"),
    )
