"""As-of joins of trades and depth bars to quotes, with execution and liquidity metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import prices
from tickloom.functions.clock import HOUR_MS, SECOND_MS, floor_to
from tickloom.functions.statistics import share, sum_if
from tickloom.functions.trading import CostModel, gross_bps
from tickloom.operators.bars import get_last_ticks
from tickloom.operators.ordered import AT_MS, TICK_BLOCK_MS, OrderedFrame
from tickloom.settings import SERIES, STALE_THRESHOLD_MS, BarSpec, Fees


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the normalized quotes that have prices and are not crossed."""
    return quotes.filter(prices.is_valid_quote(F.col("bid"), F.col("ask")))


def join_quote_as_of(
    probes: DataFrame,
    at_ms: Column,
    quotes: DataFrame,
    max_age_ms: int = STALE_THRESHOLD_MS,
    block_ms: int = TICK_BLOCK_MS,
    fields: Sequence[str] = ("bid", "ask"),
) -> DataFrame:
    """Add the ``fields`` and ``quote_age_ms`` of the latest valid quote at or before ``at_ms``.

    The added columns are null if that quote is older than ``max_age_ms``. This uses a union and a
    window over time blocks instead of a row-to-row join, so ``probes`` should have only a few rows
    per series and millisecond.
    """
    latest_quotes = (
        filter_valid_quotes(quotes)
        .groupBy(F.unix_millis("ts").alias("instant"), *SERIES)
        .agg(F.max(F.struct("ts", "u", *fields)).alias("quote"))
    )
    events = probes.withColumns(
        {"instant": at_ms, "is_probe": F.lit(True)}
    ).unionByName(latest_quotes, allowMissingColumns=True)

    def forward_fill_quote(df: DataFrame, window: WindowSpec) -> DataFrame:
        running_window = window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(
            "quote", F.last("quote", ignorenulls=True).over(running_window)
        )

    ordered = OrderedFrame.by_time(events, at_ms=F.col("instant"), block_ms=block_ms)
    merged = (
        ordered.over_clock(forward_fill_quote, behind_ms=max_age_ms)
        .rows()
        .filter("is_probe")
    )
    age_ms = F.col("instant") - F.unix_millis("quote.ts")
    quote_columns = {name: F.col(f"quote.{name}") for name in fields} | {
        "quote_age_ms": age_ms
    }
    fresh_columns = {
        name: F.when(age_ms <= max_age_ms, value)
        for name, value in quote_columns.items()
    }
    return merged.withColumns(fresh_columns).drop("instant", "is_probe", "quote")


def with_prevailing_quote(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each trade with its prevailing quote and the effective spread paid by the taker.

    Quotes are looked up per distinct timestamp and joined back, so a burst of trades in one
    millisecond needs one lookup and a regular equi-join that Spark can split across tasks.
    """
    join_keys = ["ts_trade_ms", *SERIES]
    prevailing_quotes = join_quote_as_of(
        trades.select(*join_keys).distinct(), F.col("ts_trade_ms"), quotes
    )
    side = F.when(F.col("is_buyer_maker"), -1).otherwise(1)
    mid = prices.mid(F.col("bid"), F.col("ask"))
    return trades.join(prevailing_quotes, join_keys, "left").select(
        *SERIES,
        "ts_trade_ms",
        "price",
        "qty",
        side.alias("side"),
        "bid",
        "ask",
        "quote_age_ms",
        (2 * side * (F.col("price") - mid) / mid * prices.BPS).alias(
            "effective_spread_bps"
        ),
    )


def compute_maker_markouts(
    trades: DataFrame, quotes: DataFrame, horizons_s: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Compute maker markouts against the mid at each horizon after a fill, per series and side.

    A markout is linear in ``mid / price``, so trades are pre-aggregated per timestamp.
    """
    price = F.col("price")
    notional = F.col("notional_usdt")
    is_valid = (price > 0) & (notional > 0)
    trade_totals = trades.groupBy(*SERIES, "is_buyer_maker", "ts_trade_ms").agg(
        F.count("*").alias("n_trades"),
        F.count_if(is_valid).alias("count"),
        sum_if(is_valid, 1.0 / price).alias("count_per_price"),
        sum_if(is_valid, notional).alias("notional"),
        sum_if(is_valid, notional / price).alias("notional_per_price"),
    )
    probes = trade_totals.withColumn(
        "horizon_s", F.explode(F.array(*map(F.lit, horizons_s)))
    )
    joined = join_quote_as_of(
        probes, F.col("ts_trade_ms") + F.col("horizon_s") * SECOND_MS, quotes
    )
    mid = prices.mid(F.col("bid"), F.col("ask"))
    maker_side = F.when(F.col("is_buyer_maker"), 1).otherwise(-1)

    def mean_markout(weight: str) -> Column:
        markout = maker_side * (mid * F.col(f"{weight}_per_price") - F.col(weight))
        return (
            F.try_divide(F.sum(markout), sum_if(mid.isNotNull(), weight)) * prices.BPS
        )

    return joined.groupBy(*SERIES, "is_buyer_maker", "horizon_s").agg(
        F.sum("n_trades").alias("n_trades"),
        sum_if(mid.isNotNull(), "count").alias("n_marked"),
        mean_markout("count").alias("avg_markout_bps"),
        mean_markout("notional").alias("weighted_markout_bps"),
    )


def compute_delay_sensitivity(
    signals: DataFrame,
    quotes: DataFrame,
    delays_ms: Sequence[int] = (0, 50, 200, 500, 1000),
    spec: BarSpec = BarSpec(),
    fees: Fees = Fees(),
) -> DataFrame:
    """Compute signal performance per series and entry delay.

    A trade enters at the prevailing quote after the delay and exits at the prevailing quote at the
    signal's horizon, paying round-trip taker costs. Signals missing any of these quotes are
    excluded, so every delay is measured on the same trades.
    """
    offsets = sorted({*delays_ms, spec.horizon_ms})
    probes = signals.distinct().withColumn("offset_ms", F.explode(F.lit(offsets)))
    joined = join_quote_as_of(probes, F.unix_millis("ts") + F.col("offset_ms"), quotes)
    quote_paths = (
        joined.filter(F.col("bid").isNotNull())
        .groupBy("ts", *SERIES, "side")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset_ms", "bid", "ask"))).alias(
                "path"
            )
        )
        .filter(F.size("path") == len(offsets))
    )
    exit_quote = F.col("path")[offsets.index(spec.horizon_ms)]
    entry_prices = (F.col("bid"), F.col("ask"))
    exit_prices = (exit_quote["bid"], exit_quote["ask"])
    trades = quote_paths.select("*", F.inline("path")).withColumns(
        {
            "spread_bps": prices.spread_bps(*entry_prices),
            "exit_spread_bps": prices.spread_bps(*exit_prices),
        }
    )
    gross = gross_bps(
        prices.simple_return(prices.mid(*exit_prices), prices.mid(*entry_prices)),
        F.col("side"),
    )
    return (
        trades.filter(F.col("offset_ms").isin(*delays_ms))
        .groupBy(*SERIES, F.col("offset_ms").alias("delay_ms"))
        .agg(
            F.count("*").alias("n_trades"),
            share(gross > 0).alias("hit"),
            F.avg(gross).alias("avg_gross_bps"),
            F.avg(gross - CostModel.ROUND_TRIP.cost_bps(fees)).alias("avg_net_bps"),
        )
    )


def compute_depth_agreement(depth_bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compare bars inferred from depth updates with the actual quotes, per series and date."""
    bid, ask = F.col("bid"), F.col("ask")
    error_bps = (
        F.abs(prices.simple_return(F.col("mid"), prices.mid(bid, ask))) * prices.BPS
    )
    joined = join_quote_as_of(depth_bars, F.col("ts_event_ms"), quotes)
    return joined.groupBy(*SERIES, "date").agg(
        F.count("*").alias("n_bars"),
        F.count_if(F.col("spread") < 0).alias("n_crossed"),
        F.count(bid).alias("n_matched"),
        F.count_if(F.col("best_bid") == bid).alias("n_same_bid"),
        F.count_if(F.col("best_ask") == ask).alias("n_same_ask"),
        F.avg(error_bps).alias("mean_error_bps"),
        F.max(error_bps).alias("max_error_bps"),
    )


def compute_hourly_liquidity(quotes: DataFrame) -> DataFrame:
    """Compute the time-weighted spread and notional of valid quotes per series and hour.

    A quote is active until it is replaced or goes stale. The last quote of a series is excluded.
    """

    def with_next_timestamp(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next_ms", F.lead(AT_MS).over(window))

    ordered = OrderedFrame.by_time(
        get_last_ticks(quotes, width_ms=1), block_ms=TICK_BLOCK_MS
    )
    bid, ask = F.col("tick.bid"), F.col("tick.ask")
    intervals = ordered.over_rows(with_next_timestamp, ahead=1).rows()
    intervals = intervals.filter(
        F.col("next_ms").isNotNull() & prices.is_valid_quote(bid, ask)
    )

    start = F.unix_millis("ts")
    stop = F.least("next_ms", start + STALE_THRESHOLD_MS)
    hours = F.sequence(
        floor_to(start, HOUR_MS), floor_to(stop - 1, HOUR_MS), F.lit(HOUR_MS)
    )
    duration_ms = F.least(stop, F.col("hour_ms") + HOUR_MS) - F.greatest(
        start, "hour_ms"
    )

    def time_weighted_avg(value: Column) -> Column:
        return F.sum(value * duration_ms) / F.sum(duration_ms)

    return (
        intervals.withColumn("hour_ms", F.explode(hours))
        .groupBy(*SERIES, F.timestamp_millis("hour_ms").alias("hour_start"))
        .agg(
            F.sum(duration_ms).alias("covered_ms"),
            time_weighted_avg(prices.spread_bps(bid, ask)).alias("avg_spread_bps"),
            time_weighted_avg(bid * F.col("tick.bid_qty")).alias("avg_bid_notional"),
            time_weighted_avg(ask * F.col("tick.ask_qty")).alias("avg_ask_notional"),
        )
    )
