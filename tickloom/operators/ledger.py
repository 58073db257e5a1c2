"""Build decisions and trades from predicted probabilities, and compute trade performance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import prices, trading
from tickloom.functions.clock import DAY_MS, MINUTE_MS, period_start
from tickloom.functions.statistics import share
from tickloom.functions.trading import CostModel
from tickloom.operators.frames import BAR_KEY, left_join_lookup, get_shuffle_partitions
from tickloom.operators.ordered import OrderedFrame, running_max, running_sum
from tickloom.settings import SERIES, SIGNAL_THRESHOLD, BarSpec, Fees
from tickloom.sources.workspace import materialize

# A net return must exceed this, in basis points, to count as a win rather than as noise.
_WIN_THRESHOLD_BPS = 1e-9


def with_scores(
    bars: DataFrame, scores: DataFrame, missing: float | None = 0.0
) -> DataFrame:
    """Deduplicate and join the logged ``p_up`` and ``p_down``, filling nulls with ``missing``."""
    score_columns = ["p_up", "p_down"]
    deduplicated = scores.groupBy(*BAR_KEY).agg(
        *(F.max(name).alias(name) for name in score_columns)
    )
    joined = left_join_lookup(bars, deduplicated, BAR_KEY)
    return joined if missing is None else joined.fillna(missing, score_columns)


def scores_to_signals(
    scores: DataFrame, threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Return the ``side`` of each confident score, keeping duplicates and treating nulls as 0."""
    side = trading.signal(threshold).alias("side")
    return (
        scores.fillna(0.0, ["p_up", "p_down"])
        .select(*SERIES, "ts", side)
        .filter("side != 0")
    )


def apply_decision_gates(
    scored_bars: DataFrame,
    spec: BarSpec = BarSpec(),
    threshold: float = SIGNAL_THRESHOLD,
    edge_bps: float = 0.01,
    fill_usdt: float = 50.0,
) -> DataFrame:
    """Return each bar's decision after the confidence, micro-edge and fill gates."""
    signal = trading.signal(threshold)
    after_edge = trading.apply_threshold(
        signal, F.abs(prices.micro_edge_bps()), edge_bps
    )
    after_fill = trading.apply_threshold(
        after_edge, trading.fill_notional(signal, spec), fill_usdt
    )
    return scored_bars.select(
        *SERIES,
        "ts",
        "p_up",
        "p_down",
        signal.alias("signal"),
        after_edge.alias("after_edge"),
        after_fill.alias("after_fill"),
    )


def build_signal_trades(
    scored_samples: DataFrame,
    spec: BarSpec = BarSpec(),
    threshold: float = SIGNAL_THRESHOLD,
) -> DataFrame:
    """Build one independent trade per confident sample, with gross return and entry/exit spreads."""
    side = trading.predicted_side()
    return scored_samples.filter(trading.confidence() >= threshold).select(
        *SERIES,
        "ts",
        side.alias("side"),
        (side == F.col(spec.label_column)).alias("is_hit"),
        trading.gross_bps(F.col(spec.return_column), side).alias("gross_bps"),
        "spread_bps",
        "exit_spread_bps",
    )


def build_cost_ledger(trades: DataFrame, fees: Fees = Fees()) -> DataFrame:
    """Add each trade's net return under every cost model and drop the spread columns."""
    net_columns = {
        f"{model.value}_net_bps": _net_bps(model, fees) for model in CostModel
    }
    return trades.withColumns(net_columns).drop("spread_bps", "exit_spread_bps")


def compute_net_results(
    trades: DataFrame, cost_model: CostModel = CostModel.ONE_WAY, fees: Fees = Fees()
) -> DataFrame:
    """Return ``side`` and ``net_bps`` per trade, dropping trades the cost model cannot price."""
    net_results = trades.select(
        *SERIES, "ts", "side", _net_bps(cost_model, fees).alias("net_bps")
    )
    return net_results.filter(F.col("net_bps").isNotNull())


def compute_fee_sensitivity(
    trades: DataFrame,
    taker_fees_bps: Sequence[float] = (1.0, 2.5, 5.0, 7.5),
    fees: Fees = Fees(),
) -> DataFrame:
    """Compute mean net return, win rate and break-even fee per series, cost model and taker fee."""
    scenarios = [
        F.struct(
            F.lit(model.value).alias("cost_model"),
            F.lit(float(fee)).alias("taker_fee_bps"),
            _net_bps(model, replace(fees, taker_bps=fee)).alias("net"),
            (_net_bps(model, replace(fees, taker_bps=0.0)) / model.taker_legs).alias(
                "bearable_fee"
            ),
        )
        for model in CostModel
        for fee in taker_fees_bps
    ]
    repriced = trades.select(*SERIES, F.inline(F.array(*scenarios))).filter(
        F.col("net").isNotNull()
    )
    return repriced.groupBy(*SERIES, "cost_model", "taker_fee_bps").agg(
        F.count("*").alias("n_trades"),
        F.avg("net").alias("avg_net_bps"),
        share(F.col("net") > _WIN_THRESHOLD_BPS).alias("win_rate"),
        F.avg("bearable_fee").alias("break_even_fee_bps"),
    )


def compute_drawdown(results: DataFrame) -> DataFrame:
    """Compute cumulative net return, its peak (at least 0) and drawdown from `compute_net_results`."""
    cumulative_net = F.col("cum_net_bps")
    peak = F.greatest("peak_bps", F.lit(0.0))
    equity_curve = (
        OrderedFrame.by_time(materialize(results.select(*SERIES, "ts", "net_bps")))
        .running(
            {
                "trade_no": running_sum(F.lit(1)),
                "cum_net_bps": running_sum(F.col("net_bps")),
            }
        )
        .running({"peak_bps": running_max(cumulative_net)})
    )
    return equity_curve.rows().select(
        *SERIES,
        "ts",
        "trade_no",
        "net_bps",
        cumulative_net,
        peak.alias("peak_bps"),
        (peak - cumulative_net).alias("drawdown_bps"),
    )


def bootstrap_mean(
    results: DataFrame,
    block_ms: int = MINUTE_MS,
    resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute a block bootstrap confidence interval for each series' mean net return.

    Overlapping trades are dependent, so time blocks are resampled instead of trades. Hash-based
    sampling and decimal sums make the interval independent of row order and partitioning.
    """
    block_totals = results.groupBy(
        *SERIES, period_start("ts", block_ms).alias("ts")
    ).agg(
        F.count("*").alias("trades"),
        F.sum(F.col("net_bps").cast("decimal(28, 12)")).alias("net"),
    )
    ordered = OrderedFrame.by_time(materialize(block_totals), block_ms=DAY_MS)
    blocks = ordered.numbered("block_no", count="n_blocks").rows()

    # Resample 0 includes every block once, which gives the observed mean.
    resample = F.col("resample")
    sampled_block = F.pmod(
        F.xxhash64(F.lit(seed), *SERIES, "block_no", resample), F.col("n_blocks")
    )
    draws = (
        blocks.select(*SERIES, "block_no", "n_blocks")
        # Repartition explicitly, or Spark would size tasks by the much smaller pre-explode input.
        .repartition(get_shuffle_partitions(results), *SERIES, "block_no")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn(
            "block_no",
            F.when(resample == 0, F.col("block_no")).otherwise(sampled_block),
        )
    )
    means = (
        draws.join(blocks.drop("n_blocks"), ["block_no", *SERIES])
        .groupBy(*SERIES, "n_blocks", "resample")
        .agg(F.sum("trades").alias("trades"), F.sum("net").cast("double").alias("net"))
        .withColumn("mean", F.col("net") / F.col("trades"))
    )
    sorted_means = F.sort_array(F.collect_list(F.when(resample > 0, F.col("mean"))))
    tail_rank = max(1, round(resamples * (1 - confidence_level) / 2))
    return means.groupBy(*SERIES).agg(
        F.min_by("trades", resample).alias("n_trades"),
        F.max("n_blocks").alias("n_blocks"),
        F.min_by("mean", resample).alias("avg_net_bps"),
        F.element_at(sorted_means, tail_rank).alias("ci_low"),
        F.element_at(sorted_means, -tail_rank).alias("ci_high"),
    )


def _net_bps(cost_model: CostModel, fees: Fees) -> Column:
    return F.col("gross_bps") - cost_model.cost_bps(fees)
