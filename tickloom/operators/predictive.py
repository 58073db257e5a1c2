"""Model-free measures of how well order book features, or another series, predict returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import prices
from tickloom.functions.clock import SECOND_MS, epoch_day, format_epoch_day, add_millis
from tickloom.functions.statistics import (
    correlation,
    ntile_of_position,
    share,
    is_non_constant,
)
from tickloom.operators.bars import build_quote_bars
from tickloom.operators.execution import filter_valid_quotes
from tickloom.operators.ordered import OrderedFrame, running_sum
from tickloom.operators.samples import LOOKBACK_ROWS, RETURN_LIMIT_BPS, with_order_flow
from tickloom.settings import SERIES, BarSpec
from tickloom.sources.workspace import materialize


def compute_imbalance_deciles(
    features: DataFrame, spec: BarSpec = BarSpec()
) -> DataFrame:
    """Summarize forward returns by exact decile of size imbalance, across all series."""
    forward_return = F.col(spec.return_column)
    sort_cols = ["imb", *SERIES, "ts"]
    labelled = features.filter(forward_return.isNotNull()).select(
        *sort_cols, forward_return
    )
    ranked = (
        OrderedFrame.by_value(labelled, (), sort_cols)
        .numbered("position", count="n_rows")
        .rows()
    )
    return ranked.groupBy(
        ntile_of_position(F.col("position"), F.col("n_rows"), 10).alias("decile")
    ).agg(
        F.count("*").alias("n_bars"),
        F.min("imb").alias("min_imb"),
        F.max("imb").alias("max_imb"),
        F.avg(
            prices.clip_symmetric(forward_return * prices.BPS, RETURN_LIMIT_BPS)
        ).alias("avg_ret_bps"),
        share(forward_return > 0).alias("up_share"),
        share(forward_return < 0).alias("down_share"),
    )


def compute_rank_correlations(
    bars: DataFrame,
    features: Sequence[str] = ("imb", "micro_edge_bps", "ofi"),
    horizons: Sequence[int] = (1, 5, 10, 25),
) -> DataFrame:
    """Compute each feature's Spearman correlation with forward returns, per series and bar horizon."""

    def add_features_and_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        future_mids = {h: F.lead("mid", h).over(window) for h in horizons}
        returns = {
            f"ahead_{h}": prices.simple_return(mid, F.col("mid"))
            for h, mid in future_mids.items()
        }
        return with_order_flow(df.withColumns(returns), window, cap_spread_first=True)

    def summarize_pair(feature: str, horizon: int) -> Column:
        x = F.col(f"{feature}_with_ahead_{horizon}")
        y = F.col(f"ahead_{horizon}_with_{feature}")
        return F.struct(
            F.lit(feature).alias("feature"),
            F.lit(horizon).alias("horizon_rows"),
            F.count(x).alias("n_pairs"),
            correlation(x, y).alias("rank_corr"),
        )

    derived = (
        OrderedFrame.by_time(bars)
        .over_rows(add_features_and_returns, LOOKBACK_ROWS, max(horizons))
        .rows()
    )
    ranked = _compute_pairwise_ranks(
        derived, features, [f"ahead_{h}" for h in horizons]
    )
    pair_stats = [
        summarize_pair(feature, horizon) for feature in features for horizon in horizons
    ]
    summary = ranked.groupBy(*SERIES).agg(F.array(*pair_stats).alias("pairs"))
    return summary.select(*SERIES, F.inline_outer("pairs"))


def estimate_price_impact(
    samples: DataFrame, flow_col: str = "ofi_s10", return_col: str = "ret_1s"
) -> DataFrame:
    """Fit an OLS regression of forward return (bps) on order flow, per series and date."""
    x = F.col(flow_col)
    y = F.col(return_col) * prices.BPS
    ols_slope = F.when(
        is_non_constant(y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    ).otherwise(0.0)
    slope = F.when(is_non_constant(x), ols_slope)
    daily_fits = samples.groupBy(*SERIES, epoch_day("ts").alias("date")).agg(
        F.count("*").alias("n_samples"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        (correlation(x, y) ** 2).alias("r2"),
    )
    return daily_fits.withColumn("date", format_epoch_day("date"))


def compute_lead_lag(quotes: DataFrame, max_lag_s: int = 3) -> DataFrame:
    """Cross-correlate each series' one-second returns with those of a reference series.

    The reference is the series with the most ticks. A positive ``lag_s`` means that it leads.
    """

    def add_one_second_return(df: DataFrame, window: WindowSpec) -> DataFrame:
        prev_mid = F.first("mid").over(window.rangeBetween(-SECOND_MS, -SECOND_MS))
        return df.withColumn("ret", prices.simple_return(F.col("mid"), prev_mid))

    reference = (
        quotes.groupBy(*SERIES).count().orderBy(F.desc("count"), *SERIES).first()
    )
    is_reference = F.lit(False)
    if reference is not None:
        is_reference = (F.col("exchange") == reference.exchange) & (
            F.col("symbol") == reference.symbol
        )
    bars_1s = OrderedFrame.by_time(
        build_quote_bars(filter_valid_quotes(quotes), SECOND_MS)
    )
    returns = bars_1s.over_clock(add_one_second_return, behind_ms=SECOND_MS).rows()
    returns = returns.filter(F.col("ret").isNotNull())
    lagged_reference = (
        returns.filter(is_reference)
        .withColumn("lag_s", F.explode(F.sequence(F.lit(-max_lag_s), F.lit(max_lag_s))))
        .select(
            add_millis("ts", F.col("lag_s") * SECOND_MS).alias("ts"),
            "lag_s",
            F.col("ret").alias("leader_ret"),
        )
    )
    pairs = (
        returns.filter(~is_reference)
        .join(lagged_reference, "ts")
        .groupBy(*SERIES, "lag_s")
    )
    return pairs.agg(
        F.count("*").alias("n_pairs"),
        correlation(F.col("ret"), F.col("leader_ret")).alias("corr"),
    )


def _compute_pairwise_ranks(
    bars: DataFrame, left_cols: Sequence[str], right_cols: Sequence[str]
) -> DataFrame:
    """Compute ``a_with_b`` per bar: the average rank of ``a`` in its series where ``b`` is not null.

    Each column is reduced to distinct values with one count per paired column, so it is sorted
    once rather than once per pair.
    """
    paired_cols = {name: right_cols for name in left_cols} | {
        name: left_cols for name in right_cols
    }
    pair_indices = range(max(len(left_cols), len(right_cols)))

    def build_unpivot_struct(col_idx: int, name: str) -> Column:
        not_null = [F.col(other).isNotNull() for other in paired_cols[name]]
        not_null += [F.lit(False)] * (len(pair_indices) - len(not_null))
        flags = [flag.alias(f"paired_{i}") for i, flag in enumerate(not_null)]
        return F.struct(
            F.lit(col_idx).alias("column"), F.col(name).alias("value"), *flags
        )

    unpivot_expr = F.inline(
        F.array(*(build_unpivot_struct(i, name) for i, name in enumerate(paired_cols)))
    )
    unpivoted = materialize(bars.select(*SERIES, "ts", *paired_cols)).select(
        *SERIES, "ts", unpivot_expr
    )
    value_keys = ["value", "column", *SERIES]
    counts = unpivoted.filter(F.col("value").isNotNull()).groupBy(*value_keys)
    counts = counts.agg(
        *(F.count_if(f"paired_{i}").alias(f"ties_{i}") for i in pair_indices)
    )
    ranks = OrderedFrame.by_value(counts, [*SERIES, "column"], ["value"]).running(
        {f"up_to_{i}": running_sum(F.col(f"ties_{i}")) for i in pair_indices}
    )

    def average_rank(col_idx: int, pair_idx: int) -> Column:
        rank = F.col(f"up_to_{pair_idx}") - (F.col(f"ties_{pair_idx}") - 1) / 2
        return F.max(
            F.when((F.col("column") == col_idx) & F.col(f"paired_{pair_idx}"), rank)
        )

    by_bar = unpivoted.join(ranks.rows(), value_keys, "left").groupBy(*SERIES, "ts")
    return by_bar.agg(
        *(
            average_rank(col_idx, pair_idx).alias(f"{name}_with_{other}")
            for col_idx, name in enumerate(paired_cols)
            for pair_idx, other in enumerate(paired_cols[name])
        )
    )
