"""Model samples that combine backward-looking features, labels and trading cost inputs.

The quote sample builders accept a stored feature table, or plain bars labelled in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import prices
from tickloom.functions.statistics import all_not_null
from tickloom.functions.trading import forward_notional_column
from tickloom.operators.bars import with_label
from tickloom.operators.flow import BOOK_SIDES
from tickloom.operators.ordered import OrderedFrame
from tickloom.settings import SERIES, BarSpec

# Input features of each model, in coefficient order.
BASELINE_FEATURES = ("ret_lag1", "ret_lag2", "ret_lag5", "spread_bps", "d_spread_bps")
PRESSURE_FEATURES = ("imb_1", "imb_5", "imb_10", "bid_slope", "ask_slope")
ORDER_FLOW_FEATURES = (
    "imb",
    "ofi",
    "micro_edge_bps",
    "d_imb",
    "d_spread_bps",
    "ofi_s3",
    "ofi_s10",
    "spread_bps",
    "ret_mid_lag1",
    "ret_mid_lag2",
    "ret_micro_lag1",
)
TAKER_FEATURES = (
    "imb",
    "ofi_s3",
    "ofi_s10",
    "micro_edge_bps",
    "d_imb",
    "d_spread_bps",
    "spread_bps",
    "ret_mid_lag1",
    "ret_mid_lag2",
    "ret_micro_lag1",
)

# Outlier limits for spreads and one-second returns, in basis points.
SPREAD_CAP_BPS = 10.0
BASELINE_SPREAD_LIMIT_BPS = 15.0
RETURN_LIMIT_BPS = 50.0

# The longest rolling order-flow sum spans ten rows, and the oldest needs its preceding bar.
LOOKBACK_ROWS = 10


def with_order_flow(
    bars: DataFrame, window: WindowSpec, cap_spread_first: bool
) -> DataFrame:
    """Add `ORDER_FLOW_FEATURES`, which look back `LOOKBACK_ROWS` rows.

    ``ofi`` is the change in bid size minus the change in ask size; an existing ``ofi`` column is
    preserved. ``d_spread_bps`` uses the capped spread if ``cap_spread_first``, else the raw spread.
    """

    def diff(value: Column) -> Column:
        return value - F.lag(value).over(window)

    def trailing_return(price_col: str, lag: int) -> Column:
        return prices.simple_return(
            F.col(price_col), F.lag(price_col, lag).over(window)
        )

    if "ofi" in bars.columns:
        ofi = F.col("ofi")
    elif {"bid_qty", "ask_qty"} <= set(bars.columns):
        ofi = F.coalesce(diff(F.col("bid_qty")) - diff(F.col("ask_qty")), F.lit(0.0))
    else:
        ofi = F.lit(0.0)
    capped_spread = prices.clip_symmetric(F.col("spread_bps"), SPREAD_CAP_BPS)
    bar_features = {
        "ofi": ofi,
        "micro_edge_bps": prices.micro_edge_bps(),
        "d_imb": diff(F.col("imb")),
        "d_spread_bps": diff(
            capped_spread if cap_spread_first else F.col("spread_bps")
        ),
        "spread_bps": capped_spread,
        "ret_mid_lag1": trailing_return("mid", 1),
        "ret_mid_lag2": trailing_return("mid", 2),
        "ret_micro_lag1": trailing_return("microprice", 1),
    }
    rolling_sums = {
        f"ofi_s{n}": F.sum("ofi").over(window.rowsBetween(1 - n, 0)) for n in (3, 10)
    }
    return bars.withColumns(bar_features).withColumns(rolling_sums)


def get_complete_order_flow_features(bars: DataFrame) -> DataFrame:
    """Return the unlabelled features used for live inference, dropping bars with any null feature."""
    add_features = partial(with_order_flow, cap_spread_first=True)
    samples = (
        OrderedFrame.by_time(bars).over_rows(add_features, behind=LOOKBACK_ROWS).rows()
    )
    return _select_complete_rows(samples, ORDER_FLOW_FEATURES)


def baseline_samples(depth_features: DataFrame) -> DataFrame:
    """Build samples for the depth baseline model, replacing outliers rather than capping them.

    Outlier spreads are set to the positive limit and outlier returns to 0. Labels are unchanged.
    """
    spread = F.col("spread_bps")
    forward_return = F.col("ret_1s")
    spread_limit = BASELINE_SPREAD_LIMIT_BPS
    cleaned = depth_features.withColumns(
        {
            "spread_bps": prices.replace_outlier(
                spread, spread, spread_limit, spread_limit
            ),
            "ret_1s": prices.replace_outlier(
                forward_return, forward_return * prices.BPS, RETURN_LIMIT_BPS, 0.0
            ),
        }
    )

    def add_features(bars: DataFrame, window: WindowSpec) -> DataFrame:
        features = {
            f"ret_lag{lag}": prices.simple_return(
                F.col("mid"), F.lag("mid", lag).over(window)
            )
            for lag in (1, 2, 5)
        }
        features["d_spread_bps"] = spread - F.lag(spread).over(window)
        return _with_exit_spread(bars.withColumns(features), window, 1)

    samples = (
        OrderedFrame.by_time(cleaned).over_rows(add_features, behind=5, ahead=1).rows()
    )
    return _select_complete_rows(
        samples, [*BASELINE_FEATURES, "dir_1s", "ret_1s", "exit_spread_bps"]
    )


def logistic_samples(bars: DataFrame, width_ms: int = 200) -> DataFrame:
    """Build top-of-book logistic model samples with a capped one-second return and exit spread."""
    spec = BarSpec(width_ms, horizon_s=1)

    def add_sample_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        features = with_order_flow(
            with_label(df, window, spec), window, cap_spread_first=True
        )
        return _with_exit_spread(features, window, spec.horizon_rows)

    samples = (
        OrderedFrame.by_time(bars)
        .over_rows(add_sample_columns, LOOKBACK_ROWS, spec.horizon_rows)
        .rows()
    )
    capped_return = prices.clip_symmetric(
        F.col("ret_1s"), RETURN_LIMIT_BPS / prices.BPS
    )
    columns = [*ORDER_FLOW_FEATURES, "dir_1s", "ret_1s", "exit_spread_bps"]
    return _select_complete_rows(samples.withColumn("ret_1s", capped_return), columns)


def taker_samples(
    bars: DataFrame, spec: BarSpec = BarSpec(), include_label_ts: bool = False
) -> DataFrame:
    """Build samples for the boosted taker model. Order-flow sums are 0 if ``bars`` has no ``ofi``.

    ``include_label_ts`` adds ``label_ts``, the time at which the label becomes known.
    """
    if "ofi" not in bars.columns:
        bars = bars.withColumn("ofi", F.lit(0.0))

    def add_sample_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        with_label_ts = df.withColumn(
            "label_ts", F.lead("ts", spec.horizon_rows).over(window)
        )
        return with_order_flow(
            with_label(with_label_ts, window, spec), window, cap_spread_first=False
        )

    samples = (
        OrderedFrame.by_time(bars)
        .over_rows(add_sample_columns, LOOKBACK_ROWS, spec.horizon_rows)
        .rows()
    )
    columns = [*TAKER_FEATURES, spec.label_column, spec.return_column]
    return _select_complete_rows(
        samples, [*columns, "label_ts"] if include_label_ts else columns
    )


def maker_samples(bars: DataFrame, spec: BarSpec = BarSpec()) -> DataFrame:
    """Build samples for the boosted maker model from bars with optional trade flow columns.

    Numeric nulls are filled with 0, so the last bars of a series are labelled flat. Fill notional
    uses the horizon's column, falling back to the one-second column and then to 0. The exit spread
    is computed after dropping incomplete samples, and is null at the end of each series.
    """

    def add_sample_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        labelled = with_label(df, window, spec).fillna(0.0)
        return with_order_flow(labelled, window, cap_spread_first=False)

    def add_exit_spread(df: DataFrame, window: WindowSpec) -> DataFrame:
        return _with_exit_spread(df, window, spec.exit_rows)

    def resolve_fill_notional(side: str) -> Column:
        candidates = [
            forward_notional_column(side, seconds) for seconds in (spec.horizon_s, 1)
        ]
        return next(
            (F.col(c) for c in candidates if c in bars.columns), F.lit(0.0)
        ).alias(candidates[0])

    samples = (
        OrderedFrame.by_time(bars)
        .over_rows(add_sample_columns, LOOKBACK_ROWS, spec.horizon_rows)
        .transform(lambda df: df.filter(all_not_null(ORDER_FLOW_FEATURES)))
        .over_rows(add_exit_spread, ahead=spec.exit_rows)
    )
    return samples.rows().select(
        *SERIES,
        "ts",
        *ORDER_FLOW_FEATURES,
        spec.label_column,
        spec.return_column,
        *map(resolve_fill_notional, BOOK_SIDES),
        "exit_spread_bps",
    )


def _with_exit_spread(bars: DataFrame, window: WindowSpec, exit_rows: int) -> DataFrame:
    return bars.withColumn(
        "exit_spread_bps", F.lead("spread_bps", exit_rows).over(window)
    )


def _select_complete_rows(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    return samples.select(*SERIES, "ts", *columns).filter(all_not_null(columns))
