"""Triple-barrier labels with uniqueness weights that discount overlapping samples.

See López de Prado, "Advances in financial machine learning", on the triple barrier and uniqueness.
Price paths use time-based windows, so each holds at most as many bars as fit in the time limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import prices
from tickloom.operators.ordered import AT_MS, OrderedFrame
from tickloom.settings import SERIES, STALE_THRESHOLD_MS, Fees

# Sum weights as exact decimals so that a label's uniqueness doesn't depend on how many precede it.
_WEIGHT_TYPE = "decimal(20, 18)"


@dataclass(frozen=True)
class BarrierConfig:
    """Exit conditions: a position closes once the mid moves by ``move_bps``, or after ``limit_ms``.

    A path is incomplete if its last bar is more than ``silence_ms`` before the time limit.
    """

    move_bps: float = 2 * Fees.taker_bps
    limit_ms: int = 30_000
    silence_ms: int = STALE_THRESHOLD_MS

    def __post_init__(self) -> None:
        if self.move_bps <= 0 or self.limit_ms < 1 or self.silence_ms < 0:
            raise ValueError(
                f"need a positive barrier and limit and no negative silence: {self}"
            )


def compute_barrier_labels(
    bars: DataFrame, config: BarrierConfig = BarrierConfig()
) -> DataFrame:
    """Compute ``label, exit_ts, move_bps, uniqueness`` for each bar with a positive, uncrossed quote.

    The label is 1 or -1 at a price barrier, 0 at the time limit, and null if the path is incomplete
    and hit no barrier. ``uniqueness`` is the mean of 1 / concurrency over the bars up to the exit.
    All four columns are null if there is no later bar within the time limit.
    """

    def add_labels(df: DataFrame, window: WindowSpec) -> DataFrame:
        return _with_uniqueness(_with_exits(df, window, config), window)

    valid_bars = bars.filter("0 < bid AND bid <= ask").select(*SERIES, "ts", "mid")
    # A label overlaps those up to one time limit away, and they look ahead by one more time limit.
    limit_ms = config.limit_ms
    labelled = (
        OrderedFrame.by_time(valid_bars)
        .over_clock(add_labels, behind_ms=limit_ms, ahead_ms=2 * limit_ms)
        .rows()
    )
    exit_ts = F.timestamp_millis("exit_ms").alias("exit_ts")
    return labelled.select(*SERIES, "ts", "label", exit_ts, "move_bps", "uniqueness")


def _with_exits(
    bars: DataFrame, window: WindowSpec, config: BarrierConfig
) -> DataFrame:
    def compute_move_bps(bar: Column) -> Column:
        return (bar["mid"] / F.col("mid") - 1) * prices.BPS

    path = F.collect_list(F.struct(AT_MS, "mid")).over(
        window.rangeBetween(1, config.limit_ms)
    )
    barrier_hits = F.filter(
        "path", lambda bar: F.abs(compute_move_bps(bar)) >= config.move_bps
    )
    exit_bar = F.coalesce(F.get(barrier_hits, 0), F.try_element_at("path", F.lit(-1)))
    move_bps = F.col("move_bps")
    duration_ms = F.col("exit_ms") - F.col(AT_MS)
    label = F.when(
        F.abs(move_bps) >= config.move_bps, F.signum(move_bps).cast("int")
    ).when(duration_ms >= config.limit_ms - config.silence_ms, 0)
    return (
        bars.withColumn("path", path)
        .withColumn("last", exit_bar)
        .withColumns(
            {
                "exit_ms": F.col("last")[AT_MS],
                "move_bps": compute_move_bps(F.col("last")),
            }
        )
        .withColumn("label", label)
        .drop("path", "last")
    )


def _with_uniqueness(exits: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``uniqueness`` using running sums of concurrency and weights over entry and exit events."""
    has_label = F.col("label").isNotNull()
    is_exit = F.col("leaves")
    events = F.explode(
        F.when(has_label, F.lit([False, True])).otherwise(F.lit([False]))
    )
    event_ms = F.when(is_exit, F.col("exit_ms")).otherwise(F.col(AT_MS))
    by_event_time = window.orderBy("moment", "leaves")
    by_entry_time = window.orderBy(AT_MS, "leaves")
    preceding, cumulative = (
        by_event_time.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )

    concurrency = F.sum(F.when(is_exit, -1).when(has_label, 1)).over(preceding)
    weight = F.when(~is_exit & (F.col("holders") > 0), 1 / F.col("holders")).otherwise(
        0.0
    )
    totals = {
        "shares": F.sum(weight.cast(_WEIGHT_TYPE)),
        "n_bars": F.count_if(~is_exit),
    }
    weight_sum, n_bars = (
        (F.lead(name).over(by_entry_time) - F.col(name)).cast("double")
        for name in totals
    )
    return (
        exits.withColumn("leaves", events)
        .withColumn("moment", event_ms)
        .withColumn("holders", concurrency)
        .withColumns({name: total.over(cumulative) for name, total in totals.items()})
        .withColumn("uniqueness", F.when(has_label, F.try_divide(weight_sum, n_bars)))
        .filter(~is_exit)
    )
