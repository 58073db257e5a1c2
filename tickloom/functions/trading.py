"""Trading signals derived from ``p_up`` and ``p_down``, and transaction cost models."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.prices import BPS
from tickloom.settings import BarSpec, Fees


def confidence() -> Column:
    """Return the greater of ``p_up`` and ``p_down``, ignoring the probability of no move."""
    return F.greatest("p_up", "p_down")


def predicted_side() -> Column:
    """Return 1 (long) or -1 (short). Ties resolve to long."""
    return F.when(F.col("p_up") >= F.col("p_down"), 1).otherwise(-1)


def apply_threshold(side: Column, metric: Column, threshold: Column | float) -> Column:
    """Return ``side`` if ``metric`` is at least ``threshold``, otherwise 0. Never flips the side."""
    return F.when(metric >= threshold, side).otherwise(0)


def signal(threshold: float) -> Column:
    """Return the predicted side if the confidence is at least ``threshold``, otherwise 0."""
    return apply_threshold(predicted_side(), confidence(), threshold)


def forward_notional_column(book_side: str, seconds: int) -> str:
    """Return the column name for notional traded at the ``bid`` or ``ask`` in the next ``seconds``."""
    return f"hit_{book_side}_notional_fwd{seconds}s"


def fill_notional(side: Column, spec: BarSpec) -> Column:
    """Return the forward notional that could fill a resting order: sells if long, buys if short."""
    sell_notional, buy_notional = (
        F.col(forward_notional_column(book_side, spec.horizon_s))
        for book_side in ("bid", "ask")
    )
    return F.when(side == 1, sell_notional).otherwise(buy_notional)


def gross_bps(forward_return: Column, side: Column) -> Column:
    """Return a position's mid-to-mid return before costs, in basis points."""
    return BPS * forward_return * side


class CostModel(Enum):
    """Transaction cost models. They cover different legs, so their results are not comparable.

    ``ONE_WAY`` takes liquidity to enter and ignores the exit, ``ROUND_TRIP`` takes liquidity both
    ways, and ``MAKER`` enters with a resting order and takes liquidity to exit.
    """

    ONE_WAY = "one_way"
    ROUND_TRIP = "round_trip"
    MAKER = "maker"

    @property
    def taker_legs(self) -> int:
        return 2 if self is CostModel.ROUND_TRIP else 1

    def cost_bps(self, fees: Fees) -> Column:
        """Return the cost in basis points from ``spread_bps`` and, if needed, ``exit_spread_bps``."""
        entry_half_spread = 0.5 * F.col("spread_bps")
        exit_half_spread = 0.5 * F.col("exit_spread_bps")
        if self is CostModel.ONE_WAY:
            return entry_half_spread + fees.taker_bps
        if self is CostModel.ROUND_TRIP:
            return entry_half_spread + exit_half_spread + 2 * fees.taker_bps
        return exit_half_spread + (fees.maker_bps + fees.taker_bps)
