"""Tests for barrier labels and uniqueness weights across a time block boundary."""

from __future__ import annotations

from pytest import approx

from tests.builders import quotes, tick
from tests.support import HOUR, values
from tickloom.operators.barriers import BarrierConfig, compute_barrier_labels
from tickloom.operators.bars import build_quote_bars

START = HOUR - 2000


def test_labels_and_uniqueness_match_hand_computed_values(spark):
    mids = {0: 100.0, 1: 100.5, 2: 102.0, 3: 100.0, 5: 100.1, 6: 100.2, 60: 100.0}
    ticks = [tick(START + 1000 * second, mid, mid) for second, mid in mids.items()]
    crossed_tick = tick(START + 400, 200.0, 199.0)
    config = BarrierConfig(move_bps=100, limit_ms=4000, silence_ms=1000)
    labels_df = compute_barrier_labels(
        build_quote_bars(quotes(spark, [*ticks, crossed_tick])), config
    )
    _, labels, exit_times, weights = zip(
        *values(labels_df, "ts", "label", "exit_ts", "uniqueness")
    )

    assert labels == (1, 1, -1, 0, None, None, None)
    assert [ms and (ms - START) // 1000 for ms in exit_times] == [
        2,
        2,
        3,
        6,
        6,
        None,
        None,
    ]
    # The first two labels overlap on the bar at 2 s; every other bar has a concurrency of one.
    assert weights == (
        approx(0.75),
        approx(0.5),
        approx(1.0),
        approx(1.0),
        None,
        None,
        None,
    )
