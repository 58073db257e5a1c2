"""Tests for bars, labels, trade flow and samples against hand-computed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.builders import (
    level,
    levels,
    make_edge_case_ticks,
    make_single_series_df,
    quotes,
    tick,
    trade,
    trades,
)
from tests.support import MIDNIGHT, assert_same_rows, values
from tickloom.operators import bars, depth, flow, samples
from tickloom.operators.normalize import normalize_quotes
from tickloom.settings import BarSpec, Folds

SECOND_BARS = BarSpec(1000, 1)


def test_bar_spec_widths_and_horizons():
    assert [BarSpec.parse(w).resample for w in (100, " 300MS ", "1s")] == [
        "100ms",
        "300ms",
        "1000ms",
    ]
    assert (BarSpec(300, 2).horizon_rows, BarSpec(300, 2).exit_rows) == (6, 7)
    assert BarSpec(2000, 5).horizon_rows == 1
    for width in ("fast", "0ms", "1.5s"):
        with pytest.raises(ValueError):
            BarSpec.parse(width)
    with pytest.warns(UserWarning, match="embargo"):
        assert Folds.for_bars(BarSpec(100, 5)).embargo == 20


def test_buckets_are_right_closed(spark):
    times = (0, 100, 200, 201, 650)
    bars_df = bars.build_quote_bars(
        quotes(spark, [tick(ms, bid=float(ms)) for ms in times])
    )
    assert values(bars_df, "ts", "bid") == [(0, 0), (200, 200), (400, 201), (800, 650)]
    buckets_df = flow.aggregate_flow_buckets(trades(spark, map(trade, times)))
    assert values(buckets_df, "ts", "n_trades") == [
        (-200, 1),
        (0, 2),
        (200, 1),
        (600, 1),
    ]


def test_last_tick_breaks_ties_by_update_id_then_values(spark):
    rows = [
        tick(10, bid=9.0),
        tick(10, bid=1.0, u=2),
        tick(10, bid=2.0, u=2),
        tick(9, bid=8.0, u=3),
    ]
    assert values(bars.build_quote_bars(quotes(spark, rows)), "bid") == [2.0]


def test_metrics_for_normal_and_empty_order_books(spark):
    rows = [
        tick(200, bid_sz=3.0),
        tick(400, bid_sz=0.0, ask_sz=0.0),
        tick(600, 0.0, 0.0, 0.0, 0.0),
    ]
    assert values(
        bars.build_quote_bars(quotes(spark, rows)), "ts", *bars.METRIC_COLUMNS
    ) == [
        (
            200,
            100.0,
            200.0,
            approx(0.499999999875, rel=1e-12),
            approx(100.499999974875, rel=1e-12),
        ),
        (400, 100.0, 200.0, 0.0, 0.0),
        (600, 0.0, None, 0.0, 0.0),
    ]


def test_labels_use_row_offsets_and_treat_null_returns_as_flat(spark):
    mids = {1000: 100.0, 2000: 101.0, MIDNIGHT: 101.0, MIDNIGHT + 9000: 99.0}
    features_df = bars.quote_features(
        quotes(spark, [tick(t, m, m) for t, m in mids.items()]), SECOND_BARS
    )
    assert [
        row[1:] for row in values(features_df, "ts", "ret_1s", "dir_1s", "date")
    ] == [
        (approx(0.01), 1, "1970-01-01"),
        (0.0, 0, "1970-01-01"),
        (approx(-2 / 101), -1, "2025-03-04"),
        (None, 0, "2025-03-04"),
    ]


def test_normalizes_epoch_ntz_and_string_timestamps(spark):
    def normalize_to_micros(time_column, times):
        raw_df = make_single_series_df(
            spark, [(t, 1.0, 2.0) for t in times], f"{time_column}, B double, a double"
        )
        return values(
            normalize_quotes(raw_df).selectExpr("unix_micros(ts) AS us"), "us"
        )

    start_us = MIDNIGHT * 1000
    assert normalize_to_micros(
        "TS_NS bigint", [start_us * 1000, start_us * 1000 + 1]
    ) == [start_us, start_us + 1]
    # This wall-clock time doesn't exist in the session time zone (DST gap).
    dst_gap_time = dt.datetime(2025, 3, 9, 2, 30, 0, 7)
    assert normalize_to_micros("time timestamp_ntz", [dst_gap_time]) == [
        start_us + (5 * 86400 + 9000) * 10**6 + 7
    ]
    time_strings = [
        "2025-03-04T00:00:01.25",
        "2025-02-30 00:00:00",
        "2025-03-04",
        "2025-03-04 24:00:00",
        "",
    ]
    assert normalize_to_micros("event_time string", time_strings) == [None] * 4 + [
        start_us + 1_250_000
    ]


def test_missing_price_column_is_named_in_error(spark):
    with pytest.raises(ValueError, match=r"no ask column.*offer"):
        normalize_quotes(
            make_single_series_df(spark, [], "ts_ms bigint, bid double, offer double")
        )


def test_depth_sides_are_forward_filled(spark):
    updates_df = levels(
        spark,
        [
            level(1000, "bid", 100.0),
            level(1000, "bid", 101.0, size=0.0),
            level(1100, "ask", 102.0),
            level(1100, "ask", 103.0),
            level(1200, "bid", 99.0),
            level(MIDNIGHT + 1, "bid", 98.0),
        ],
    )
    assert values(depth.get_best_quotes(updates_df), "ts", "best_bid", "best_ask") == [
        (1000, 101.0, None),
        (1100, 101.0, 102.0),
        (1200, 99.0, 102.0),
        (MIDNIGHT + 1, 98.0, 102.0),
    ]
    assert values(
        depth.depth_features(updates_df), "ts", "mid", "spread", "mid_fwd_1", "dir_1s"
    ) == [
        (1000, 100.5, 3.0, 100.0, -1),
        (MIDNIGHT, 100.0, 4.0, None, 0),
    ]


def test_forward_flow_is_aggregated_before_join(spark):
    spec = BarSpec(500, 1)
    sells_df = trades(
        spark, [trade(1, 10.0), trade(501, 20.0), trade(5001, 30.0), trade(5501, 40.0)]
    )
    column = "hit_bid_notional_fwd1s"
    forward_flow = values(flow.compute_forward_flow(sells_df, spec), "ts", column)
    assert forward_flow == [(0, 30.0), (500, 50.0), (5000, 70.0), (5500, None)]
    features_df = bars.quote_features(
        quotes(spark, map(tick, (0, 500, 1000, 5500))), spec
    )
    joined_rows = values(
        flow.trade_features(features_df, sells_df, spec), "ts", column, "ret_1s"
    )
    assert joined_rows == [
        (0, 30.0, 0.0),
        (500, 50.0, 0.0),
        (1000, 0.0, 0.0),
        (5500, 0.0, 0.0),
    ]


def test_fill_proxy_window_is_left_open(spark):
    sells = [trade(1000, 99.0), trade(1001, 20.0), trade(3000, 30.0), trade(3001, 99.0)]
    buys = [trade(1500, 25.0, sold=False)] * 2
    proxy_df = flow.compute_clock_fill_proxy(
        bars.build_quote_bars(quotes(spark, [tick(1000), tick(9000)])),
        trades(spark, sells + buys),
    )
    assert values(
        proxy_df, "ts", "bid_notional", "ask_notional", "bid_fill_ms", "ask_fill_ms"
    ) == [
        (1000, 50.0, 50.0, 2000, 500),
        (9000, 0.0, 0.0, None, None),
    ]


def test_order_flow_imbalance_and_clipped_vs_raw_spread_change(spark):
    sizes = [(5.0, 5.0), (7.0, 4.0), (6.0, 4.0), (6.0, 8.0), (6.0, 8.0)]
    spreads = [0.02, 0.02, 0.4, -0.2, 0.02]
    rows = [
        tick(1000 * i, 100 - spread / 2, 100 + spread / 2, *size)
        for i, (spread, size) in enumerate(zip(spreads, sizes))
    ]
    bars_df = bars.build_quote_bars(quotes(spark, rows), 1000)
    columns = ("ts", "ofi", "ofi_s3", "spread_bps", "d_spread_bps")
    assert values(samples.logistic_samples(bars_df, 1000), *columns) == [
        (2000, -1.0, 2.0, 10.0, approx(8.0)),
        (3000, -4.0, -2.0, -10.0, -20.0),
    ]
    assert values(samples.maker_samples(bars_df, SECOND_BARS), *columns)[:2] == [
        (2000, -1.0, 2.0, 10.0, approx(38.0)),
        (3000, -4.0, -2.0, -10.0, approx(-60.0)),
    ]
    assert values(samples.taker_samples(bars_df, SECOND_BARS), "ofi_s3") == [0.0, 0.0]
    with_ofi_df = samples.taker_samples(
        bars_df.withColumn("ofi", F.lit(1.0)), SECOND_BARS
    )
    assert values(with_ofi_df, "ofi_s3", "ofi_s10") == [(3.0, 3.0), (3.0, 4.0)]


def test_maker_samples_fall_back_to_one_second_notional(spark):
    bars_df = bars.build_quote_bars(quotes(spark, [tick(200 * i) for i in range(3)]))
    samples_df = samples.maker_samples(
        bars_df.withColumn("hit_bid_notional_fwd1s", F.lit(7.0))
    )
    assert values(samples_df, "hit_bid_notional_fwd2s", "hit_ask_notional_fwd2s") == [
        (7.0, 0.0)
    ]


def test_baseline_replaces_outliers_and_preserves_label(spark):
    rows = [(1000 * i, 100.0, -20.0, -0.01, -1) for i in range(7)]
    features_df = make_single_series_df(
        spark,
        rows,
        "ts bigint, mid double, spread_bps double, ret_1s double, dir_1s int",
    )
    cleaned_df = samples.baseline_samples(features_df)
    assert values(cleaned_df, "spread_bps", "ret_1s", "dir_1s") == [(15.0, 0.0, -1)]


def test_samples_from_bars_match_samples_from_stored_features(spark):
    bars_df = bars.build_quote_bars(
        quotes(spark, make_edge_case_ticks(1, 300))
    ).checkpoint()
    labelled_df = bars.label_bars(bars_df).checkpoint()
    for build_samples in (
        samples.logistic_samples,
        samples.taker_samples,
        samples.maker_samples,
    ):
        assert_same_rows(build_samples(bars_df), build_samples(labelled_df))


def test_features_have_no_lookahead_or_cross_series_leakage(spark):
    all_ticks = make_edge_case_ticks(2, 300)
    cutoff_ms = sorted(row[0] for row in all_ticks)[150] // 200 * 200

    def compute_features_to_cutoff(rows):
        samples_df = samples.maker_samples(bars.build_quote_bars(quotes(spark, rows)))
        past_df = samples_df.filter(
            (F.unix_millis("ts") <= cutoff_ms) & (F.col("symbol") == "AAA")
        )
        return past_df.select("ts", *samples.ORDER_FLOW_FEATURES)

    past_ticks = [row for row in all_ticks if row[0] <= cutoff_ms]
    assert_same_rows(
        compute_features_to_cutoff(past_ticks),
        compute_features_to_cutoff(
            make_edge_case_ticks(3, 99, "BBB") + all_ticks[::-1]
        ),
    )
