"""Test the predefined queries on small synthetic inputs against hand-calculated values."""

from __future__ import annotations

import datetime as dt
import random
from math import log, sqrt

import pytest
from pytest import approx

from tests.builders import level, make_single_series_df, tick, trade, write_parquet_file
from tests.support import DAY, HOUR, values
from tickloom.operators import folds
from tickloom.operators.drift import compute_feature_drift
from tickloom.operators.inventory import simulate_taker_account
from tickloom.operators.predictive import estimate_price_impact
from tickloom.plans.decisions import queries as decisions
from tickloom.plans.features import queries as features
from tickloom.plans.market import queries as market
from tickloom.plans.storage import queries as storage
from tickloom.settings import Folds
from tickloom.sources import schemas

EPOCH = dt.datetime(1970, 1, 1)

SCHEMAS = {
    "tob_ticks": schemas.QUOTE_TICKS,
    "trade_ticks": schemas.TRADE_TICKS,
    "depth_levels": schemas.DEPTH_LEVELS,
    "signal_scores": schemas.SIGNAL_SCORES,
    "tob_flat": "ts timestamp_ntz, exchange string, symbol string, bid double, ask double",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            write_parquet_file(tmp_path / f"{name}.parquet", rows, SCHEMAS[name])
        return query(spark, str(tmp_path))

    return run_query


def at(ms: int, mid: float, half_spread: float = 0.0, **kwargs) -> tuple:
    return tick(ms, mid - half_spread, mid + half_spread, **kwargs)


def score(ms: int, p_up: float | None, p_down: float | None) -> tuple:
    return (EPOCH + dt.timedelta(milliseconds=ms), "venue", "AAA", p_up, p_down)


def assert_rows(result, columns: str, expected: list[tuple]) -> None:
    assert values(result, *columns.split()) == [
        approx(row, abs=1e-6) for row in expected
    ]


def test_folds_are_standardized_with_training_statistics(spark):
    rows = [(200 * i, x, 7.0) for i, x in enumerate([1.0, 3.0, 50.0, 60.0, 10.0, 20.0])]
    samples = make_single_series_df(spark, rows, "ts bigint, x double, c double")
    folds_df = folds.assign_folds(samples, Folds(2, 1))
    # Fold 1 trains on 10 and 20 (mean 15, stddev 5), fold 2 on 1 and 3 (mean 2, stddev 1).
    expected = [(200 * i, 2, z, 0) for i, z in enumerate([-2.8, -2.4, 7, 58, 8, 18])]
    assert_rows(
        folds.standardize_folds(folds_df, ["x", "c"]), "ts n_train z_x z_c", expected
    )


def test_class_weights(spark):
    rows = [(200 * i, label) for i, label in enumerate([1, 1, 1, 0, -1, 0, 1, 1])]
    folds_df = folds.assign_folds(
        make_single_series_df(spark, rows, "ts bigint, dir int"), Folds(2, 0)
    )
    assert_rows(
        folds.compute_class_weights(folds_df, "dir"),
        "fold label class_rows weight",
        [
            (1, -1, 1, 4 / 3),
            (1, 0, 1, 4 / 3),
            (1, 1, 2, 2 / 3),
            (2, 0, 1, 2),
            (2, 1, 3, 2 / 3),
        ],
    )


def test_fixed_grid_forward_fills_five_seconds_and_uses_time_based_labels(run):
    grid = run(
        features.fixed_grid_features,
        tob_ticks=[at(0, 100), at(1000, 101), at(9000, 50)],
    )
    expected = [(ms, ms, 100, 0.01) for ms in range(0, 1000, 200)]
    expected += [
        (ms, ms - 1000, 101, 0 if ms <= 4000 else None) for ms in range(1000, 6001, 200)
    ]
    assert_rows(grid, "ts age_ms mid ret_2s", [*expected, (9000, 0, 50, None)])


def test_horizon_row_count_depends_on_bar_width(run):
    result = run(
        features.multi_width_features,
        tob_ticks=[at(100 * i, 100 + i) for i in range(61)],
    )
    expected = [("100ms", 0.10, 0.50), ("2000ms", 0.20, 0.20), ("300ms", 0.09, 0.45)]
    assert_rows(
        result.filter("unix_millis(ts) = 0"), "resample ret_1s ret_5s", expected
    )


def test_candles(run):
    trades = [
        trade(1, 20.0, True, 10.0),
        trade(1, 8.0, False, 8.0),
        trade(60_000, 9.0, True, 9.0),
    ]
    assert_rows(
        run(
            features.trade_candles, trade_ticks=[*trades, trade(60_001, 0.0, True, 5.0)]
        ),
        "ts open high low close n_trades volume vwap hit_bid_notional hit_ask_notional",
        [(0, 8, 10, 8, 9, 3, 4, 9.25, 29, 8), (60_000, 5, 5, 5, 5, 1, 0, None, 0, 0)],
    )


def test_date_partition_catalog(run):
    catalog = run(
        storage.date_partition_catalog,
        tob_ticks=[tick(0), tick(0), tick(HOUR)],
        tob_flat=[
            (EPOCH + dt.timedelta(days), "venue", "AAA", 1.0, 2.0) for days in (0, 1)
        ],
        trade_ticks=[trade(DAY, announced=2 * DAY)],
        depth_levels=[level(DAY, "bid", 1.0)],
    )
    assert values(catalog, *catalog.columns[2:]) == [
        ("1970-01-01", 3, 1, 0, 0, 2, "hourly", False),
        ("1970-01-02", 0, 1, 0, 1, 0, "flat", True),
        ("1970-01-03", 0, 0, 1, 0, 0, None, False),
    ]


# The spread is zero and the price rises 10 bps at bar 10. Two longs each gain 10 bps gross, and
# one short loses the same amount.
PRICE_STEP_UP_TABLES = {
    "tob_ticks": [at(200 * i, 100 if i < 10 else 100.1) for i in range(30)],
    "signal_scores": [
        score(400, 0.9, 0.1),
        score(600, None, 0.6),
        score(800, 0.7, 0.7),
    ],
}


def test_fee_sensitivity(run):
    assert_rows(
        run(decisions.fee_sensitivity, **PRICE_STEP_UP_TABLES).filter(
            "taker_fee_bps = 5"
        ),
        "cost_model n_trades avg_net_bps win_rate break_even_fee_bps",
        [
            ("maker", 3, 10 / 3 - 6, 2 / 3, 10 / 3 - 1),
            ("one_way", 3, 10 / 3 - 5, 2 / 3, 10 / 3),
            ("round_trip", 3, 10 / 3 - 10, 0, 5 / 3),
        ],
    )


def test_drawdown(run):
    assert_rows(
        run(decisions.cumulative_net_drawdown, **PRICE_STEP_UP_TABLES),
        "trade_no net_bps cum_net_bps peak_bps drawdown_bps",
        [(1, 5, 5, 5, 0), (2, -15, -10, 5, 15), (3, 5, -5, 5, 10)],
    )


def test_delayed_entry_misses_price_move(run):
    quotes = [at(0, 100), at(300, 101)]
    scores = [score(0, 0.9, 0.0)]
    assert_rows(
        run(decisions.entry_delay_sensitivity, tob_ticks=quotes, signal_scores=scores),
        "delay_ms hit avg_gross_bps avg_net_bps",
        [
            (0, 1, 100, 90),
            (50, 1, 100, 90),
            (200, 1, 100, 90),
            (500, 0, 0, -10),
            (1000, 0, 0, -10),
        ],
    )


def test_queue_fills(run):
    # Orders of size 0.5 queue behind a size of 3 at the bid (100), or 1 at the ask (100.5).
    quotes = [tick(ms, 100.0, 100.5, 3.0, 1.0) for ms in (0, 200, 400)] + [
        tick(1900, 101.0, 102.0)
    ]
    sell_trades = [
        trade(0, 900.0),
        trade(100, 25.0),
        trade(700, 325.0),
        trade(2201, 900.0),
    ]
    fills = run(
        decisions.maker_queue_fills,
        tob_ticks=quotes,
        trade_ticks=[*sell_trades, trade(2400, 1.0, False, 100.6)],
        signal_scores=[score(0, 0.7, 0.1), score(200, 0.7, 0.1), score(400, 0.1, 0.7)],
    )
    short_net_bps = -1e4 * 1.5 / 100.5 - 6
    assert_rows(
        fills,
        "ts side fill_share fill_ms exit_px net_bps pnl_usdt",
        [
            (0, 1, 1, 700, 101, 94, 0.47),
            (200, 1, 0.5, None, 101, 94, 0.235),
            (400, -1, 1, 2000, 102, short_net_bps, short_net_bps / 200),
        ],
    )


def test_inventory_backtest_enforces_position_limit(run):
    scores = [score(200 * i, 0.9, 0.0) for i in range(6)] + [score(DAY, 0.0, 0.9)]
    quotes = [at(200 * i, 100, 1.0) for i in range(6)] + [at(DAY, 111, 1.0)]
    account = run(decisions.inventory_backtest, tob_ticks=quotes, signal_scores=scores)
    # The lot size is 0.5. Five buys at 101 each cost 50.5 plus a fee of 0.02525.
    assert_rows(
        account.filter("unix_millis(ts) >= 1000"),
        "ts executed position fee_usdt cash_usdt equity_usdt",
        [
            (1000, False, 5, 0, -252.62625, -2.62625),
            (DAY, True, 4, 0.0275, -197.65375, 24.34625),
        ],
    )


def test_blockwise_positions_match_sequential_reference(spark):
    sides = random.Random(0).choices([1, -1], k=400)
    position = 0
    expected = []
    for index, side in enumerate(sides):
        position += side * (abs(position + side) <= 2)
        expected.append((200 * index, position))
    rows = [
        (200 * i, 1.0, 1.0, 1.0, float(side > 0), 0.9) for i, side in enumerate(sides)
    ]
    schema = "ts bigint, bid double, ask double, mid double, p_up double, p_down double"
    account = simulate_taker_account(
        make_single_series_df(spark, rows, schema), max_lots=2, block_ms=700
    )
    assert values(account, "ts", "position") == expected


def test_quote_quality(run):
    rows = [tick(1, 100.0, 100.01, u=9)] * 2 + [
        tick(1, 100.0, 100.0, u=5),
        tick(2, 2.0, 1.0),
    ]
    report = run(
        market.quote_quality_report, tob_ticks=[*rows, tick(HOUR, bid_sz=0.0, u=8)]
    )
    assert values(report, *report.columns[3:]) == [
        ("00", 4, 1, 1, 1, 1, 0, 0, 0, 0),
        ("01", 1, 0, 0, 0, 0, 0, 1, 1, 1),
    ]


def test_sequence_gaps(run):
    update_ids = [(1, 5), (6, 7), (None, 8), (10, 12), (11, 13)]
    rows = [level(ms, "bid", 1.0, u=u, pu=pu) for ms, (pu, u) in enumerate(update_ids)]
    gaps = run(market.depth_sequence_gaps, depth_levels=rows * 2)
    expected = [(3, 12, 10, 7, 1, 2, "gap"), (4, 13, 11, 12, 3, -2, "overlap")]
    assert values(gaps, *gaps.columns[2:]) == expected


def test_label_audit(run):
    # The first bar's label has the expected horizon and a zero return. The second bar's label
    # spans a data gap, after which the price is higher.
    quotes = [at(200 * i, 100) for i in range(11)] + [at(9000, 101)]
    audit = run(market.label_horizon_audit, tob_ticks=quotes)
    assert values(audit, *audit.columns[3:]) == [(2, 1, 1, 0, 1, 2000, 8800, 1)]


def test_fill_gate_agreement_with_time_based_window(run):
    # At 10 USDT per second, the fill gate's ten buckets sum to 100, whereas a two-second window
    # contains 20 for the first bar and 90 for the second.
    sell_trades = [trade(1 + 1000 * second) for second in range(10)] + [
        trade(20_500, 90.0)
    ]
    agreement = run(
        market.fill_gate_agreement,
        tob_ticks=[tick(0), tick(20_000)],
        trade_ticks=sell_trades,
    )
    assert values(agreement.filter("side = 'bid'"), *agreement.columns[3:]) == [
        (25, 2, 0, 1, 1),
        (50, 2, 0, 1, 1),
        (100, 2, 0, 1, 0),
    ]


def test_l2_top_of_book_agreement(run):
    depth_updates = [
        level(10, "bid", 99.0),
        level(10, "ask", 101.0),
        level(1500, "ask", 103.0),
    ]
    agreement = run(
        market.l2_tob_agreement,
        tob_ticks=[tick(0)],
        depth_levels=[*depth_updates, level(5001, "bid", 104.0)],
    )
    assert_rows(agreement, " ".join(agreement.columns[3:]), [(3, 1, 2, 2, 1, 50, 100)])


def test_markouts(run):
    sell_trades = [
        trade(0, 10.0, price=100.0),
        trade(0, 30.0, price=101.0),
        trade(0, 0.0),
    ]
    assert_rows(
        run(
            market.trade_markouts,
            tob_ticks=[at(900, 101), at(4000, 202)],
            trade_ticks=sell_trades,
        ),
        "horizon_s n_trades n_marked avg_markout_bps weighted_markout_bps",
        [(1, 3, 2, 50, 25), (5, 3, 2, 10_100, 10_050), (30, 3, 0, None, None)],
    )


def test_depth_pressure(run):
    price_levels = [("bid", 99.0, 3.0), ("bid", 97.0, 6.0), ("ask", 101.0, 1.0)]
    book = [level(1, *entry, u=1, pu=1) for entry in price_levels]
    assert_rows(
        run(market.depth_pressure_features, depth_levels=book),
        "ts mid spread_bps imb_1 imb_5 imb_10 bid_slope ask_slope",
        [(1000, 100, 200, 0.5, 0.8, 0.8, 9 / 200, None)],
    )


def test_imbalance_deciles(run):
    # Three labelled bars have imbalances of 0.5, -0.5 and 0, followed by price moves of +100, -20
    # and 0 bps.
    quotes = [
        at(200 * i, 100, bid_sz=size) for i, size in enumerate([3.0, 1 / 3] + [1.0] * 8)
    ]
    quotes += [at(2000, 101), at(2200, 99.8), at(2400, 100)]
    assert_rows(
        run(market.imbalance_response, tob_ticks=quotes),
        "decile n_bars max_imb avg_ret_bps up_share down_share",
        [(1, 1, -0.5, -20, 0, 1), (2, 1, 0, 0, 0, 0), (3, 1, 0.5, 50, 1, 0)],
    )


def test_rank_correlation_with_ties(run):
    # The imbalance ranks are 1, 2, 3 and the forward return ranks are 1.5, 1.5, 3.
    quotes = [
        at(200 * i, mid, bid_sz=1.0 + i) for i, mid in enumerate([100, 100, 100, 101])
    ]
    assert_rows(
        run(market.feature_rank_correlation, tob_ticks=quotes).filter(
            "feature = 'imb'"
        ),
        "horizon_rows n_pairs rank_corr",
        [(1, 3, sqrt(3) / 2), (5, 0, None), (10, 0, None), (25, 0, None)],
    )


def test_price_impact_regression(spark):
    rows = [
        (0, 0.0, 0.0),
        (1, 1.0, 3e-4),
        (2, 2.0, 3e-4),
        (DAY, 1.0, 1e-4),
        (DAY + 1, 2.0, 1e-4),
    ]
    assert_rows(
        estimate_price_impact(
            make_single_series_df(
                spark, rows, "ts bigint, ofi_s10 double, ret_1s double"
            )
        ),
        "date slope intercept r2",
        [("1970-01-01", 1.5, 0.5, 0.75), ("1970-01-02", 0, 1, None)],
    )


def test_lead_lag_correlation_peaks_at_true_lag(run):
    mids = [100, 200, 100, 100, 400]
    leader = [at(1000 * i, mid) for i, mid in enumerate(mids)]
    follower = [at(1000 * (i + 2), mid, symbol="BBB") for i, mid in enumerate(mids)]
    result = run(market.lead_lag_correlation, tob_ticks=leader * 2 + follower)
    expected = [(-1, 1, None), (0, 2, -1), (2, 4, 1)]
    assert_rows(
        result.filter("lag_s IN (-2, -1, 0, 2)"), "lag_s n_pairs corr", expected
    )


def test_feature_drift(spark):
    train_df = make_single_series_df(
        spark, [(float(x),) for x in range(1, 11)], "x double"
    )
    live_df = make_single_series_df(
        spark, [(1.0,), (9.5,), (99.0,), (99.0,)], "x double"
    )
    psi = 0.15 * log(2.5) + 8 * 0.0999 * log(1000) + 0.65 * log(7.5)
    assert_rows(
        compute_feature_drift(train_df, live_df, ["x"]),
        "n_train n_live ks psi",
        [(10, 4, 0.65, psi)],
    )


def test_consolidated_quotes(run):
    def make_other_exchange_tick(ms: int, *quote_fields: float) -> tuple:
        return (ms, "other", *tick(ms, *quote_fields)[2:])

    quotes = [
        tick(0),
        make_other_exchange_tick(1, 99.0, 103.0, 2.0, 2.0),
        make_other_exchange_tick(2, 5.0, 4.0),
    ]
    quotes += [
        make_other_exchange_tick(5000, 102.0, 103.0),
        make_other_exchange_tick(5001, 102.0, 103.0),
    ]
    result = run(market.consolidated_best_quotes, tob_ticks=quotes).drop("spread_bps")
    assert values(result, *result.columns[1:]) == [
        (0, 1, 99, 101, 1, 1, "venue", "venue", False),
        (1, 2, 99, 101, 3, 1, "other", "venue", False),
        (5000, 2, 102, 101, 1, 1, "other", "venue", True),
        (5001, 1, 102, 103, 1, 1, "other", "other", False),
    ]
