"""Test order books, as-of joins, sessions and approximate aggregates against brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from tests.builders import (
    level,
    levels,
    make_edge_case_ticks,
    make_single_series_df,
    quotes,
    random_timestamps,
    tick,
    ticks,
    trade,
    trades,
)
from tests.support import DAY, HOUR, MIDNIGHT, run_query, run_sql, to_pandas, values
from tickloom.operators import execution, order_book, quality
from tickloom.plans.ingestion.queries import approx_feed_latency
from tickloom.plans.market import queries
from tickloom.plans.sql import build_sql


def replay_order_books(rows, depth):
    def message_key(row):
        return row[0], row[6], row[7]

    book, previous_u, snapshots = {}, None, {}
    valid_rows = sorted(
        (r for r in rows if None not in message_key(r)),
        key=lambda r: (message_key(r), r[5]),
    )
    for (ms, u, pu), updates in itertools.groupby(valid_rows, message_key):
        if previous_u is not None and pu > previous_u + 1:
            book.clear()
        previous_u = u
        book.update(
            {(side, price): size for _, _, _, side, price, size, _, _ in updates}
        )
        snapshots[-(-ms // 1000) * 1000] = {
            key: size for key, size in book.items() if size > 0
        }
    return sorted(
        (ts, side, rank, price, snapshot[side, price])
        for ts, snapshot in snapshots.items()
        for side in ("bid", "ask")
        for rank, price in enumerate(
            sorted((p for s, p in snapshot if s == side), reverse=side == "bid")[
                :depth
            ],
            start=1,
        )
    )


@pytest.mark.parametrize("gap_rate", [0.0, 0.03])
def test_book_snapshots_match_sequential_replay(spark, gap_rate):
    rng, rows, u = random.Random(7), [], 0
    for ms in [*random_timestamps(rng, 700), MIDNIGHT + 90 * DAY]:
        pu = u + (5 if rng.random() < gap_rate else rng.choice([1, 1, 1, 0]))
        u = pu + rng.randint(1, 3)
        for _ in range(rng.randint(1, 5)):
            side = rng.choice(["bid", "ask"])
            size = rng.choice([0.0, 0.0, -1.0, 1.0, 2.0, 3.0])
            rows.append(level(ms, side, float(int(rng.expovariate(0.1))), size, u, pu))
        rows.append(level(ms, "bid", 999.0, 1.0, None, pu))
    snapshots = order_book.build_book_snapshots(levels(spark, rows), depth=4)
    assert values(
        snapshots, "ts", "side", "level", "price", "size"
    ) == replay_order_books(rows, 4)


@pytest.mark.parametrize("block_ms", [700, HOUR])
def test_as_of_join_matches_linear_search(spark, block_ms):
    rows = make_edge_case_ticks(8, 200)
    valid_quotes = sorted(
        (ms, -99 if u is None else u, bid, ask)
        for ms, _, _, u, bid, _, ask, _ in rows
        if 0 < bid <= ask
    )
    lookup_times = sorted(
        {row[0] + offset for row in rows for offset in (-1, 0, 5000, 5001)}
    )

    def find_latest_quote(ts):
        recent = [quote for quote in valid_quotes if ts - 5000 <= quote[0] <= ts]
        return (
            (ts, *recent[-1][2:], ts - recent[-1][0])
            if recent
            else (ts, None, None, None)
        )

    lookup_df = make_single_series_df(
        spark, [(ts,) for ts in lookup_times], "ms bigint"
    )
    joined_df = execution.join_quote_as_of(
        lookup_df, lookup_df["ms"], quotes(spark, rows), block_ms=block_ms
    )
    assert values(joined_df, "ms", "bid", "ask", "quote_age_ms") == list(
        map(find_latest_quote, lookup_times)
    )


def test_gap_of_exactly_five_seconds_does_not_split_session(spark):
    tick_times = [MIDNIGHT - 1, MIDNIGHT - 1, MIDNIGHT + 4999, MIDNIGHT + 10_000]
    trade_times = [
        MIDNIGHT + offset for offset in (-2, -1, 0, 0, 4999, 5000, 10_000, 10_001)
    ]
    sessions_df = quality.sessionize_ticks(
        ticks(spark, map(tick, tick_times)), trades(spark, map(trade, trade_times))
    )
    assert values(sessions_df, "session_no", "ticks", "gap_before_ms", "trades") == [
        (1, 3, None, 4),
        (2, 1, 5001, 1),
    ]


def test_quote_duration_is_split_at_hour_boundary(spark):
    rows = [
        tick(HOUR - 1000),
        tick(HOUR + 60_000),
        tick(HOUR + 60_300, bid=200.0),
        tick(HOUR + 61_000),
    ]
    liquidity_df = execution.compute_hourly_liquidity(quotes(spark, rows))
    assert values(liquidity_df, "hour_start", "covered_ms") == [(0, 1000), (HOUR, 4300)]


def assert_near_quantile(estimate, sorted_values, q):
    count = len(sorted_values)
    low = max(1, math.floor((q - 0.002) * count))
    high = min(count, math.ceil((q + 0.002) * count))
    assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def test_approx_spread_quantiles_are_within_rank_tolerance(spark, medium_tables):
    exact_sql = """
        SELECT exchange, coalesce(symbol, '*') AS symbol, coalesce(day, '*') AS date,
               list(spread ORDER BY spread) AS spreads
        FROM (SELECT *, strftime(epoch_ms(ts_recv_ms), '%Y-%m-%d') AS day,
                     (ask_px - bid_px) / ((bid_px + ask_px) / 2) * 1e4 AS spread
              FROM tob_ticks WHERE bid_px > 0 AND ask_px > 0) AS t
        GROUP BY exchange, ROLLUP (t.symbol, day)"""
    estimates = to_pandas(
        run_query(queries.approx_spread_quantiles, spark, medium_tables)
    )
    for row in estimates.merge(
        to_pandas(run_sql(medium_tables, exact_sql)), how="outer"
    ).itertuples():
        assert row.n_ticks == len(row.spreads)
        for estimate, q in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(estimate, row.spreads, q)


def test_approx_latency_quantiles_are_within_rank_tolerance(spark, medium_tables):
    exact_sql = f"""
        SELECT feed, exchange, epoch_ms(ts_recv_ms // 3600000 * 3600000) AS hour_start,
               list_sort(list(ts_recv_ms - (doc ->> 'E')::BIGINT)) AS waits
        FROM ({build_sql("feed_messages")})
        WHERE feed <> 'ticker' AND regexp_full_match(doc ->> 'E', '[0-9]{{1,13}}')
        GROUP BY ALL"""
    estimates = to_pandas(run_query(approx_feed_latency, spark, medium_tables))
    for row in estimates.merge(
        to_pandas(run_sql(medium_tables, exact_sql)), how="outer"
    ).itertuples():
        assert (row.n_messages, row.min_ms, row.max_ms) == (
            len(row.waits),
            row.waits[0],
            row.waits[-1],
        )
        for estimate, q in ((row.p50_ms, 0.5), (row.p95_ms, 0.95), (row.p99_ms, 0.99)):
            assert_near_quantile(estimate, row.waits, q)


def test_approx_price_level_counts_are_within_tolerance(spark, medium_tables):
    exact_sql = """
        SELECT exchange, symbol, side, coalesce(day, '*') AS date, count(*) AS n_updates,
               count(*) FILTER (size <= 0) AS n_removals, count(DISTINCT price) AS prices
        FROM (SELECT *, strftime(epoch_ms(ts_event_ms), '%Y-%m-%d') AS day FROM depth_levels)
        GROUP BY exchange, symbol, side, ROLLUP (day)"""
    estimates = to_pandas(run_query(queries.approx_price_levels, spark, medium_tables))
    for row in estimates.merge(
        to_pandas(run_sql(medium_tables, exact_sql)), how="outer"
    ).itertuples():
        assert abs(row.n_levels - row.prices) <= max(2, 0.05 * row.prices)
