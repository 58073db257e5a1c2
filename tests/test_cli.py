"""End-to-end CLI tests, chaining commands through their output directories."""

from __future__ import annotations

import pytest

from tests.builders import level, make_edge_case_ticks, ticks, trade, write_parquet_file
from tests.support import values
from tickloom import cli
from tickloom.sources import schemas
from tickloom.sources.ticks import QUOTES


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_ticks_to_maker_grid_with_custom_settings(spark, run, tmp_path, capsys):
    rows = make_edge_case_ticks(1, 400)
    ticks_path = write_parquet_file(
        tmp_path / "ticks.parquet",
        rows + make_edge_case_ticks(2, 9, "BBB"),
        schemas.QUOTE_TICKS,
    )
    sell_trades = [trade(row[0], 40.0) for row in rows]
    trades_path = write_parquet_file(
        tmp_path / "trades.parquet", sell_trades, schemas.TRADE_TICKS
    )
    bar_args = ["--width", "500ms", "--horizon", "3"]

    quote_args = ["--date", "*", "--series", "venue:aaa", "--preview"]
    run("quote-features", ticks_path, tmp_path / "quote", *quote_args, *bar_args)
    assert "ret_3s" in capsys.readouterr().out
    run(
        "trade-features",
        tmp_path / "quote",
        trades_path,
        tmp_path / "trade",
        "--preview",
        *bar_args,
    )
    assert "hit_ask_notional_fwd3s" in capsys.readouterr().out
    run(
        "evaluate",
        "maker",
        tmp_path / "trade",
        tmp_path / "metrics",
        "--folds",
        "3",
        *bar_args,
    )

    grid_df = spark.read.csv(
        str(tmp_path / "metrics" / "maker_grid_latest"), header=True
    )
    grid_rows = values(grid_df, "symbol", "resample", "fwd_secs", "n_folds")
    assert grid_rows == [("AAA", "500ms", "3", "3")] * 27


def test_versioned_store_to_forward_test_and_rollback(spark, run, tmp_path, capsys):
    rows = sorted(make_edge_case_ticks(1, 150), key=lambda row: row[0])
    bars_dir = tmp_path / "bars"
    early_path = write_parquet_file(
        tmp_path / "early.parquet", rows[:100], schemas.QUOTE_TICKS
    )
    run("quote-features", early_path, bars_dir, "--date", "*", "--versioned")
    run("release", "taker", bars_dir, tmp_path / "release")
    run("compare", bars_dir, tmp_path / "metrics", "--classifiers", "prior")
    assert "brier" in capsys.readouterr().out

    QUOTES.append(ticks(spark, rows), str(tmp_path / "quotes"))
    run("daily", tmp_path / "quotes", bars_dir)
    run("refresh", tmp_path / "quotes", bars_dir)
    run("changes", bars_dir)
    assert "n_changed" in capsys.readouterr().out
    run("forward-test", "taker", bars_dir, tmp_path / "release")
    assert "AAA" in capsys.readouterr().out

    run("roll-back", bars_dir, 1)
    run("barriers", bars_dir, tmp_path / "labels", "--move-bps", "2")
    assert (
        max(values(spark.read.parquet(str(tmp_path / "labels")), "ts"))
        < rows[99][0] + 200
    )


def test_classifier_option_applies_to_importance_release_and_forward_test(
    spark, run, tmp_path, capsys
):
    rows = sorted(make_edge_case_ticks(1, 150), key=lambda row: row[0])
    classifier_args = ["--classifier", "prior"]
    for name, input_rows in (("early", rows[:100]), ("all", rows)):
        ticks_path = write_parquet_file(
            tmp_path / f"{name}.parquet", input_rows, schemas.QUOTE_TICKS
        )
        run("quote-features", ticks_path, tmp_path / name, "--date", "*")
    run(
        "importance",
        "taker",
        tmp_path / "early",
        tmp_path / "metrics",
        *classifier_args,
    )
    importance_df = spark.read.csv(
        str(tmp_path / "metrics" / "taker_importance_latest"), header=True
    )
    assert list(map(float, values(importance_df, "importance"))) == [0] * 10

    run("release", "taker", tmp_path / "early", tmp_path / "release", *classifier_args)
    capsys.readouterr()
    run(
        "forward-test",
        "taker",
        tmp_path / "all",
        tmp_path / "release",
        *classifier_args,
    )
    assert "AAA" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("forward-test", "taker", tmp_path / "all", tmp_path / "release")


def test_depth_features_preview_shows_eight_bars(run, tmp_path, capsys):
    rows = [
        level(1000 * second, side, 9.0)
        for second in range(12)
        for side in ("bid", "ask")
    ]
    levels_path = write_parquet_file(
        tmp_path / "levels.parquet", rows, schemas.DEPTH_LEVELS
    )
    run("depth-features", levels_path, tmp_path / "out", "--preview")
    stdout = capsys.readouterr().out
    assert "ret_30s" in stdout and stdout.count("AAA") == 8


def test_live_command_reads_one_file_per_micro_batch(spark, run, tmp_path):
    # A synthetic best-quote message, received twice within one bar.
    message = '{"b":"99","B":"3","a":"101","A":"1"}'
    for ms in (10, 20):
        rows = [(ms, "venue", "aaa", message)]
        write_parquet_file(tmp_path / "feed" / f"{ms}.parquet", rows, schemas.FEED)
    run("live", "bars", tmp_path / "feed", tmp_path / "bars", "--files-per-batch", "1")
    assert values(
        spark.read.parquet(str(tmp_path / "bars")), "n_ticks", "batch_id"
    ) == [(2, 1)]


def test_query_command_saves_result(spark, run, tmp_path):
    write_parquet_file(
        tmp_path / "trade_ticks.parquet", [trade(1), trade(2)], schemas.TRADE_TICKS
    )
    run("query", "features.trade_candles", tmp_path, "--save", tmp_path / "candles")
    assert values(spark.read.parquet(str(tmp_path / "candles")), "n_trades") == [2]


def test_missing_input_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("quote-features", tmp_path / "nothing", tmp_path / "out")
    assert exc_info.value.code == 1
    assert "no quote files" in capsys.readouterr().err
