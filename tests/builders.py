"""Builders for small synthetic market datasets."""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import DAY, HOUR, MIDNIGHT
from tickloom.operators.normalize import normalize_quotes
from tickloom.sources import schemas

_EPOCH = dt.datetime(1970, 1, 1)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame, converting a ``ts bigint`` column from epoch millis to a timestamp."""
    df = spark.createDataFrame(make_arrow_table(rows, schema), schema)
    if ("ts", "bigint") in df.dtypes:
        return df.withColumn("ts", F.timestamp_millis("ts"))
    return df


def make_single_series_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    keyed_rows = [("venue", "AAA", *row) for row in rows]
    return frame(spark, keyed_rows, f"exchange string, symbol string, {schema}")


def write_parquet_file(path: Path, rows: Iterable[tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def tick(
    ms, bid=99.0, ask=101.0, bid_sz=1.0, ask_sz=1.0, u=None, symbol="AAA"
) -> tuple:
    return (ms, "venue", symbol, u, bid, bid_sz, ask, ask_sz)


def trade(
    ms, notional=10.0, sold=True, price=100.0, symbol="AAA", announced=None
) -> tuple:
    quantity = notional / price if price else 0.0
    return (announced or ms, ms, price, quantity, sold, notional, "venue", symbol)


def level(ms, side, price, size=1.0, u=None, pu=None, symbol="AAA") -> tuple:
    return (ms, "venue", symbol, side, price, size, u, pu)


def ticks(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, schemas.QUOTE_TICKS)


def quotes(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return normalize_quotes(ticks(spark, rows))


def trades(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, schemas.TRADE_TICKS)


def levels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, schemas.DEPTH_LEVELS)


def random_timestamps(rng: random.Random, count: int) -> list[int]:
    """Generate bursty and isolated timestamps, including duplicates, spanning hours and days."""
    steps = [0, 1, 50, 200, 200, 400, 1000, 5000, 5001, HOUR, DAY]
    weights = [2, 2, 8, 20, 20, 8, 4, 1, 1, 1.5, 1]
    current_ms, timestamps = MIDNIGHT - 3000, []
    for step in rng.choices(steps, weights, k=count):
        current_ms += step
        timestamps.append(current_ms)
    return timestamps


def make_edge_case_ticks(seed: int, count: int, symbol: str = "AAA") -> list[tuple]:
    """Generate quote ticks that include crossed and empty books, zero sizes and null update ids."""
    rng, rows = random.Random(seed), []
    for update_id, ms in enumerate(random_timestamps(rng, count)):
        bid = 100 + rng.randint(-5, 5) / 100
        ask = bid + rng.choice([0.01, 0.01, 0.02, 0.0, -0.01, 1.0])
        sizes = rng.choices([0.0, 0.5, 1.0, 2.0, 3.5, 7.0], k=2)
        book = (0.0, 0.0, 0.0, 0.0) if rng.random() < 0.02 else (bid, ask, *sizes)
        rows.append(
            tick(
                ms,
                *book,
                rng.choice([update_id, update_id, update_id - 3, None]),
                symbol,
            )
        )
    return rows + rng.sample(rows, count // 20)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write tick and score tables with ties, zeros, gaps and series missing from some tables."""
    rng = random.Random(seed)
    tick_counts = {"AAA": 400, "BBB": 150, "CCC": 14, "DDD": 1}
    quote_rows = [
        row
        for name, n in tick_counts.items()
        for row in make_edge_case_ticks(seed + n, n, name)
    ]
    events = [(row[0], row[2]) for row in quote_rows if row[2] != "CCC"] + [
        (MIDNIGHT, "EEE")
    ]

    trade_rows, depth_rows, scores, u = [], [], {}, 0
    for ms, symbol in sorted(events, key=lambda event: event[::-1]):
        trade_ms = ms + rng.choice([-1, 0, 1, 200, 5000])
        notional = rng.choice([0, 12.5, 25, 50])
        price = rng.choice([0.0, 99.5, 100.0, 100.5])
        trade_rows.append(
            trade(
                trade_ms,
                float(notional),
                rng.random() < 0.5,
                price,
                symbol,
                trade_ms + 9,
            )
        )

        pu = u + rng.choices([1, 0, 4], [20, 1, 1])[0]
        u = pu + rng.randint(0, 2)
        for side in rng.choices(["bid", "ask"], k=3):
            price = float(rng.randint(0, 15))
            size = rng.choice([0.0, 1.0, 2.5])
            depth_rows.append(
                level(ms, side, price, size, rng.choice([u] * 9 + [None]), pu, symbol)
            )

        bar_ts = _EPOCH + dt.timedelta(
            milliseconds=-(-ms // 200) * 200 + rng.choice([0] * 9 + [7])
        )
        scores[bar_ts, "venue", symbol] = rng.choices(
            [None, 0.0, 0.3, 0.6, 0.65, 0.7, 1.0], k=2
        )

    score_rows = [(*key, *probabilities) for key, probabilities in scores.items()]
    write_parquet_file(
        output_dir / "tob_ticks.parquet", quote_rows, schemas.QUOTE_TICKS
    )
    write_parquet_file(
        output_dir / "trade_ticks.parquet", trade_rows, schemas.TRADE_TICKS
    )
    write_parquet_file(
        output_dir / "depth_levels.parquet", depth_rows, schemas.DEPTH_LEVELS
    )
    write_parquet_file(
        output_dir / "signal_scores.parquet",
        score_rows + score_rows[::9],
        schemas.SIGNAL_SCORES,
    )
    return str(output_dir)
