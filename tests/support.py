"""Helpers for comparing results and for building small tables."""

from __future__ import annotations

import tomllib
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.sql import build_sql

# Midnight UTC at the start of 2025-03-04.
MIDNIGHT = 1_741_046_400_000
HOUR = 3_600_000
DAY = 24 * HOUR

RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)

# Looser tolerance, by column prefix, for sums prone to floating-point cancellation and for
# values divided by small standard deviations.
_ABSOLUTE_TOLERANCE = dict.fromkeys(
    ["ofi_s", "z_", "cum_", "peak_", "drawdown_", "cash_", "equity_"], 1e-6
)


class Killed(BaseException):
    """Simulated process crash that bypasses cleanup in ``except Exception`` handlers."""


def die(*_) -> None:
    raise Killed


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_query(query: Callable, spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a predefined query and assert that its schema matches ``RESULT_COLUMNS``."""
    result_df = query(spark, data_dir)
    expected_columns = RESULT_COLUMNS[query.__name__].split(",")
    assert result_df.dtypes == [tuple(column.split()) for column in expected_columns]
    return result_df


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    """Run the library's named reference SQL in DuckDB and return the result."""
    return to_pandas(run_sql(data_dir, build_sql(name)))


def to_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert to pandas with timestamps as epoch microseconds, lists as tuples and exact ints."""
    if isinstance(data, pd.DataFrame):
        return data
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", column.type.tz)).cast(pa.int64())
        if pa.types.is_floating(column.type):
            assert not np.isnan(
                column.drop_null().to_numpy()
            ).any(), f"{name} holds NaN"
        if pa.types.is_list(column.type):
            columns[name] = pd.Series(map(tuple, column.to_pylist()), dtype=object)
        elif pa.types.is_integer(column.type) and column.null_count:
            columns[name] = pd.array(column.to_pylist(), dtype="Int64")
        else:
            columns[name] = column.to_pandas()
    return pd.DataFrame(columns)


def assert_same_rows(actual, expected) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats with a tolerance."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_cols = [name for name in actual.columns if actual[name].dtype.kind == "f"]
    sort_cols = [name for name in actual.columns if name not in float_cols] + float_cols
    actual, expected = (
        df.sort_values(sort_cols, ignore_index=True) for df in (actual, expected)
    )
    for name in sort_cols:
        if name in float_cols:
            atol = next(
                (v for k, v in _ABSOLUTE_TOLERANCE.items() if name.startswith(k)), 1e-10
            )
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, atol, err_msg=name
            )
        else:
            pd.testing.assert_series_equal(
                actual[name], expected[name], check_dtype=False
            )


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples (scalars for one column), with timestamps in epoch ms."""
    ts_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    selected_df = df.selectExpr(
        *(f"unix_millis({c}) AS {c}" if c in ts_cols else c for c in columns)
    )
    rows = sorted(
        selected_df.collect(), key=lambda row: [(v is not None, v) for v in row]
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def list_data_files(root: str | Path) -> set[str]:
    """Return the paths of a store's Parquet data files, relative to its root."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*.parquet"))
    return {str(path) for path in paths if not str(path).startswith("_")}
