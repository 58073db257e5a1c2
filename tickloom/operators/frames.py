"""DataFrame utilities shared across operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.settings import SERIES

# Spark sorts much faster when the leading key has high cardinality, so the timestamp comes first.
BAR_KEY = ("ts", *SERIES)

# At up to 1 KB per row, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 50_000


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small, materialized lookup table with one narrow row per group.

    Above `MAX_BROADCAST_ROWS` the join shuffles, and adaptive query execution splits skewed groups
    across tasks. That optimization would not apply if the table were an unmaterialized aggregate.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``lookup``, appending its columns and preserving the column order of ``df``."""
    lookup_columns = [name for name in lookup.columns if name not in join_keys]
    return df.join(lookup, list(join_keys), "left").select(*df.columns, *lookup_columns)


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_partitions: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys`` into ``n_partitions``, regardless of data size."""
    # Re-alias the columns to avoid ambiguous references when both sides share the same lineage.
    repartitioned = (
        df.toDF(*df.columns).repartition(n_partitions, *keys) for df in (left, right)
    )
    left_grouped, right_grouped = (df.groupBy(*keys) for df in repartitioned)
    return left_grouped.cogroup(right_grouped)


def tagged_union(dfs: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending a ``tag`` column with each one's name."""
    tagged = [df.select(F.lit(name).alias(tag), "*") for name, df in dfs.items()]
    return reduce(DataFrame.unionByName, tagged)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive, reused expressions only once.

    Spark inlines a column's expression into every filter on it, which repeats the work and can make
    the generated code too large to compile. A generator (``explode``) prevents this inlining.
    """
    columns_struct = F.struct(*(value.alias(name) for name, value in columns.items()))
    computed = df.withColumn("_once", F.explode(F.array(columns_struct)))
    return computed.drop(*columns).select("*", "_once.*").drop("_once")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly prevents coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
