"""Find the stored partitions that a change can affect through row-based window offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_affected_partitions(
    row_counts: DataFrame,
    changed: DataFrame,
    keys: Sequence[str],
    period_columns: Sequence[str],
    max_offset: int,
) -> DataFrame:
    """Return the ``changed`` partitions and those within ``max_offset`` rows in the same series.

    A partition is identified by ``keys`` and ``period_columns``. ``row_counts`` holds the ``count``
    of rows in each stored partition; an undercount can only add partitions to the result. The flags
    ``changed``, ``before`` and ``after`` mark whether a partition is, precedes or follows a changed
    one.
    """
    partition_columns = [*keys, *period_columns]
    stored = row_counts.select(
        *partition_columns, "count", F.lit(False).alias("changed")
    )
    partitions = (
        stored.union(changed.select(*partition_columns, F.lit(0), F.lit(True)))
        .groupBy(*partition_columns)
        .agg(F.max("count").alias("count"), F.max("changed").alias("changed"))
    )
    for flag, direction in (("after", F.asc), ("before", F.desc)):
        running_window = Window.partitionBy(*keys).orderBy(
            *map(direction, period_columns)
        )
        offset_at_change = F.max(F.when(F.col("changed"), F.col("passed"))).over(
            running_window
        )
        rows_between = F.col("passed") - F.col("count") - offset_at_change
        partitions = partitions.withColumn(
            "passed", F.sum("count").over(running_window)
        )
        partitions = partitions.withColumn(
            flag, F.coalesce(rows_between < max_offset, F.lit(False))
        )
    return partitions.filter("changed OR before OR after").select(
        *partition_columns, "changed", "before", "after"
    )
