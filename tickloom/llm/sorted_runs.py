"""A range-partitioned, sorted table with known partition bounds, for parallel ordered scans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickloom.sources.workspace import materialize


@dataclass(frozen=True)
class SortedRuns:
    """Sorted ``rows``, with their partition id in the ``run`` column.

    ``ends`` lists ``run, first, last`` for every non-empty partition. It collects only two keys per
    partition, fewer than Spark itself samples for range partitioning.
    """

    rows: DataFrame
    ends: list[Row]

    @classmethod
    def of(cls, df: DataFrame, key: str, *tiebreakers: str) -> SortedRuns:
        """Sort by ``key``, then by ``tiebreakers``, which also let a hot key span partitions."""
        sorted_df = df.repartitionByRange(key, *tiebreakers).sortWithinPartitions(
            key, *tiebreakers
        )
        rows = materialize(sorted_df.withColumn("run", F.spark_partition_id()))
        bounds = rows.groupBy("run").agg(
            F.min(key).alias("first"), F.max(key).alias("last")
        )
        return cls(rows, sorted(bounds.collect()))
