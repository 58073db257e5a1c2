"""Idempotent upserts that merge a micro-batch into a stored table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.neighbours import find_affected_partitions
from tickloom.sources.store import ParquetStore

BATCH_ID_COLUMN = "batch_id"

# Aggregate function per column for merging rows with the same key, e.g. ``{"n_ticks": F.sum}``.
Aggregators = Mapping[str, Callable[[str], Column]]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed from source."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def with_batch_id(df: DataFrame, batch_id: int = 0) -> DataFrame:
    """Add the column in which `upsert_aggregates` records the last batch to update each row."""
    return df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))


def upsert_aggregates(
    store: ParquetStore,
    batch_df: DataFrame,
    batch_id: int,
    key_columns: Sequence[str],
    aggregators: Aggregators,
) -> None:
    """Aggregate the batch into the stored rows with the same partition and ``key_columns``.

    Stored rows that already have this batch id are left unchanged, so retries don't double count.
    """
    merge_keys = [*key_columns, *store.partitions]

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        all_aggregators = {**aggregators, BATCH_ID_COLUMN: F.max}
        return df.groupBy(*merge_keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in all_aggregators.items())
        )

    store.recover()
    if store.is_empty():
        return store.overwrite(aggregate_by_key(with_batch_id(batch_df, batch_id)))
    with cached(aggregate_by_key(with_batch_id(batch_df, batch_id))) as incoming_df:
        existing_df = store.read_folders(incoming_df)
        unapplied_df = incoming_df.join(
            existing_df.filter(F.col(BATCH_ID_COLUMN) == batch_id),
            merge_keys,
            "left_anti",
        )
        store.rewrite(aggregate_by_key(existing_df.unionByName(unapplied_df)))


def upsert_rows(
    store: ParquetStore, updates_df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Insert rows, replacing any stored rows with the same partition and ``key_columns``."""
    store.recover()
    if store.is_empty():
        return store.overwrite(updates_df)
    with cached(updates_df) as incoming_df:
        unchanged_df = store.read_folders(incoming_df).join(
            incoming_df, [*key_columns, *store.partitions], "left_anti"
        )
        store.rewrite(unchanged_df.unionByName(incoming_df))


def upsert_with_lookback(
    store: ParquetStore,
    updates_df: DataFrame,
    series_columns: Sequence[str],
    recompute: Callable[[DataFrame], DataFrame],
    lookback_rows: int,
) -> None:
    """Upsert into a table where each row depends on the preceding ``lookback_rows`` in its series.

    ``updates_df`` holds new rows without the derived columns. ``recompute`` merges existing and new
    rows and adds those columns. Gaps can leave adjacent rows days apart, so a small catalog of
    partition row counts determines which partitions to read for context and which to rewrite.
    """
    period_columns = [name for name in store.partitions if name not in series_columns]
    catalog = ParquetStore(store.spark, store.state_path("folders"), ("date",))
    with cached(updates_df) as incoming_df:
        store.recover()
        catalog.recover()
        if catalog.is_empty():
            store.overwrite(recompute(incoming_df))
        else:
            known_partitions = catalog.read().join(
                incoming_df.select(*series_columns).distinct(),
                list(series_columns),
                "semi",
            )
            affected_partitions = find_affected_partitions(
                known_partitions,
                incoming_df,
                series_columns,
                period_columns,
                lookback_rows,
            )
            with cached(affected_partitions) as partitions:
                context_df = (
                    store.read_folders(partitions)
                    .select(*incoming_df.columns)
                    .union(incoming_df)
                )
                stale_partitions = partitions.filter("changed OR after")
                store.rewrite(
                    recompute(context_df).join(
                        stale_partitions, list(store.partitions), "left_semi"
                    )
                )
        # The catalog only needs a lower bound on each partition's size, so batch counts suffice.
        partition_counts = incoming_df.groupBy(*store.partitions).count()
        upsert_rows(
            catalog,
            partition_counts,
            [name for name in store.partitions if name != "date"],
        )
