"""Feature drift between live bars and a model's training data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.operators.samples import ORDER_FLOW_FEATURES
from tickloom.settings import SERIES
from tickloom.sources.workspace import materialize

# These sums often cancel out. Round them so floating-point error is not reported as drift.
_SUM_FEATURES = ("ofi_s3", "ofi_s10")
_SUM_DECIMALS = 6

_NUM_BINS = 10
_MIN_BIN_FRACTION = 1e-4

_KEY_FIELDS = dict.fromkeys((*SERIES, "feature"), pa.string())
_DATASET_FIELDS = dict.fromkeys(("train", "live"), pa.int64())
_COUNTS_SCHEMA = pa.schema(_KEY_FIELDS | {"value": pa.float64()} | _DATASET_FIELDS)
_PARTIAL_BINS_SCHEMA = pa.schema(
    _KEY_FIELDS | {"bin": pa.int64(), "gap": pa.float64()} | _DATASET_FIELDS
)

# A run holds the counts for a contiguous range of a feature's distinct values, plus their totals.
_RUNS_SCHEMA = pa.schema(
    _KEY_FIELDS
    | dict.fromkeys(_DATASET_FIELDS, pa.list_(pa.int64()))
    | {f"sum_{name}": pa.int64() for name in _DATASET_FIELDS}
)


def compute_feature_drift(
    training: DataFrame, live: DataFrame, features: Sequence[str] = ORDER_FLOW_FEATURES
) -> DataFrame:
    """Compute exact ``ks`` and ``psi`` per feature for each series present in both datasets.

    ``ks`` is the Kolmogorov-Smirnov statistic (the maximum distance between the two CDFs), and
    ``psi`` is the population stability index over the training deciles. Both use cumulative counts
    over the distinct values. Values are range-partitioned in one shuffle to avoid sorting a whole
    series in one task, and pre-aggregation reduces a hot value to one row per batch. Only the
    counts are kept after the sort.
    """

    def tag_dataset(df: DataFrame, dataset: str) -> DataFrame:
        rounded = {
            name: F.round(name, _SUM_DECIMALS)
            for name in _SUM_FEATURES
            if name in features
        }
        values = [
            rounded.get(name, F.col(name)).cast("double").alias(name)
            for name in features
        ]
        indicators = [
            F.lit(int(name == dataset)).alias(f"_{name}") for name in _DATASET_FIELDS
        ]
        return df.dropna(subset=list(SERIES)).select(*SERIES, *indicators, *values)

    def bin_fraction(name: str) -> Column:
        return F.greatest(F.col(name) / F.col(f"n_{name}"), F.lit(_MIN_BIN_FRACTION))

    combined = tag_dataset(training, "train").union(tag_dataset(live, "live"))
    counts = combined.mapInArrow(_count_values, from_arrow_schema(_COUNTS_SCHEMA))
    ordered = counts.repartitionByRange(*_KEY_FIELDS, "value").sortWithinPartitions(
        *_KEY_FIELDS, "value"
    )
    runs = ordered.mapInArrow(_pack_runs, from_arrow_schema(_RUNS_SCHEMA))
    runs = materialize(runs.withColumn("run", F.monotonically_increasing_id()))

    feature_window = Window.partitionBy(*_KEY_FIELDS)
    totals = {
        f"n_{name}": F.sum(f"sum_{name}").over(feature_window)
        for name in _DATASET_FIELDS
    }
    offsets = {
        f"before_{name}": F.sum(f"sum_{name}").over(feature_window.orderBy("run"))
        - F.col(f"sum_{name}")
        for name in _DATASET_FIELDS
    }
    run_offsets = (
        runs.drop(*_DATASET_FIELDS)
        .withColumns(totals | offsets)
        .where("n_train > 0 AND n_live > 0")
    )
    runs_with_offsets = runs.join(run_offsets.select("run", *totals, *offsets), "run")
    bins = (
        runs_with_offsets.mapInArrow(
            _compute_partial_bins, from_arrow_schema(_PARTIAL_BINS_SCHEMA)
        )
        .groupBy(*_KEY_FIELDS, "bin")
        .agg(
            F.max("gap").alias("gap"),
            *(F.sum(name).alias(name) for name in _DATASET_FIELDS),
        )
        .withColumns(
            {f"n_{name}": F.sum(name).over(feature_window) for name in _DATASET_FIELDS}
        )
    )
    train_fraction, live_fraction = map(bin_fraction, _DATASET_FIELDS)
    psi_term = (live_fraction - train_fraction) * F.log(live_fraction / train_fraction)
    return bins.groupBy(*_KEY_FIELDS, "n_train", "n_live").agg(
        F.max("gap").alias("ks"), F.sum(psi_term).alias("psi")
    )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each feature value per dataset, within each batch."""
    id_columns = [*SERIES, *(f"_{name}" for name in _DATASET_FIELDS)]
    for batch in batches:
        for feature in batch.drop_columns(id_columns).column_names:
            table = pa.table(
                batch.select([*id_columns, feature]).columns,
                [*SERIES, *_DATASET_FIELDS, "value"],
            )
            groups = table.group_by([*SERIES, "value"], use_threads=False)
            sums = groups.aggregate([(name, "sum") for name in _DATASET_FIELDS])
            counts = sums.rename_columns(
                {f"{name}_sum": name for name in _DATASET_FIELDS}
            )
            counts = counts.append_column("feature", pa.repeat(feature, len(sums)))
            yield from counts.select(_COUNTS_SCHEMA.names).cast(
                _COUNTS_SCHEMA
            ).to_batches()


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted value counts into `_RUNS_SCHEMA` rows."""
    for table in _merge_sorted_counts(batches):
        starts = np.flatnonzero(_feature_start_mask(table))
        offsets = pa.array(np.append(starts, len(table)), pa.int32())
        count_arrays = [table[name].to_numpy() for name in _DATASET_FIELDS]
        count_lists = [
            pa.ListArray.from_arrays(offsets, pa.array(counts))
            for counts in count_arrays
        ]
        sums = [np.add.reduceat(counts, starts) for counts in count_arrays]
        keys = table.select(list(_KEY_FIELDS)).take(starts).columns
        yield from pa.table(
            [*keys, *count_lists, *sums], schema=_RUNS_SCHEMA
        ).to_batches()


def _merge_sorted_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sum the counts of equal values in sorted input, including across batch boundaries."""
    carryover = _COUNTS_SCHEMA.empty_table()
    for batch in batches:
        table = pa.concat_tables([carryover, pa.table(batch).cast(_COUNTS_SCHEMA)])
        values = table["value"].to_numpy()
        is_null = table["value"].is_null().to_numpy()
        equals_previous = (values[1:] == values[:-1]) | (
            np.isnan(values[1:]) & np.isnan(values[:-1])
        )
        is_group_start = _feature_start_mask(table)
        is_group_start[1:] |= ~equals_previous | (is_null[1:] != is_null[:-1])
        starts = np.flatnonzero(is_group_start)
        sums = [
            np.add.reduceat(table[name].to_numpy(), starts) for name in _DATASET_FIELDS
        ]
        group_keys = table.drop_columns(list(_DATASET_FIELDS)).take(starts).columns
        merged = pa.table([*group_keys, *sums], schema=_COUNTS_SCHEMA)
        if len(merged) > 1:
            yield merged[:-1]
        carryover = merged[-1:]
    if len(carryover):
        yield carryover


def _feature_start_mask(table: pa.Table) -> np.ndarray:
    key_changes = [
        pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in _KEY_FIELDS
    ]
    return np.append(True, np.any(key_changes, axis=0))


def _compute_partial_bins(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each run's counts and maximum CDF distance in every training decile it overlaps."""
    for batch in batches:
        for index, run in enumerate(
            batch.drop_columns(list(_DATASET_FIELDS)).to_pylist()
        ):
            train, live = (
                batch[name][index].values.to_numpy() for name in _DATASET_FIELDS
            )
            cum_train = run["before_train"] + train.cumsum()
            cum_live = run["before_live"] + live.cumsum()
            cdf_distances = np.abs(
                cum_train / run["n_train"] - cum_live / run["n_live"]
            )
            bin_indices = np.minimum(
                _NUM_BINS * (cum_train - train) // run["n_train"], _NUM_BINS - 1
            )
            bins, starts = np.unique(bin_indices, return_index=True)
            keys = [[run[key]] * len(bins) for key in _KEY_FIELDS]
            sums = [np.add.reduceat(counts, starts) for counts in (train, live)]
            columns = [*keys, bins, np.maximum.reduceat(cdf_distances, starts), *sums]
            yield pa.record_batch(columns, schema=_PARTIAL_BINS_SCHEMA)
