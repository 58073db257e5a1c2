"""Purged cross-validation and per-fold statistics computed from training rows only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.statistics import array_sum, ntile_of_position, ntile_start
from tickloom.operators.frames import broadcast_if_small, with_columns_once
from tickloom.operators.ordered import OrderedFrame
from tickloom.settings import SERIES, Folds
from tickloom.sources.workspace import materialize

SERIES_FOLD_KEY = (*SERIES, "fold")


def assign_folds(samples: DataFrame, folds: Folds = Folds()) -> DataFrame:
    """Split each series into contiguous test folds.

    Adds ``row_no``, ``n_samples`` (the series row count), ``fold`` (the row's test fold),
    ``n_train`` (that fold's training row count) and ``train_folds`` (the folds that train on the
    row). The samples are materialized once by this call, so reuse does not recompute them.
    """
    row_no = F.col("row_no")
    n_samples = F.col("n_samples")

    def get_purged_range(fold: Column | int) -> tuple[Column, Column]:
        start = ntile_start(fold, n_samples, folds.count) - folds.embargo
        stop = ntile_start(fold + 1, n_samples, folds.count) + folds.embargo
        return start, n_samples if folds.walk_forward else stop

    def train_fold_or_zero(fold: int) -> Column:
        start, stop = get_purged_range(fold)
        is_training_row = (row_no < start) | (row_no >= stop)
        return F.when((n_samples >= fold) & is_training_row, fold).otherwise(0)

    start, stop = get_purged_range(F.col("fold"))
    n_train = F.greatest(start, F.lit(0)) + F.greatest(n_samples - stop, F.lit(0))
    train_folds = F.array_remove(
        F.array(*map(train_fold_or_zero, range(1, folds.count + 1))), 0
    )
    numbered = OrderedFrame.by_time(samples).numbered_once("row_no", count="n_samples")
    samples_with_folds = with_columns_once(
        numbered, {"fold": ntile_of_position(row_no, n_samples, folds.count)}
    )
    return samples_with_folds.withColumns(
        {"n_train": n_train, "train_folds": train_folds}
    )


def get_training_rows(samples: DataFrame) -> DataFrame:
    """Explode each sample into one row per fold that trains on it, identified by ``fold``.

    Samples without fold assignments are all treated as training rows and returned unchanged.
    """
    if "train_folds" not in samples.columns:
        return samples
    return samples.withColumn("fold", F.explode("train_folds")).drop(
        "train_folds", "n_train"
    )


def get_held_out_rows(samples: DataFrame) -> DataFrame:
    """Return the samples whose test fold has at least one training row."""
    return samples.filter(F.col("n_train") > 0).drop("train_folds")


def summarize_training_rows(
    samples: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = (),
    class_conditions: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate `get_training_rows` by ``keys`` into ``n_rows`` and feature and class statistics.

    The ``mean`` and ``scale`` arrays hold each feature's mean and standard deviation (scale 1 for a
    constant feature). ``class_rows`` counts the rows matching each of ``class_conditions``. Rows
    with the same training folds are pre-aggregated, so only a few partial aggregates are exploded
    by fold and merged.
    """
    moments = [
        f"named_struct('mean', avg({x}), 'var', var_pop({x}), 'low', min({x}), 'high', max({x}))"
        for x in features
    ]
    class_counts = F.array(*map(F.count_if, class_conditions)).alias("classes")
    partial_stats = F.struct(
        F.count("*").alias("n"), F.array(*map(F.expr, moments)).alias("x")
    )
    has_folds = "train_folds" in samples.columns
    partial_keys = [
        "train_folds" if has_folds and key == "fold" else key for key in keys
    ]
    partials = get_training_rows(
        samples.groupBy(*partial_keys).agg(partial_stats.alias("part"), class_counts)
    )
    merged = partials.groupBy(*keys).agg(
        F.sum("part.n").alias("n_rows"),
        F.array(
            *(F.sum(F.col("classes")[i]) for i in range(len(class_conditions)))
        ).alias("class_rows"),
        F.sort_array(F.collect_list("part")).alias("parts"),
    )
    if features:
        scaling_stats = F.transform(
            F.lit(list(range(len(features)))), _merge_scaling_stats
        )
        merged = merged.withColumn("parts", scaling_stats).select(
            "*", "parts.mean", "parts.scale"
        )
    return merged.drop("parts")


def _merge_scaling_stats(index: Column) -> Column:
    def weighted_avg(value_fn: Callable[[Column], Column]) -> Column:
        terms = F.transform(
            "parts", lambda part: part["n"] * value_fn(part["x"][index])
        )
        return array_sum(terms) / F.col("n_rows")

    min_value = F.array_min(F.transform("parts", lambda part: part["x"][index]["low"]))
    has_variance = F.exists("parts", lambda part: part["x"][index]["high"] > min_value)
    mean = weighted_avg(lambda x: x["mean"])
    scale = F.sqrt(weighted_avg(lambda x: x["var"] + (x["mean"] - mean) ** 2))
    return F.struct(
        F.when(has_variance, mean).otherwise(min_value).alias("mean"),
        F.when(has_variance, scale).otherwise(1.0).alias("scale"),
    )


def z_score_columns(features: Sequence[str]) -> list[Column]:
    """Return z-score columns (``z_`` prefix) for rows joined with `summarize_training_rows`."""
    return [
        F.expr(f"({x} - mean[{i}]) / scale[{i}] AS z_{x}")
        for i, x in enumerate(features)
    ]


def standardize_folds(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Standardize each fold's test rows using the statistics of its training rows."""
    statistics = materialize(
        summarize_training_rows(samples, SERIES_FOLD_KEY, features)
    )
    joined = samples.join(broadcast_if_small(statistics), list(SERIES_FOLD_KEY))
    return joined.select(*SERIES, "ts", "fold", "n_train", *z_score_columns(features))


def balanced_class_weight(
    n_rows: Column, n_classes: Column, class_rows: Column
) -> Column:
    """Return the sample weight that gives every observed class the same total weight."""
    return n_rows / (n_classes * class_rows)


def compute_class_weights(samples: DataFrame, label: str) -> DataFrame:
    """Compute the training row count and balanced class weight per fold and label."""
    class_groups = get_training_rows(samples).groupBy(
        *SERIES_FOLD_KEY, F.col(label).alias("label")
    )
    fold_window = Window.partitionBy(*SERIES_FOLD_KEY)
    n_train = F.sum("class_rows").over(fold_window)
    n_classes = F.count("*").over(fold_window)
    return class_groups.agg(F.count("*").alias("class_rows")).select(
        *SERIES_FOLD_KEY,
        "label",
        n_train.alias("n_train"),
        "class_rows",
        balanced_class_weight(n_train, n_classes, F.col("class_rows")).alias("weight"),
    )
