"""Ranking metrics and calibration curves for predicted probabilities."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ordered import OrderedFrame, running_sum
from tickloom.settings import SERIES, BarSpec
from tickloom.sources.workspace import materialize

_DIRECTIONS = {"up": 1, "down": -1}


def claims(scored: DataFrame, spec: BarSpec = BarSpec()) -> DataFrame:
    """Unpivot to one row per sample and ``side``, with probability ``p`` and binary ``outcome``."""
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"p_{side}").alias("p"),
            (F.col(spec.label_column) == direction).cast("int").alias("outcome"),
        )
        for side, direction in _DIRECTIONS.items()
    ]
    return scored.select(*SERIES, F.inline(F.array(*side_structs))).filter(
        F.col("p").isNotNull()
    )


def compute_reliability_curve(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean probability, observed rate and Brier score in equal-width bins of ``p``."""
    p = F.col("p")
    bin_index = F.least(F.floor(p * n_bins), F.lit(n_bins - 1)).cast("int").alias("bin")
    return predictions.groupBy("side", bin_index).agg(
        F.count("*").alias("n_samples"),
        F.avg(p).alias("mean_p"),
        F.avg("outcome").alias("observed_rate"),
        F.avg((p - F.col("outcome")) ** 2).alias("brier"),
    )


def compute_ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and average precision per series and side."""
    keys = [*SERIES, "side"]
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_score = predictions.groupBy(*keys, (-F.col("p")).alias("doubt")).agg(
        F.sum("outcome").alias("positives"),
        F.sum(1 - F.col("outcome")).alias("negatives"),
    )
    curve = OrderedFrame.by_value(counts_by_score, keys, ["doubt"]).running(
        {"true_calls": running_sum(positives), "false_calls": running_sum(negatives)}
    )
    true_positives = F.col("true_calls")
    concordant_pairs = F.sum(negatives * (true_positives - positives / 2))
    precision = true_positives / (true_positives + F.col("false_calls"))
    grouped = curve.rows().groupBy(*keys)
    return grouped.agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
    )


def fit_isotonic_curve(predictions: DataFrame) -> DataFrame:
    """Fit an isotonic regression per side and return the calibrated value for each distinct ``p``.

    MLlib pools adjacent violators within each range of ``p`` and merges only the remaining steps.
    """
    points = materialize(
        predictions.groupBy("side", "p").agg(
            F.count("*").alias("n_samples"), F.sum("outcome").alias("n_positive")
        )
    ).withColumn("rate", F.col("n_positive") / F.col("n_samples"))
    regression = IsotonicRegression(
        featuresCol="p",
        labelCol="rate",
        weightCol="n_samples",
        predictionCol="calibrated",
    )
    side_dfs = [points.filter(F.col("side") == side) for side in _DIRECTIONS]
    curves = [regression.fit(side_df).transform(side_df) for side_df in side_dfs]
    return reduce(DataFrame.union, curves).drop("rate")
