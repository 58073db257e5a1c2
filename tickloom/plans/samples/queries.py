"""Model samples and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import folds, samples
from tickloom.operators.depth import depth_features
from tickloom.operators.flow import with_flow
from tickloom.plans import inputs
from tickloom.settings import LOGISTIC_FOLDS, SERIES
from tickloom.sources.tables import Tables


def baseline_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build depth baseline samples: five features, one-second label and exit spread."""
    return samples.baseline_samples(
        depth_features(Tables(spark, folder).levels(), horizons=[1])
    )


def tob_logistic_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build logistic model samples: eleven features, one-second label and exit spread."""
    return samples.logistic_samples(inputs.bars(spark, folder))


def taker_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build boosted taker samples: ten features and a two-second label."""
    return samples.taker_samples(inputs.bars(spark, folder))


def maker_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build boosted maker samples: eleven features, two-second label, fill notionals, exit spread."""
    trades = Tables(spark, folder).trades()
    return samples.maker_samples(with_flow(inputs.bars(spark, folder), trades))


def purged_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each taker sample to its test fold and training folds."""
    folds_df = folds.assign_folds(taker_samples(spark, folder))
    return folds_df.select(*SERIES, "ts", "row_no", "fold", "train_folds")


def fold_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the baseline features to z-scores using each fold's training statistics."""
    folds_df = folds.assign_folds(baseline_samples(spark, folder))
    return folds.standardize_folds(folds_df, samples.BASELINE_FEATURES)


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute label counts and balanced class weights for the logistic model's training folds."""
    folds_df = folds.assign_folds(tob_logistic_samples(spark, folder), LOGISTIC_FOLDS)
    return folds.compute_class_weights(folds_df, "dir_1s")
