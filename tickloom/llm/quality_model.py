"""A positive-unlabelled (PU) quality classifier, trained on trusted texts and unlabelled web text.

Web text is a mixture of positives and negatives. The positive fraction, or class prior, is estimated
from how much web text resembles the trusted texts (Garg et al., "Mixture proportion estimation and
PU learning"). Given the prior, the risk on negatives is the risk on web text minus the contribution
of the positives. The classifier minimises this unbiased risk, clamped at zero (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator").

The trusted texts are a bounded sample. All web text is used: its features are materialized once, and
each Spark pass aggregates its contribution to the prior, the risk and the gradient.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from tickloom.llm.frames import (
    hash_sample,
    broadcast_if_small,
    text_udf,
    to_utf8_bytes,
    append_struct_fields,
)
from tickloom.llm.quality_features import FEATURES, LexicalStats
from tickloom.llm.texts import to_list_array, to_struct_array
from tickloom.sources.workspace import materialize

# Default maximum number of trusted texts used for training.
MAX_DOCUMENTS = 20_000

_MAX_PASSES = 12
_TOLERANCE = 1e-4
_WEIGHT_DECAY = 1e-3

# Line search multipliers for the Newton step, all evaluated in a single pass.
_STEP_SIZES = np.array([8, 3, 1, 1 / 3, 1 / 10, 1 / 50])

_NUM_THRESHOLDS = 256
_ROWS_PER_TASK = 500_000

# A feature this many standard deviations outside the typical range is an outlier.
_OUTLIER_THRESHOLD = 10

# The value, gradient and Hessian of an objective, for each of several weight vectors.
_LossDerivatives = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FeatureBasis:
    """Expands each feature into a clipped value and its distances below and above the clip range.

    The range is the one typical of trusted texts. Any excess over the outlier threshold is summed
    across features, so the model generalises from the junk in the web data to unseen kinds of junk.
    """

    centre: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scale: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        clipped = np.clip(features, self.low, self.high)
        excess = np.maximum(np.hstack([clipped - features, features - clipped]), 0)
        excess /= np.tile(self.scale, 2)
        outlier_sum = np.maximum(excess - _OUTLIER_THRESHOLD, 0).sum(axis=1)
        intercept = np.ones(len(features))
        standardised = (clipped - self.centre) / self.scale
        return np.column_stack(
            [
                intercept,
                standardised,
                np.minimum(excess, _OUTLIER_THRESHOLD),
                outlier_sum,
            ]
        )

    def presumption(self) -> np.ndarray:
        """Return the default weights to regularise towards, which penalise out-of-range features."""
        return np.repeat([0.0, -0.5], [1 + len(self.centre), 2 * len(self.centre) + 1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. ``prior`` is the estimated fraction of good texts in the web data.

    If ``basis`` is None, there was too little training data and every text is scored as the prior.
    """

    prior: float
    wording: LexicalStats | None = None
    basis: FeatureBasis | None = None
    weights: np.ndarray | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.basis is None:
            return np.full(len(texts), self.prior)
        return _sigmoid(self.basis(self.wording.describe(texts)[:, 1:]) @ self.weights)


@dataclass(frozen=True)
class TrainingData:
    """Feature rows from `LexicalStats.describe`: ``trusted`` in memory and ``web`` in Spark."""

    trusted: np.ndarray
    web: DataFrame
    basis: FeatureBasis
    n_tasks: int

    def sums(
        self, agg_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum ``agg_fn(folds, design_matrix)`` over the trusted rows and the web rows separately."""
        basis = self.basis

        def aggregate_batch(feature_matrix: np.ndarray) -> np.ndarray:
            return agg_fn(feature_matrix[:, 0], basis(feature_matrix[:, 1:])).astype(
                float
            )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (_to_feature_matrix(batch["features"]) for batch in batches)
            total = sum(map(aggregate_batch, matrices), np.zeros(shape))
            yield pa.record_batch(
                {"sums": to_list_array([0, total.size], total.ravel())}
            )

        trusted_sums = aggregate_batch(self.trusted)
        shape = trusted_sums.shape
        partial_sums_df = self.web.coalesce(self.n_tasks).mapInArrow(
            aggregate_partition, "sums array<double>"
        )
        repartitioned_df = partial_sums_df.repartition(math.isqrt(self.n_tasks))
        (web_sums,) = repartitioned_df.agg(
            Summarizer.sum(array_to_vector("sums"))
        ).first()
        return np.array([trusted_sums, web_sums.toArray().reshape(shape)])


def sample_trusted_documents(
    documents: DataFrame, trusted_ids: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Return the documents matching a hash sample of up to ``max_documents`` trusted ``doc_id`` values.

    Sampling the ids first keeps them small enough to broadcast, so the join shuffles no text.
    Null ids are ignored and duplicate ids count once.
    """
    sampled_ids = hash_sample(trusted_ids.select("doc_id").dropna(), max_documents)
    return documents.join(
        broadcast_if_small(sampled_ids.select("doc_id")), "doc_id", "semi"
    )


def fit_quality_model(
    trusted_df: DataFrame, web_df: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> QualityModel:
    """Fit a model on the ``text`` of every web row and of up to ``max_documents`` trusted rows.

    If either input has fewer than two texts, the model scores everything 0.5.
    """
    data, lexical_stats = build_training_data(trusted_df, web_df, max_documents)
    if data is None:
        return QualityModel(0.5)

    # Score each fold with a model fitted on the other, as prior estimation needs out-of-fold scores.
    default_weights = data.basis.presumption()
    fold_defaults = np.tile(default_weights, 2)
    fold_weights = _minimise_newton(
        lambda w: _logistic_loss(data, w), fold_defaults, fold_defaults
    ).reshape(2, -1)

    def score_out_of_fold(folds: np.ndarray, design_matrix: np.ndarray) -> np.ndarray:
        return np.where(folds, *(fold_weights @ design_matrix.T))

    trusted_scores = score_out_of_fold(
        data.trusted[:, 0], data.basis(data.trusted[:, 1:])
    )
    thresholds = np.quantile(
        trusted_scores, np.linspace(0, 1, _NUM_THRESHOLDS, endpoint=False)
    )
    prior = estimate_prior(
        *data.sums(
            lambda *batch: count_above_thresholds(thresholds, score_out_of_fold(*batch))
        )
    )
    weights = _minimise_newton(
        lambda w: non_negative_risk(data, w, prior),
        default_weights,
        fold_weights.mean(axis=0),
    )
    return QualityModel(prior, lexical_stats, data.basis, weights)


def build_training_data(
    trusted_df: DataFrame, web_df: DataFrame, max_documents: int
) -> tuple[TrainingData | None, LexicalStats]:
    """Return the training data (None if either input has under two texts) and its lexical stats."""
    sample_df = materialize(
        hash_sample(trusted_df.select(to_utf8_bytes().alias("text")), max_documents)
    )
    lexical_stats = LexicalStats.learn(sample_df, web_df)

    def extract_features(texts: pa.Array) -> pa.Array:
        feature_matrix = lexical_stats.describe(texts)
        return to_list_array(
            np.arange(len(texts) + 1) * feature_matrix.shape[1], feature_matrix.ravel()
        )

    features_udf = text_udf(extract_features, "array<double>")
    trusted_table = (
        sample_df.select("draw", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    unlabelled_df = materialize(
        web_df.select(features_udf(to_utf8_bytes()).alias("features"))
    )
    n_rows = unlabelled_df.count()
    if min(len(trusted_table), n_rows) < 2:
        return None, lexical_stats
    positives = _to_feature_matrix(trusted_table["features"])
    low, centre, high = np.quantile(positives[:, 1:], [0.01, 0.5, 0.99], axis=0)
    basis = FeatureBasis(
        centre, low, high, np.maximum(positives[:, 1:].std(axis=0), 1e-2)
    )
    n_tasks = max(
        n_rows // _ROWS_PER_TASK, web_df.sparkSession.sparkContext.defaultParallelism
    )
    return TrainingData(positives, unlabelled_df, basis, n_tasks), lexical_stats


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Append ``score``, from 0 for junk to 1 for good text. A null or empty text scores 0.

    Long texts are not truncated. Returns one row per input row, so duplicates are preserved and
    empty input gives empty output. An existing ``score`` column is replaced; others pass through.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            {"score": model.scores(texts) * (pc.binary_length(texts).to_numpy() > 0)}
        )

    return append_struct_fields(
        documents, text_udf(score_batch, "score double")(to_utf8_bytes())
    )


def count_above_thresholds(thresholds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the total number of scores, followed by the number at or above each threshold."""
    return len(scores) - np.searchsorted(
        np.sort(scores), np.append(-np.inf, thresholds)
    )


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data.

    Both inputs come from `count_above_thresholds` with the same thresholds. Above a high enough
    score nearly all texts are positive, so the ratio of the two tail fractions approximates the
    prior. Uses the threshold whose ratio has the lowest upper confidence bound.
    """
    positive_tail, unlabelled_tail = (
        counts[1:] / counts[0] for counts in (positive_counts, unlabelled_counts)
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts[0]))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_idx = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_idx] / positive_tail[best_idx], 0.01, 0.99)
    )


def non_negative_risk(
    data: TrainingData, candidates: np.ndarray, prior: float
) -> _LossDerivatives:
    """Compute the non-negative PU risk under sigmoid loss for all candidate weights in one pass."""

    def sum_batch_loss(_: np.ndarray, design_matrix: np.ndarray) -> np.ndarray:
        scores = _sigmoid(candidates @ design_matrix.T)
        derivatives = scores * (1 - scores)
        return _sum_loss_derivatives(design_matrix, scores, derivatives, derivatives)

    (pos_mean, pos_grad, _), (web_mean, web_grad, hessian) = map(
        _mean_loss_derivatives, data.sums(sum_batch_loss)
    )
    neg_risk = web_mean - prior * pos_mean
    neg_grad = web_grad - prior * pos_grad
    gradient = (neg_risk > 0)[:, None] * neg_grad - prior * pos_grad
    return prior * (1 - pos_mean) + np.maximum(neg_risk, 0), gradient, hessian


def _logistic_loss(data: TrainingData, candidates: np.ndarray) -> _LossDerivatives:
    """Compute the logistic loss of trusted versus web text, with separate weights for each fold.

    Minimising it gives a good ranking but biased scores.
    """

    def sum_batch_loss(folds: np.ndarray, design_matrix: np.ndarray) -> np.ndarray:
        design_matrix = np.hstack(
            [design_matrix * (folds == fold)[:, None] for fold in (0, 1)]
        )
        margins = candidates @ design_matrix.T
        scores = _sigmoid(margins)
        return _sum_loss_derivatives(
            design_matrix, np.logaddexp(0, margins), scores, scores * (1 - scores)
        )

    # The loss for the trusted label equals the loss for the web label minus the margin.
    folds = data.trusted[:, 0]
    design_matrix = data.basis(data.trusted[:, 1:])
    trusted_mean = np.concatenate(
        [design_matrix[folds == fold].sum(axis=0) for fold in (0, 1)]
    ) / len(design_matrix)
    loss, gradient, hessian = map(
        sum, zip(*map(_mean_loss_derivatives, data.sums(sum_batch_loss)))
    )
    return loss - candidates @ trusted_mean, gradient - trusted_mean, hessian


def _sum_loss_derivatives(
    design_matrix: np.ndarray,
    losses: np.ndarray,
    first_derivatives: np.ndarray,
    second_derivatives: np.ndarray,
) -> np.ndarray:
    """Return the row count and the summed loss, gradient and Hessian for each candidate."""
    hessians = [
        ((design_matrix.T * row_weights) @ design_matrix).ravel()
        for row_weights in second_derivatives
    ]
    counts = np.full(len(losses), len(design_matrix))
    return np.column_stack(
        [counts, losses.sum(axis=1), first_derivatives @ design_matrix, hessians]
    )


def _mean_loss_derivatives(sums: np.ndarray) -> _LossDerivatives:
    n_weights = math.isqrt(sums.shape[1] - 2)
    means = sums[:, 1:] / sums[:, :1]
    return (
        means[:, 0],
        means[:, 1 : n_weights + 1],
        means[:, n_weights + 1 :].reshape(-1, n_weights, n_weights),
    )


def _minimise_newton(
    objective: Callable[[np.ndarray], _LossDerivatives],
    default_weights: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Run Newton's method with a line search and weak L2 regularisation towards ``default_weights``."""
    candidates = initial_weights[None]
    best_weights = None
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        losses, gradients, hessians = objective(candidates)
        losses += _WEIGHT_DECAY / 2 * ((candidates - default_weights) ** 2).sum(axis=1)
        best_idx = losses.argmin()
        if losses[best_idx] > best_loss - _TOLERANCE:
            break
        best_weights = candidates[best_idx]
        best_loss = losses[best_idx]
        gradient = gradients[best_idx] + _WEIGHT_DECAY * (
            best_weights - default_weights
        )
        step = np.linalg.solve(
            hessians[best_idx] + _WEIGHT_DECAY * np.eye(len(best_weights)), gradient
        )
        candidates = best_weights - _STEP_SIZES[:, None] * step
    return best_weights


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, 1 + len(FEATURES))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
