"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is represented by the L2-normalised TF-IDF vector of its hashed n-grams. The weights are
trained by follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., "Ad
click prediction: a view from the trenches") on several shards in parallel, whose updates are
averaged after each epoch. Finally, the softmax temperature is calibrated on held-out texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    hash_sample,
    text_udf,
    configure_arrow_batch_size,
    to_utf8_bytes,
    append_struct_fields,
)
from tickloom.llm.texts import iter_chunk_slices, to_struct_array, run_offsets
from tickloom.sources.workspace import materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# The optimiser state holds two floats per feature and language: 256 megabytes at this limit.
MAX_LANGUAGES = 128

_CHUNK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(0.05, 20, 61)

# ASCII digits, punctuation and control characters carry no language signal, so map them to spaces.
_LETTERS_ONLY = bytes(
    v if v > 127 or chr(v).isalpha() else ord(" ") for v in range(256)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language model.

    ``max_documents`` caps the sample size; a tenth of the sample is held out to calibrate the
    temperature. ``alpha`` and ``beta`` control the per-weight learning rate, and ``l1`` and ``l2``
    are the regularisation strengths. Document frequencies always come from all labelled texts.
    """

    max_documents: int = 20_000
    passes: int = 3
    shards: int = 8
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.005

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from accumulated gradients ``z`` and squared gradients ``n``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse classifier. Feature ``f`` uses ``weights[rows[f]]``; most map to the all-zero row 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        offsets, features, values = _tf_idf(texts, self.idf)
        terms = self.weights[self.rows[features]] * values[:, None]
        return np.add.reduceat(terms, offsets[:-1], dtype=np.float64) / self.temperature


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    With no usable rows, the model's only language is ``und``. Duplicate rows count as one example.
    Raises ``ValueError`` if the sample has more than `MAX_LANGUAGES` languages.
    """
    configure_arrow_batch_size()
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
    texts_df = valid_df.select(
        to_utf8_bytes().alias("text"), F.col("lang").cast("string")
    )
    sample_df = materialize(hash_sample(texts_df, config.max_documents))
    language_rows = (
        sample_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"a model tells at most {MAX_LANGUAGES} languages apart")
    languages = tuple(sorted(row.lang for row in language_rows)) or (UNDETERMINED,)
    sample_df = sample_df.withColumn(
        "label", F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    )
    is_holdout = F.pmod(F.hash("draw"), 10) == 0

    idf = _compute_idf(texts_df)
    state = np.zeros((2, N_FEATURES, len(languages)), np.float32)
    for _ in range(config.passes):
        _train_epoch(sample_df.filter(~is_holdout), idf, state, config)
    active_features = np.flatnonzero((np.abs(state[0]) > config.l1).any(axis=1))
    rows = np.zeros(N_FEATURES, np.int32)
    rows[active_features] = np.arange(1, len(active_features) + 1)
    weights = np.pad(config.weights(*state[:, active_features]), ((1, 0), (0, 0)))
    model = LanguageModel(languages, idf, rows, weights)
    return replace(
        model, temperature=_calibrate_temperature(sample_df.filter(is_holdout), model)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Append the predicted ``lang_pred`` and its probability ``score``, breaking ties by name.

    Null texts and texts without letters get ``und`` with score 0. Long texts are not truncated.
    Returns one row per input row; existing columns with these two names are replaced and all others
    pass through unread.
    """

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = _softmax(model.logits(texts))
        predictions = pa.array(model.languages).take(probabilities.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts.cast(pa.string()), r"\p{L}")
        languages = pc.if_else(has_letter, predictions, UNDETERMINED)
        scores = pc.if_else(
            pc.equal(languages, UNDETERMINED), 0.0, probabilities.max(axis=1)
        )
        return to_struct_array({"lang_pred": languages, "score": scores})

    return append_struct_fields(
        documents, text_udf(predict, "lang_pred string, score double")(to_utf8_bytes())
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram counts in CSR form: per-text offsets, distinct features and counts."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    normalized = (
        text.translate(_LETTERS_ONLY).decode().casefold() for text in texts.to_pylist()
    )
    padded = [f"{padding}{text}{padding}" for text in normalized]
    code_points = np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), "<u4")
    # Each key packs a text index and a feature. Narrow integer types sort much faster.
    key_type = np.min_scalar_type((len(texts) + 1) << FEATURE_BITS)
    base_keys = np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    text_keys = base_keys[:-1].repeat(list(map(len, padded)))
    keys = np.empty((MAX_NGRAM_LENGTH, len(text_keys)), key_type)
    hashes = np.uint32(0)
    for step in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + code_points[step : step + len(text_keys)]) * _HASH_MULTIPLIER
        np.bitwise_or(text_keys, hashes >> 32 - FEATURE_BITS, out=keys[step])
    keys = np.sort(keys, axis=None)
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    return (
        np.searchsorted(keys, base_keys),
        (keys % N_FEATURES).astype(np.intp),
        np.diff(runs),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets, features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
    return offsets, features, values / norms.repeat(np.diff(offsets))


def _compute_idf(texts_df: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                np.add.at(counts, _ngram_counts(batch["text"][rows])[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_document_frequencies, "feature long, n long"
    )
    totals = partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(N_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    # Every text contains the padding space, so the maximum frequency equals the number of texts.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def _train_epoch(
    train_df: DataFrame, idf: np.ndarray, state: np.ndarray, config: TrainingConfig
) -> None:
    """Train each shard for one epoch from ``state``, then add their mean update to it in place."""
    broadcast_state = train_df.sparkSession.sparkContext.broadcast((idf, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        idf, initial_state = broadcast_state.value
        shard, (z, n) = shard.sort_by("draw"), initial_state.copy()
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        for rows in iter_chunk_slices(texts, _CHUNK_BYTES):
            offsets, features, values = _tf_idf(texts[rows], idf)
            for label, start, end in zip(labels[rows], offsets, offsets[1:]):
                _ftrl_update(
                    z, n, features[start:end], values[start:end], label, config
                )
        changed_indices = np.flatnonzero(z != initial_state[0])
        deltas = (
            new.flat[changed_indices] - old.flat[changed_indices]
            for new, old in zip((z, n), initial_state)
        )
        return pa.table([changed_indices, *deltas], ["cell", "z", "n"])

    sharded_df = train_df.withColumn("shard", F.pmod("draw", config.shards).cast("int"))
    shards = sharded_df.repartitionById(config.shards, "shard").groupBy("shard")
    deltas_df = shards.applyInArrow(train_shard, "cell long, z float, n float")
    totals = (
        deltas_df.groupBy("cell")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.destroy()
    for accumulator, name in zip(state, ("z", "n")):
        accumulator.flat[totals["cell"].to_numpy()] += (
            totals[name].to_numpy() / config.shards
        )


def _ftrl_update(
    z: np.ndarray,
    n: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    label: int,
    config: TrainingConfig,
) -> None:
    """Apply the FTRL update for one example to ``z`` and ``n`` in place."""
    z_old, n_old = z[features], n[features]
    weights = config.weights(z_old, n_old)
    errors = _softmax(values @ weights)
    errors[label] -= 1
    gradient = np.outer(values, errors)
    n[features] = n_new = n_old + gradient**2
    sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / config.alpha
    z[features] = z_old + gradient - sigma * weights


def _calibrate_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss on the holdout set, or 1 if it is empty.

    The loss includes one pseudo-example with a uniform label distribution, so that a holdout set
    with no misclassifications does not make the model overconfident.
    """

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                logits = (
                    model.logits(batch["text"][rows]) / _TEMPERATURES[:, None, None]
                )
                loss = np.logaddexp.reduce(logits, axis=2, keepdims=True) - logits
                labels = batch["label"][rows].to_numpy()
                label_loss = loss[:, np.arange(len(labels)), labels].sum(axis=1)
                columns = [_TEMPERATURES, label_loss, loss.mean(axis=2).sum(axis=1)]
                counts = np.full(len(label_loss), len(labels))
                yield pa.record_batch(
                    [*columns, counts], ["temperature", "loss", "mixed", "n"]
                )

    partial_losses_df = holdout_df.select("text", "label").mapInArrow(
        compute_losses, "temperature double, loss double, mixed double, n long"
    )
    loss = (F.sum("loss") + F.sum("mixed") / F.sum("n")).alias("loss")
    best = (
        partial_losses_df.groupBy("temperature")
        .agg(loss)
        .orderBy("loss", "temperature")
        .first()
    )
    return best.temperature if best else 1.0
