"""Feature extraction for the quality classifier: text statistics and corpus-based lexical scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.frames import configure_arrow_batch_size, to_utf8_bytes
from tickloom.llm.text_stats import (
    doubled_words,
    split_on_whitespace,
    compute_text_counts,
)
from tickloom.llm.texts import (
    ByteClass,
    TokenizedTexts,
    ascii_lower,
    flatten,
    hash_strings,
    offsets_to_parent_indices,
    iter_chunk_slices,
    totals,
)

# Character classes whose relative frequency in a text is a feature.
_BYTE_CLASSES = {
    "capitals": ByteClass(rb"[A-Z]"),
    "digits": ByteClass(rb"[0-9]"),
    "stops": ByteClass(rb"[.,;:]"),
    "exclamations": ByteClass(rb"[!?]"),
    "code": ByteClass(rb"[{}\[\]=_\\/@^~+]"),
    "line_breaks": ByteClass(rb"\n"),
}
FEATURES = (
    "log_words",
    "log_word_length",
    "symbols",
    "repeated_lines",
    "repeated_words",
    "doubled_words",
    *_BYTE_CLASSES,
    "strange_trigrams",
    "word_leaning",
)

_HASH_BITS = 18
_NUM_BUCKETS = 1 << _HASH_BITS

# The least frequent trigrams, together making up this fraction of the trusted corpus, count as rare.
_RARE_TRIGRAM_FRACTION = 0.005

# Additive smoothing for a word's trusted and expected counts, so rare words get a log ratio near 0.
_PSEUDO_COUNT = 5


@dataclass(frozen=True)
class LexicalStats:
    """Lookup tables over hashed byte trigrams and hashed words, one for each of two folds.

    ``is_strange`` flags trigrams that are rare in the trusted corpus. ``leaning`` is the log ratio
    of a word's frequency in trusted text to its frequency in web text. Each text is assigned to a
    fold by its hash and scored with statistics from the other fold, which prevents leakage.
    """

    is_strange: np.ndarray
    leaning: np.ndarray

    @classmethod
    def learn(cls, trusted: DataFrame, web: DataFrame) -> LexicalStats:
        trigram_counts, word_counts = (
            _count_hashed_terms(trusted, of_words)[::-1] for of_words in (False, True)
        )
        web_counts = _count_hashed_terms(web, of_words=True)[::-1]
        scale = word_counts.sum(axis=1, keepdims=True) / np.maximum(
            web_counts.sum(axis=1, keepdims=True), 1
        )
        log_ratios = np.log(
            (word_counts + _PSEUDO_COUNT) / (scale * web_counts + _PSEUDO_COUNT)
        )
        return cls(
            np.array(list(map(_rare_mask, trigram_counts))),
            log_ratios.astype(np.float32),
        )

    def describe(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: its fold, followed by its `FEATURES`."""
        (data, offsets), tokenized, folds = (
            flatten(texts),
            split_on_whitespace(texts),
            _assign_folds(texts),
        )
        counts = compute_text_counts(texts, tokenized)
        class_counts = {
            name: totals(byte_class(data), offsets)
            for name, byte_class in _BYTE_CLASSES.items()
        }
        n_rare_trigrams = totals(
            self.is_strange.take(_trigram_hash_indices(texts, folds)), offsets
        )
        log_ratios = self.leaning.take(_word_hash_indices(tokenized, folds))
        # Smooth the denominators to shrink the ratios of very short texts towards zero.
        n_words = counts["n_words"] + 10
        n_chars = counts["word_chars"] + 50
        return np.column_stack(
            [
                folds,
                np.log(n_words),
                np.log(n_chars / n_words),
                counts["n_symbols"] / n_chars,
                counts["n_dup_lines"] / (class_counts["line_breaks"] + 3),
                counts["n_repeat_words"] / n_words,
                doubled_words(tokenized) / n_words,
                *(count / n_chars for count in class_counts.values()),
                n_rare_trigrams / (np.diff(offsets) + 50),
                np.bincount(
                    offsets_to_parent_indices(tokenized.offsets), log_ratios, len(texts)
                )
                / n_words,
            ]
        )


def _count_hashed_terms(documents: DataFrame, of_words: bool) -> np.ndarray:
    """Return per-fold counts of hashed words if ``of_words``, otherwise of hashed trigrams."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _NUM_BUCKETS, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            if of_words:
                indices = _word_hash_indices(
                    split_on_whitespace(texts), _assign_folds(texts)
                )
            else:
                indices = _trigram_hash_indices(texts, _assign_folds(texts))
            counts += np.bincount(indices, minlength=len(counts))
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    configure_arrow_batch_size()
    partial_counts = documents.select(to_utf8_bytes().alias("text")).mapInArrow(
        count_partition, "cell long, n long"
    )
    indices, sums = partial_counts.groupBy("cell").sum("n").toArrow().columns
    return np.bincount(indices.to_numpy(), sums.to_numpy(), 2 * _NUM_BUCKETS).reshape(
        2, _NUM_BUCKETS
    )


def _assign_folds(texts: pa.Array) -> np.ndarray:
    return hash_strings(texts).astype(np.uint32) & 1


def _word_hash_indices(words: TokenizedTexts, folds: np.ndarray) -> np.ndarray:
    buckets = (hash_strings(words.vocabulary) % np.uint64(_NUM_BUCKETS)).astype(
        np.uint32
    )
    return np.repeat(folds << _HASH_BITS, np.diff(words.offsets)) + buckets[words.codes]


def _trigram_hash_indices(texts: pa.Array, folds: np.ndarray) -> np.ndarray:
    """Return the table index of the lowercased trigram at each byte, zero-padding each text's end."""
    data, offsets = flatten(texts)
    padded = np.append(ascii_lower(data), np.zeros(4, np.uint8))
    trigrams = np.ndarray(len(data), "<u4", padded, strides=1) & 0xFFFFFF
    for n_bytes in (1, 2):
        trigrams[offsets[1:][np.diff(offsets) >= n_bytes] - n_bytes] &= 256**n_bytes - 1
    buckets = trigrams * np.uint32(0x9E3779B1) >> 32 - _HASH_BITS
    return np.repeat(folds << _HASH_BITS, np.diff(offsets)) + buckets


def _rare_mask(counts: np.ndarray) -> np.ndarray:
    sorted_counts = np.sort(counts)
    return (
        counts
        < sorted_counts[
            np.searchsorted(
                sorted_counts.cumsum(), _RARE_TRIGRAM_FRACTION * sorted_counts.sum()
            )
        ]
    )
