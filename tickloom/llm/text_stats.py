"""Per-text word, symbol and repetition counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickloom.llm.texts import (
    ByteClass,
    TokenizedTexts,
    flatten,
    is_space,
    offsets_to_parent_indices,
    split_words,
    totals,
    window_starts,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_is_symbol = ByteClass(rb"[#*$%&|<>]")
_starts_word_character = ByteClass(rb"[^\x20\x09-\x0D\x80-\xBF]")


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words on ASCII whitespace."""
    data, offsets = flatten(texts)
    return split_words(data, offsets, ~is_space(data))


def compute_text_counts(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text, given its words from :func:`split_on_whitespace`.

    The columns count words, code points in words, characters in ``#*$%&|<>``, non-blank lines that
    duplicate an earlier line, and words covered by a trigram that occurs more than once.
    """
    data, offsets = flatten(texts)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": totals(_starts_word_character(data), offsets),
        "n_symbols": totals(_is_symbol(data), offsets),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.to_pylist()), np.int64
        ),
        "n_repeat_words": totals(_repeated_trigram_mask(words), words.offsets),
    }


def doubled_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that equal the next word."""
    starts = window_starts(words.offsets, 2)
    repeat_starts = starts[words.codes[starts] == words.codes[starts + 1]]
    return np.diff(np.searchsorted(repeat_starts, words.offsets))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_trigram_mask(words: TokenizedTexts) -> np.ndarray:
    starts = window_starts(words.offsets, 3)
    # Dictionary-encode (text, word), then extend by one word at a time for collision-free trigram ids.
    ngram_ids = offsets_to_parent_indices(words.offsets)[starts]
    for shift in range(3):
        composite_keys = (
            ngram_ids.astype(np.int64) * len(words.vocabulary)
            + words.codes[starts + shift]
        )
        ngram_ids = pa.array(composite_keys).dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.codes), bool)
    mask[repeat_starts[:, None] + np.arange(3)] = True
    return mask
