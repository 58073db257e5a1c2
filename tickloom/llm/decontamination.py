"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Texts are split into words, ignoring case and punctuation. Runs of numbers, units and names are
masked with typed placeholders (*slots*), so "Tom walks 3 km" and "Ann Lee walks twenty one miles"
share one *template*. Capitalization identifies names in prose but not in headlines or lowercased
text, so every text is processed in three *masking modes*: all slots, all slots except names, and
verbatim. The token windows (n-grams) of each mode are hash-joined with those of the benchmark.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    ROW_KEY,
    flat_map_texts,
    broadcast_if_small,
    row_key_columns,
    join_results,
)
from tickloom.llm.texts import (
    ByteClass,
    TokenizedTexts,
    cut,
    flatten,
    hash_strings,
    to_list_array,
    mix_hashes,
    split_words,
    window_hashes,
    window_starts,
)
from tickloom.sources.workspace import materialize

# Words masked as numbers, in addition to any word that starts with a digit.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion
""".split()

# Units of length, mass, volume, time, speed and money. Each also matches with a trailing "s".
UNITS = """
mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches
foot feet ft yard mile mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter
liter millilitre litre cup pint quart gallon second sec minute min hour hr day week month year mph
kph cent dollar euro rupee yen usd eur gbp percent degree
""".split()

# Words that often start a sentence and are not treated as names when capitalized.
SENTENCE_STARTERS = """
a after all an and as at before but by calculate each every find for from given he her his how if in
it its of on she so solve suppose that the their then there these they this those to we what when
where which while who why with you
""".split()

# Scripts written without spaces between words, and their punctuation.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_WIDE_PUNCTUATION = r"[\x{3000}-\x{3004}\x{3008}-\x{3020}！-／：-＠［-｀｛-･]"

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)

# Each masking mode is identified by the highest word kind that it masks.
_MASKING_MODES = (_NAME, _UNIT, _LITERAL)

# Size of the Bloom filter: bits per benchmark window, capped at 32 MB in total.
_BLOOM_BITS_PER_WINDOW = 1024
_MAX_BLOOM_BITS = 1 << 28

_is_word_byte = ByteClass(rb"[0-9A-Za-z\x80-\xFF]")
_is_digit = ByteClass(rb"[0-9]")

# A token is a literal word or a slot. ``reading`` is the masking mode, ``outline`` is a hash of all
# the text's tokens in that mode, and the window spans the word positions [``first``, ``end``).
_WINDOW_SCHEMA = "template long, reading long, outline long, token long, first long, end long, slots array<long>"

# (masking mode, window width in tokens)
_WindowShape = tuple[int, int]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    Texts are matched on windows of ``window`` tokens with at least ``min_literals`` literal words.
    An item has leaked if matches cover ``min_words`` of its distinctive words, or the fraction
    ``min_share`` of them. Matches count only if the fraction ``min_consistency`` of their slots map
    one-to-one: repeated names or numbers must stay equal, and different ones must stay different.
    A window that occurs in more than ``max_sharing`` distinct item templates, such as a common
    instruction, is not distinctive of any item.
    """

    window: int = 8
    min_literals: int = 3
    min_words: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.8
    max_sharing: int = 4


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Append ``contaminated`` and ``leaks``, the ``benchmark`` items found in each document.

    Each leak has ``item_id``, ``n_words`` (distinctive item words matched), ``share`` (the fraction
    of distinctive words matched) and ``n_changed`` (slots with a different value). In scripts
    written without spaces, each character counts as a word.

    An item shorter than the window must appear in full and verbatim. An item with no text or fewer
    than ``min_literals`` literal words never matches. Items with the same template are deduplicated
    and reported under their smallest ``item_id``; a null ID is reported as null.

    Null or empty documents are never flagged, and an empty benchmark flags nothing. Long documents
    are not truncated. Returns one row per input row; existing ``contaminated`` and ``leaks``
    columns are overwritten and all others pass through.
    """
    item_windows = broadcast_if_small(
        _select_distinctive_windows(benchmark, rule), F.lit(rule.window)
    )
    shapes = set(
        map(
            tuple,
            item_windows.select("reading", F.size("item_slots")).distinct().collect(),
        )
    )
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows)
    )

    def extract_candidate_windows(texts: pa.Array) -> tuple[np.ndarray, dict]:
        return _extract_document_windows(texts, rule, shapes, bloom_filter.value)

    candidates = flat_map_texts(
        documents, row_key_columns(), extract_candidate_windows, _WINDOW_SCHEMA
    )
    matches = candidates.select(*ROW_KEY, "template", "token", "slots").join(
        item_windows, "template"
    )
    leak = F.struct("item_id", "n_words", "share", "n_changed")
    sorted_leaks = F.sort_array(F.collect_list(leak)).alias("leaks")
    leaks_per_row = _aggregate_leaks(matches, rule).groupBy(*ROW_KEY).agg(sorted_leaks)
    joined = join_results(
        documents, broadcast_if_small(leaks_per_row, F.size("leaks")), row_key_columns()
    )
    leaks = F.col("leaks")
    return joined.withColumns(
        {"leaks": F.coalesce(leaks, F.array()), "contaminated": leaks.isNotNull()}
    )


def _select_distinctive_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the benchmark windows that occur in few items, which limits the join's fan-out.

    ``first`` and ``end`` are trimmed to the item's distinctive words (those outside any shared
    window), and ``n_own`` is their count. An item with fewer than ``min_literals`` such words keeps
    all the words of its distinctive windows instead.
    """
    key = {"item_id": F.col("item_id"), "item_hash": F.xxhash64("text")}
    windows = flat_map_texts(
        benchmark, key, partial(_extract_item_windows, rule=rule), _WINDOW_SCHEMA
    ).distinct()
    item_key = F.struct(*key)
    by_outline = Window.partitionBy("outline")
    is_canonical = item_key == F.min(item_key).over(by_outline)
    windows = materialize(
        windows.withColumn("is_least", is_canonical).filter("is_least")
    )
    is_shared = (F.count_distinct("outline") > rule.max_sharing).alias("is_shared")
    flagged = windows.join(windows.groupBy("template").agg(is_shared), "template")

    by_token_asc = by_outline.orderBy("token")
    by_token_desc = by_outline.orderBy(F.desc("token"))
    prev_shared_end = F.max(F.when(F.col("is_shared"), F.col("end"))).over(by_token_asc)
    next_shared_start = F.min(F.when(F.col("is_shared"), F.col("first"))).over(
        by_token_desc
    )
    trimmed_bounds = {
        "own_first": F.greatest("first", prev_shared_end),
        "own_end": F.least("end", next_shared_start),
    }

    def build_span(start_col: str, end_col: str) -> Column:
        n_new_words = F.col(end_col) - F.greatest(
            start_col, F.lag(end_col).over(by_token_asc)
        )
        n_distinctive = (
            F.sum(F.greatest(n_new_words, F.lit(0))).over(by_outline).alias("n_own")
        )
        return F.struct(
            F.col(start_col).alias("first"), F.col(end_col).alias("end"), n_distinctive
        )

    trimmed_span = build_span(*trimmed_bounds)
    full_span = build_span("first", "end")
    word_span = F.when(
        trimmed_span["n_own"] >= rule.min_literals, trimmed_span
    ).otherwise(full_span)
    distinctive = (
        flagged.withColumns(trimmed_bounds)
        .filter("NOT is_shared")
        .withColumn("words", word_span)
    )
    renamed = (f"{name} AS item_{name}" for name in ("token", "slots"))
    return distinctive.selectExpr(
        "template", "reading", "outline", "item_id", *renamed, "words.*"
    )


def _aggregate_leaks(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Aggregate window matches into at most one leak per document and item.

    Matches with the same token offset between item and document are grouped into a passage.
    """
    pair_key = (*ROW_KEY, "item_id", "outline", "n_own")
    aligned = matches.select(
        "*",
        (F.col("token") - F.col("item_token")).alias("offset"),
        F.posexplode(F.arrays_zip("item_slots", "slots")).alias("step", "filling"),
    )
    token_pos = F.col("item_token") + F.col("step")
    word_positions = F.when(
        F.expr("step = 0 AND first < end"), F.sequence("first", F.col("end") - 1)
    )
    item_value = F.col("filling.item_slots").alias("was")
    doc_value = F.col("filling.slots").alias("now")
    passages = aligned.groupBy(*pair_key, "offset").agg(
        F.array_distinct(F.flatten(F.collect_list(word_positions))).alias("covered"),
        F.collect_set(F.when(item_value != doc_value, token_pos)).alias("changed"),
        F.collect_set(F.when(item_value != 0, token_pos)).alias("slots"),
        F.collect_set(F.when(item_value != 0, F.struct(item_value, doc_value))).alias(
            "mapping"
        ),
    )
    n_item_values, n_doc_values = (
        F.size(F.array_distinct(f"mapping.{side}")) for side in ("was", "now")
    )
    n_conflicts = (F.size("mapping") - n_item_values) + (
        F.size("mapping") - n_doc_values
    )
    is_consistent = F.size("slots") - n_conflicts >= rule.min_consistency * F.size(
        "slots"
    )
    n_words, n_changed = (
        F.size(F.array_distinct(F.flatten(F.collect_set(name))))
        for name in ("covered", "changed")
    )
    rank_key = F.struct("share", "n_words", -F.col("n_changed"), "n_changed")
    return (
        passages.filter(is_consistent)
        .groupBy(*pair_key)
        .agg(n_words.alias("n_words"), n_changed.alias("n_changed"))
        .withColumn("share", F.col("n_words") / F.col("n_own"))
        .filter(
            (F.col("n_words") >= rule.min_words) | (F.col("share") >= rule.min_share)
        )
        .groupBy(*ROW_KEY, "item_id")
        .agg(F.max(rank_key).alias("best"))
        .select(*ROW_KEY, "item_id", "best.*")
    )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of templates to drop most non-matches before the join."""
    n_bits = min(
        1 << ((item_windows.count() + 1) * _BLOOM_BITS_PER_WINDOW).bit_length(),
        _MAX_BLOOM_BITS,
    )
    bit_positions = item_windows.select(F.pmod("template", n_bits).alias("bit"))
    bitmasks = bit_positions.groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    bitmask_table = bitmasks.toArrow()
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[bitmask_table["at"].to_numpy()] = bitmask_table["bits"].to_numpy()
    return bloom_filter


class _MaskedTexts:
    """A batch of texts tokenized in the masking mode ``name``.

    Text ``i`` spans the tokens from ``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
    """

    def __init__(
        self,
        words: TokenizedTexts,
        word_hashes: np.ndarray,
        kinds: np.ndarray,
        name: int,
    ) -> None:
        self.name = name
        self._word_offsets = words.offsets
        slot_kinds = np.where(kinds <= name, kinds, _LITERAL)
        self._is_slot = slot_kinds != _LITERAL
        self._spellings = word_hashes
        self._is_plain = ~self._is_slot & ((kinds == _LITERAL) | (kinds == _NAME))
        is_token_start = np.ones(len(kinds) + 1, bool)
        is_token_start[1:-1] = ~self._is_slot[1:] | (slot_kinds[1:] != slot_kinds[:-1])
        is_token_start[words.offsets] = True
        self._words = np.flatnonzero(is_token_start)
        self.offsets = np.searchsorted(self._words, words.offsets)
        placeholders = mix_hashes(np.arange(_NAME + 1, dtype=np.uint64))
        tokens = np.where(self._is_slot, placeholders[slot_kinds], word_hashes)
        self._tokens = tokens[self._words[:-1]] + np.uint64(name)

    def templates(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and template hash of every window of ``width`` tokens."""
        starts = window_starts(self.offsets, width)
        return starts, mix_hashes(window_hashes(self._tokens, width)[starts]).view(
            np.int64
        )

    def describe(
        self, starts: np.ndarray, templates: np.ndarray, width: int, min_literals: int
    ) -> pa.RecordBatch:
        """Return a row for each given window that has at least ``min_literals`` literal words.

        Rows hold the text's index (``number``) and the `_WINDOW_SCHEMA` columns. ``slots`` holds
        the hash of each slot's value, and 0 for unmasked tokens.
        """
        word_indices = self._words[starts[:, None] + np.arange(width + 1)]
        is_valid = self._is_plain[word_indices[:, :-1]].sum(axis=1) >= min_literals
        starts = starts[is_valid]
        templates = templates[is_valid]
        word_indices = word_indices[is_valid]
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        value_hashes = np.add.reduceat(self._spellings, self._words[:-1]).view(np.int64)
        slots = (
            value_hashes[starts[:, None] + np.arange(width)]
            * self._is_slot[word_indices[:, :-1]]
        )
        text_hashes = hash_strings(
            cut(self._tokens.view(np.uint8), 8 * self.offsets)
        ).view(np.int64)
        return pa.record_batch(
            {
                "number": text_indices,
                "template": templates,
                "reading": np.full(len(starts), self.name),
                "outline": text_hashes[text_indices],
                "token": starts - self.offsets[text_indices],
                "first": word_indices[:, 0] - self._word_offsets[text_indices],
                "end": word_indices[:, -1] - self._word_offsets[text_indices],
                "slots": to_list_array(
                    np.arange(len(starts) + 1) * width, slots.ravel()
                ),
            }
        )


def _iter_masked_texts(texts: pa.Array) -> Iterator[_MaskedTexts]:
    data, offsets = flatten(texts)
    if ((data >= 0xE0) & (data != 0xE2)).any():
        spaced = pc.replace_substring_regex(
            texts.cast(pa.large_string()), _UNSPACED_SCRIPTS, r" \0 "
        )
        data, offsets = flatten(
            pc.replace_substring_regex(spaced, _WIDE_PUNCTUATION, " ")
        )
    words = split_words(data, offsets, _word_byte_mask(data))
    word_hashes, kinds = _classify(words.vocabulary.cast(pa.large_string()))
    word_hashes, kinds = word_hashes[words.codes], kinds.astype(np.uint8)[words.codes]
    return (_MaskedTexts(words, word_hashes, kinds, mode) for mode in _MASKING_MODES)


def _extract_item_windows(
    texts: pa.Array, rule: LeakRule
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Extract all full-width windows, plus one whole-item window for each shorter item."""
    batches = []
    for masked, width in product(_iter_masked_texts(texts), range(1, rule.window + 1)):
        starts, templates = masked.templates(width)
        is_whole_item = np.isin(starts, masked.offsets) & np.isin(
            starts + width, masked.offsets
        )
        is_selected = is_whole_item | (width == rule.window)
        windows = masked.describe(
            starts[is_selected], templates[is_selected], width, rule.min_literals
        )
        n_words = windows["end"].to_numpy() - windows["first"].to_numpy()
        batches.append(
            windows.filter((n_words >= rule.window) | (masked.name == _LITERAL))
        )
    return _windows_to_columns(batches)


def _extract_document_windows(
    texts: pa.Array,
    rule: LeakRule,
    shapes: Collection[_WindowShape],
    bloom_filter: np.ndarray,
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Extract the windows that have one of the benchmark's shapes and pass its Bloom filter."""
    batches = []
    for masked in _iter_masked_texts(texts):
        for width in {
            rule.window,
            *(width for mode, width in shapes if mode == masked.name),
        }:
            starts, templates = masked.templates(width)
            is_candidate = (
                bloom_filter[templates >> 6 & len(bloom_filter) - 1] >> (templates & 63)
                & 1
                == 1
            )
            batches.append(
                masked.describe(
                    starts[is_candidate],
                    templates[is_candidate],
                    width,
                    rule.min_literals,
                )
            )
    return _windows_to_columns(batches)


def _windows_to_columns(
    batches: list[pa.RecordBatch],
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    table = pa.Table.from_batches(batches)
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    return columns.pop("number").to_numpy(), columns


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes: letters, digits, and periods or commas within a number."""
    in_word = _is_word_byte(data).copy()
    is_digit = _is_digit(data)
    in_word[1:-1] |= (
        ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
        & is_digit[:-2]
        & is_digit[2:]
    )
    # Exclude U+0080 to U+00BF and U+2000 to U+2FFF, which hold spaces, quotes, dashes and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return in_word


def _classify(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's case-insensitive hash and its kind (literal, number, unit or name)."""
    casefolded = pc.replace_substring(pc.utf8_lower(vocabulary), "ß", "ss")
    units = [*UNITS, *(f"{unit}s" for unit in UNITS)]
    data, offsets = flatten(casefolded)

    def is_in(word_list: list[str]) -> np.ndarray:
        return pc.is_in(casefolded, pa.array(word_list, casefolded.type)).to_numpy(
            zero_copy_only=False
        )

    is_number = _is_digit(data[offsets[:-1]]) | is_in(NUMBER_WORDS)
    is_name = pc.utf8_is_title(vocabulary).to_numpy(zero_copy_only=False) & ~is_in(
        SENTENCE_STARTERS
    )
    kinds = np.select(
        [is_number, is_in(units), is_name], [_NUMBER, _UNIT, _NAME], _LITERAL
    )
    return hash_strings(casefolded), kinds
