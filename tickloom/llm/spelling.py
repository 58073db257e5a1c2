"""Group spelling variants by mapping rare words to a much more frequent word at edit distance 1.

Node ids are assigned in two tries, one of the words and one of the reversed words. A position in a
word is then keyed by a pair of integers: its prefix node and its suffix node. Two words differ by a
substitution if and only if skipping one letter in each gives the same key, and by an insertion if
and only if skipping a letter in one gives the key of a gap in the other. Matching is exact, with no
string comparisons or hash collisions. A key is shared by at most one word per letter of the
alphabet, plus one, so there are no hot keys and neighbours are counted without being enumerated.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, islice, pairwise
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import configure_arrow_batch_size, to_utf8_bytes
from tickloom.llm.sorted_runs import SortedRuns
from tickloom.sources.workspace import materialize

# Basic Latin letters and the accented Latin-1 range.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# Each partition of sorted words allocates trie node ids from its own range of this size.
_NODES_PER_PARTITION = 1 << 38

# A word and the trie node id of each of its prefixes, starting with the empty prefix.
_Path = tuple[str, list[int]]
_ROOT: _Path = ("", [0])


@dataclass(frozen=True)
class VariantRule:
    """Words must have at least ``min_length`` code points and ``min_count`` occurrences.

    A neighbour is the preferred form if it occurs at least ``min_ratio`` times as often.
    """

    min_length: int = 7
    min_count: int = 2
    min_ratio: float = 10

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError(f"need a positive length and a ratio above 1, got {self}")


def extract_words(
    documents: DataFrame, min_length: int = VariantRule.min_length
) -> DataFrame:
    """Return ``doc_id, word`` for every maximal run of at least ``min_length`` letters.

    Letters are defined by `LETTER_PATTERN`, and A to Z are lowercased. Null or empty texts yield no
    rows, long texts are not truncated, and duplicate rows are not removed.
    """
    matches = F.regexp_extract_all(
        to_utf8_bytes().cast("string"), F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    words = documents.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def group_spelling_variants(
    occurrences: DataFrame, rule: VariantRule = VariantRule()
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the rule's length and count thresholds.

    ``n`` counts its occurrences, and ``n_near`` the words that differ from it by one inserted,
    deleted or substituted code point. ``form`` is the most frequent of those (ties go to the first
    in code-point order) if it meets ``min_ratio``; otherwise it and its count ``form_n`` are null.
    ``root`` is the last word in the chain of forms. Null words and other columns are ignored, long
    words are not truncated, and empty input gives empty output.
    """
    words = _rank_words(occurrences, rule)
    candidate_forms = words.toDF("form", "form_n", "leader")
    with_candidates = words.join(_aggregate_neighbours(words), "rank", "left").join(
        candidate_forms, "leader", "left"
    )
    meets_ratio = F.col("form_n") >= rule.min_ratio * F.col("n")
    with_forms = materialize(
        with_candidates.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            *(
                F.when(meets_ratio, F.col(name)).alias(name)
                for name in ("form", "form_n")
            ),
        )
    )
    with_roots = with_forms.join(_resolve_roots(with_forms, rule), "word", "left")
    root = F.coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def build_trie_paths(words: DataFrame) -> DataFrame:
    """Return ``rank, path`` per distinct ``word``: the trie nodes of its prefixes, shortest first.

    In sorted order, a word reuses the previous word's nodes for their common prefix. Any node
    shared across partitions is a prefix of some partition's first word, so those words are assigned
    node ids up front on the driver.
    """
    runs = SortedRuns.of(words.select("rank", "word"), "word")
    first_paths = _iter_trie_paths(
        (bounds.first for bounds in runs.ends), _ROOT, _ROOT, count(1)
    )
    boundary_paths = dict(
        zip((bounds.run for bounds in runs.ends), pairwise(chain(first_paths, [_ROOT])))
    )

    def assign_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_ids = None
        for batch in batches:
            if free_ids is None:
                partition_id = batch["run"][0].as_py()
                (previous_path, next_boundary), free_ids = boundary_paths[
                    partition_id
                ], count((partition_id + 1) * _NODES_PER_PARTITION)
            word_paths = list(
                _iter_trie_paths(
                    batch["word"].to_pylist(), previous_path, next_boundary, free_ids
                )
            )
            previous_path = word_paths[-1]
            paths = pa.array([nodes for _, nodes in word_paths], pa.list_(pa.int64()))
            yield pa.record_batch({"rank": batch["rank"], "path": paths})

    configure_arrow_batch_size()
    return runs.rows.mapInArrow(assign_node_ids, "rank long, path array<long>")


def _iter_trie_paths(
    words: Iterable[str],
    previous_path: _Path,
    next_boundary: _Path,
    free_ids: Iterator[int],
) -> Iterator[_Path]:
    """Yield the trie paths of sorted words between ``previous_path`` and ``next_boundary``."""
    for word in words:
        shared_prefixes = (
            nodes[: len(commonprefix((word, known_word))) + 1]
            for known_word, nodes in (previous_path, next_boundary)
        )
        nodes = max(shared_prefixes, key=len)
        nodes += islice(free_ids, len(word) + 1 - len(nodes))
        yield (previous_path := (word, nodes))


def _rank_words(occurrences: DataFrame, rule: VariantRule) -> DataFrame:
    """Return ``word, n, rank`` by descending count, then word; lower ranks are preferred forms."""
    word_counts = (
        occurrences.filter(F.length("word") >= rule.min_length).groupBy("word").count()
    )
    frequent_words = word_counts.toDF("word", "n").filter(F.col("n") >= rule.min_count)
    sorted_words = frequent_words.orderBy(F.desc("n"), "word")
    return materialize(sorted_words.withColumn("rank", F.monotonically_increasing_id()))


def _build_edit_keys(words: DataFrame) -> DataFrame:
    """Return ``rank, head, tail`` for each gap and each skipped letter (``skips``) of every word.

    Skipping any letter in a run of identical letters gives the same word, so all but the first are
    flagged as ``repeat``.
    """
    prefix_paths = build_trie_paths(words).toDF("rank", "heads")
    suffix_paths = build_trie_paths(words.withColumn("word", F.reverse("word"))).toDF(
        "rank", "tails"
    )
    letters = F.split("word", "")
    suffix_nodes = F.reverse("tails")
    positions = F.arrays_zip(
        F.col("heads").alias("head"),
        suffix_nodes.alias("tail"),
        F.slice(suffix_nodes, 2, F.size("tails")).alias("next_tail"),
        letters.alias("letter"),
        F.array_prepend(letters, "").alias("previous"),
    )
    exploded = (
        words.join(prefix_paths, "rank")
        .join(suffix_paths, "rank")
        .select("rank", F.inline(positions))
    )
    gap_columns = (F.col("tail"), F.lit(False), F.lit(False))
    skip_columns = (
        F.col("next_tail"),
        F.lit(True),
        F.col("letter") == F.col("previous"),
    )
    stacked = F.stack(F.lit(2), *gap_columns, *skip_columns).alias(
        "tail", "skips", "repeat"
    )
    return exploded.select("rank", "head", stacked).filter(F.col("tail").isNotNull())


def _aggregate_neighbours(words: DataFrame) -> DataFrame:
    """Return ``rank, n_near, leader`` for each word that has neighbours.

    ``leader`` is the lowest rank among the word and its neighbours.
    """
    key_window = Window.partitionBy("head", "tail")
    is_skip = F.col("skips")
    n_skips = F.count_if(is_skip).over(key_window)
    n_gaps = F.count_if(~is_skip).over(key_window)
    n_near = (
        F.when(F.col("repeat"), n_skips - 1)
        .when(is_skip, n_skips - 1 + n_gaps)
        .otherwise(n_skips - F.count_if("repeat").over(key_window))
    )
    key_matches = _build_edit_keys(words).select(
        "rank", n_near.alias("n"), F.min("rank").over(key_window).alias("best")
    )
    by_rank = key_matches.filter("n > 0").groupBy("rank")
    return by_rank.agg(F.sum("n").alias("n_near"), F.min("best").alias("leader"))


def _resolve_roots(with_forms: DataFrame, rule: VariantRule) -> DataFrame:
    """Return ``word, root`` for words that have a form, using pointer jumping.

    Counts grow geometrically along a chain of forms, so the maximum count bounds the chain length.
    """
    roots = with_forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    (max_count,) = with_forms.agg(F.max("form_n")).first()
    for _ in range(int(math.log(max_count or 1, rule.min_ratio)).bit_length()):
        joined = roots.join(roots.toDF("root", "further"), "root", "left")
        roots = materialize(
            joined.select("word", F.coalesce("further", "root").alias("root"))
        )
    return roots
