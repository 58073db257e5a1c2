"""Score texts with a word-level probabilistic suffix tree.

See Ron, Singer and Tishby, "The power of amnesia". Every context that precedes a minimum fraction
of the training tokens is a candidate. It is retained if its next-word distribution diverges from
that of its suffix, or if a longer context depends on it. A token is then predicted by the longest
retained context before it, whose distribution is smoothed towards that of its suffix.

The minimum fraction bounds the number of contexts, so the tree is small enough to ship to every
task. The distributions are not truncated: every word in the corpus is counted after every context,
in a table that stays distributed across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import contexts, pair_counts, varints
from tickloom.llm.contexts import BOUNDARY, CONTEXT_COUNT_SCHEMA, ContextTree
from tickloom.llm.frames import (
    ROW_KEY,
    alias_columns,
    row_key_columns,
    configure_arrow_batch_size,
    to_utf8_bytes,
    join_results,
)
from tickloom.llm.pair_counts import (
    REQUEST_PACK_SCHEMA,
    COUNT_PACK_SCHEMA,
    Batches,
    Pairs,
    encode_pair_keys,
)
from tickloom.llm.texts import flatten, to_list_array, totals
from tickloom.operators.frames import get_shuffle_partitions
from tickloom.sources.workspace import materialize

# Words above this fraction of all tokens are salted across buckets to avoid skew.
_HOT_WORD_FRACTION = 1e-3

# A chunk of texts as a ``stream`` of token codes, plus each code's word hash, symbol and base
# bucket (``homes``).
_CHUNK_SCHEMA = (
    "row_id array<long>, row_hash array<long>, stream binary, words binary, symbols binary, "
    "homes binary"
)
_SCORES_SCHEMA = "row_id long, row_hash long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class TreeConfig:
    """Pruning and smoothing parameters for the suffix tree.

    A candidate context has at most ``max_depth`` words and precedes at least ``min_count`` training
    tokens and a fraction ``min_share`` of them. Fewer than ``2 * max_depth / min_share`` contexts
    are ever held. A candidate is retained if it improves on its suffix by ``min_divergence`` nats
    per token. ``discount`` is subtracted from each next-word count and redistributed to the suffix.

    ``chunk_bytes`` (the text a task processes at a time) and ``bucket_tokens`` (the training tokens
    per bucket of the count table) do not affect results.
    """

    max_depth: int = 4
    min_share: float = 2e-5
    min_count: int = 5
    min_divergence: float = 0.02
    discount: float = 0.9
    chunk_bytes: int = 6 << 20
    bucket_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if not (0 < self.min_share <= 1 and 0 < self.discount < 1):
            raise ValueError(
                f"the share and the discount must lie between 0 and 1, got {self}"
            )


@dataclass(frozen=True)
class _PairPartitioner:
    """Assigns (word, context) pairs to buckets by word hash, salting the top ``n_hot`` words.

    The salt is the context's most recent word, which colocates a context with its suffixes.
    """

    n_buckets: int
    n_hot: int
    newest: np.ndarray

    def homes(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_buckets)).astype(np.int64)

    def buckets(
        self, pairs: Pairs, base_buckets: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        codes = pairs.codes
        is_hot = (symbols > 0) & (symbols <= self.n_hot)
        buckets = (
            base_buckets[codes] + is_hot[codes] * self.newest[pairs.contexts]
        ) % self.n_buckets
        return buckets.astype(np.min_scalar_type(self.n_buckets))


@dataclass(frozen=True)
class _Smoothing:
    """Absolute discounting with an add-one root, from each context's token and type counts."""

    tree: ContextTree
    n_tokens: np.ndarray
    n_kinds: np.ndarray
    discount: float

    def word_counts(self, pairs: Pairs, symbols: np.ndarray) -> np.ndarray:
        """Return the unigram count of each sorted pair's word.

        A word with a symbol occurs as often as its one-word context precedes a token.
        """
        counts = self.n_tokens[symbols]
        unigrams = pairs[pairs.contexts == 0]
        counts[unigrams.codes] = unigrams.counts
        return counts[pairs.codes]

    def at_root(self, word_counts: np.ndarray, held_out: int = 0) -> np.ndarray:
        return (word_counts - held_out + 1) / (
            self.n_tokens[0] - held_out + self.n_kinds[0] + 1
        )

    def chances(
        self, pairs: Pairs, word_counts: np.ndarray, held_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's probability given its context, and given that context's suffix.

        With ``held_out=1``, both are leave-one-out estimates excluding one occurrence of the pair.
        """
        probs = self.at_root(word_counts, held_out)
        suffix_probs = probs.copy()
        depths = self.tree.depths[pairs.contexts]
        for depth in range(1, depths.max(initial=0) + 1):
            (indices,) = (depths == depth).nonzero()
            level_pairs = pairs[indices]
            nodes = level_pairs.contexts
            counts = level_pairs.counts - held_out
            if depth > 1:
                suffix_keys = encode_pair_keys(
                    level_pairs.codes, self.tree.parents[nodes]
                )
                suffix_probs[indices] = probs[np.searchsorted(pairs.keys, suffix_keys)]
            n_types = np.maximum(self.n_kinds[nodes] - held_out * (counts == 0), 1)
            smoothed_counts = (
                np.maximum(counts - self.discount, 0)
                + self.discount * n_types * suffix_probs[indices]
            )
            probs[indices] = smoothed_counts / np.maximum(
                self.n_tokens[nodes] - held_out, 1
            )
        return probs, suffix_probs


@dataclass(frozen=True)
class SuffixModel:
    """A ``tree`` of candidate contexts, a ``retained`` mask and a ``table`` of next-word counts."""

    tree: ContextTree
    retained: np.ndarray
    table: DataFrame
    routes: _PairPartitioner
    smoothing: _Smoothing
    chunk_bytes: int

    @property
    def train_tokens(self) -> int:
        return int(self.smoothing.n_tokens[0])


def fit_suffix_model(
    documents: DataFrame, rule: TreeConfig = TreeConfig()
) -> SuffixModel:
    """Fit a model on all words of each ``text``, with A to Z lowercased, plus an end-of-text token.

    Null texts are treated as empty, and duplicate rows are counted again. A model fitted on empty
    input assigns probability 1 to every text.
    """
    configure_arrow_batch_size()
    texts = documents.select(to_utf8_bytes().alias("text"))
    tree, partitioner = _build_candidate_tree(texts, rule)
    all_retained = np.ones(len(tree.parents), bool)

    def count_pairs(batches: Batches) -> Batches:
        for chunk in contexts.chunks(batches, rule.chunk_bytes):
            hashes, stream = contexts.tokenize(chunk["text"])
            symbols = tree.symbols(hashes)
            pairs = tree.with_suffixes(_token_keys(tree, all_retained, stream, symbols))
            buckets = partitioner.buckets(pairs, partitioner.homes(hashes), symbols)
            yield replace(pairs, vocabulary=hashes).packs(buckets)

    count_table = materialize(
        pair_counts.aggregate_pair_counts(
            texts.mapInArrow(count_pairs, COUNT_PACK_SCHEMA)
        )
    )
    context_totals = _sum_by_context(
        count_table, tree, lambda pairs: (pairs.counts, pairs.counts > 0)
    )
    smoothing = _Smoothing(tree, *context_totals.astype(np.int64), rule.discount)
    retained = _select_divergent_contexts(count_table, smoothing, rule)
    return SuffixModel(
        tree, retained, count_table, partitioner, smoothing, rule.chunk_bytes
    )


def score_texts(documents: DataFrame, model: SuffixModel) -> DataFrame:
    """Append ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are a text's words plus an end-of-text token, so a null or empty text has one; known
    tokens are those seen in training. ``score`` is the text's log10 probability, and ``base_score``
    is the same under the add-one smoothed unigram model at the root. Long texts are not truncated.
    Each input row gives one output row, regardless of ``doc_id``; existing columns with these names
    are replaced and others pass through.
    """
    tree = model.tree
    retained = model.retained
    partitioner = model.routes
    smoothing = model.smoothing
    chunks = materialize(_encode_documents(documents, model))

    def get_required_pairs(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, Pairs, np.ndarray, np.ndarray]:
        names = ("stream", "symbols", "homes")
        stream, symbols, base_buckets = (
            varints.decode_varints(chunk[name])[0] for name in names
        )
        keys = _token_keys(tree, retained, stream, symbols)
        pairs = Pairs(None, tree.with_suffixes(keys).keys)
        return keys, pairs, partitioner.buckets(pairs, base_buckets, symbols), symbols

    def build_requests(batches: Batches) -> Batches:
        for chunk in _split_into_single_rows(batches):
            _, pairs, buckets, _ = get_required_pairs(chunk)
            hashes = flatten(chunk["words"])[0].view(np.uint64)
            packs = replace(pairs, vocabulary=hashes).packs(buckets)
            yield packs.append_column("chunk", pa.repeat(chunk["chunk"][0], len(packs)))

    def score_chunk(chunk_row: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        (chunk,) = chunk_row.to_batches()
        keys, pairs, buckets, symbols = get_required_pairs(chunk)
        counts, _ = varints.decode_varints(
            chunk_responses.sort_by("bucket")["counts"].combine_chunks()
        )
        pairs = replace(pairs, counts=np.empty_like(counts))
        pairs.counts[np.argsort(buckets, kind="stable")] = counts
        row_keys = {name: chunk[name].flatten() for name in ROW_KEY}
        return pa.table(
            row_keys | _compute_text_scores(smoothing, pairs, symbols, keys)
        )

    responses = pair_counts.lookup_pair_counts(
        model.table,
        chunks.drop(*ROW_KEY).mapInArrow(build_requests, REQUEST_PACK_SCHEMA),
    )
    repartitioned = (
        df.repartition(get_shuffle_partitions(df), "chunk")
        for df in (chunks, responses)
    )
    grouped_chunks, grouped_responses = (
        df.drop("words").groupBy("chunk") for df in repartitioned
    )
    scores = grouped_chunks.cogroup(grouped_responses).applyInArrow(
        score_chunk, _SCORES_SCHEMA
    )
    return join_results(
        documents, materialize(scores.dropDuplicates(list(ROW_KEY))), row_key_columns()
    )


def _build_candidate_tree(
    texts: DataFrame, rule: TreeConfig
) -> tuple[ContextTree, _PairPartitioner]:
    """Build a tree with every context that meets ``min_share``, and none below half of it."""
    tolerance = rule.min_share / 2

    def count_chunk_contexts(batches: Batches) -> Batches:
        for chunk in contexts.chunks(batches, rule.chunk_bytes):
            hashes, stream = contexts.tokenize(chunk["text"])
            yield from contexts.count_contexts(
                hashes, stream, rule.max_depth, tolerance
            )

    partial_counts = texts.mapInArrow(count_chunk_contexts, CONTEXT_COUNT_SCHEMA)
    context_counts = materialize(
        partial_counts.groupBy(partial_counts.columns[:-1]).agg(F.sum("n").alias("n"))
    )
    n_tokens = context_counts.filter("depth = 0").agg(F.sum("n")).first()[0] or 0
    threshold = max(rule.min_count, rule.min_share * n_tokens) - tolerance * n_tokens
    candidates = (
        context_counts.filter("depth > 0").filter(F.col("n") >= threshold).toArrow()
    )
    root = pa.Table.from_pylist(
        [dict.fromkeys(candidates.column_names, 0)], candidates.schema
    )
    sort_keys = [("depth", "ascending"), ("n", "descending"), ("context", "ascending")]
    nodes = pa.concat_tables([root, candidates]).sort_by(sort_keys)

    tree = ContextTree.of(nodes)
    n_hot = np.sum(
        (tree.depths == 1) & (nodes["n"].to_numpy() > _HOT_WORD_FRACTION * n_tokens)
    )
    n_buckets = max(
        get_shuffle_partitions(texts), math.ceil(n_tokens / rule.bucket_tokens)
    )
    return tree, _PairPartitioner(n_buckets, int(n_hot), tree.newest)


def _select_divergent_contexts(
    count_table: DataFrame, smoothing: _Smoothing, rule: TreeConfig
) -> np.ndarray:
    """Return a boolean mask of the contexts to retain.

    With a large vocabulary, a context's sparse counts would always appear to diverge. Leave-one-out
    likelihoods are used instead, which only favour contexts that generalize.
    """
    tree = smoothing.tree
    n_tokens = smoothing.n_tokens

    def compute_log_likelihoods(pairs: Pairs) -> tuple[np.ndarray, ...]:
        word_counts = smoothing.word_counts(pairs, tree.symbols(pairs.vocabulary))
        return tuple(
            pairs.counts * np.log(p) for p in smoothing.chances(pairs, word_counts, 1)
        )

    log_likelihood, suffix_log_likelihood = _sum_by_context(
        count_table, tree, compute_log_likelihoods
    )
    is_frequent = n_tokens >= max(rule.min_count, rule.min_share * n_tokens[0])
    retained = is_frequent & (
        log_likelihood - suffix_log_likelihood >= rule.min_divergence * n_tokens
    )
    for _ in range(rule.max_depth):
        retained[tree.parents[retained]] = True
    retained[0] = True
    return retained


def _sum_by_context(
    count_table: DataFrame,
    tree: ContextTree,
    metrics_fn: Callable[[Pairs], tuple[np.ndarray, ...]],
) -> np.ndarray:
    """Sum the two per-pair metrics returned by ``metrics_fn`` for each context."""

    def compute_partial_sums(batches: Batches) -> Batches:
        for pack in _split_into_single_rows(batches):
            pairs, _ = pair_counts.unpack_pairs(pack)
            (nodes,) = np.bincount(pairs.contexts).nonzero()
            sums = (
                np.bincount(pairs.contexts, values)[nodes]
                for values in metrics_fn(pairs)
            )
            yield pa.record_batch([nodes, *sums], ["node", "first", "second"])

    partial_sums = count_table.mapInArrow(
        compute_partial_sums, "node long, first double, second double"
    )
    nodes, *sum_columns = (
        partial_sums.groupBy("node").sum("first", "second").toArrow().columns
    )
    sums = np.zeros((2, len(tree.parents)))
    sums[:, nodes.to_numpy()] = [column.to_numpy() for column in sum_columns]
    return sums


def _encode_documents(documents: DataFrame, model: SuffixModel) -> DataFrame:
    """Encode documents as `_CHUNK_SCHEMA` rows with a chunk id, under half the raw text size."""
    tree = model.tree
    partitioner = model.routes
    chunk_bytes = model.chunk_bytes

    def encode_chunks(batches: Batches) -> Batches:
        for chunk in contexts.chunks(batches, chunk_bytes):
            hashes, stream = contexts.tokenize(chunk["text"])
            row_keys = {
                name: to_list_array([0, len(chunk)], chunk[name].combine_chunks())
                for name in ROW_KEY
            }
            encoded_columns = {
                "stream": varints.encode_varints(stream),
                "words": pa.array([hashes.tobytes()]),
                "symbols": varints.encode_varints(tree.symbols(hashes)),
                "homes": varints.encode_varints(partitioner.homes(hashes)),
            }
            yield pa.record_batch(row_keys | encoded_columns)

    configure_arrow_batch_size()
    chunks = documents.select(
        *alias_columns(row_key_columns()), to_utf8_bytes().alias("text")
    ).mapInArrow(encode_chunks, _CHUNK_SCHEMA)
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def _token_keys(
    tree: ContextTree, retained: np.ndarray, stream: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return the pair key of each token and the retained context that predicts it."""
    return encode_pair_keys(stream[1:], tree.states(symbols[stream[:-1]], retained))


def _compute_text_scores(
    smoothing: _Smoothing, pairs: Pairs, symbols: np.ndarray, keys: np.ndarray
) -> dict[str, np.ndarray]:
    word_counts = smoothing.word_counts(pairs, symbols)
    pair_indices = np.searchsorted(pairs.keys, keys)
    offsets = np.append(0, np.flatnonzero((pairs.codes == BOUNDARY)[pair_indices]) + 1)
    probs = {
        "base_score": smoothing.at_root(word_counts),
        "score": smoothing.chances(pairs, word_counts)[0],
    }
    return {
        "n_tokens": np.diff(offsets),
        "n_known": totals((word_counts > 0)[pair_indices], offsets),
        **{
            name: np.add.reduceat(np.log10(p)[pair_indices], offsets[:-1])
            for name, p in probs.items()
        },
    }


def _split_into_single_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))
