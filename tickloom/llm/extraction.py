"""Extract the main text of a web page as the maximum-scoring subsequence of its tokens.

Words score positive and tags negative, so the best contiguous run is where prose is dense and
markup is sparse (Pasternack and Roth, "Extracting article text from the web with maximum
subsequence segmentation"). The probability that each token kind is part of the main content is
estimated from labelled pages: a word scores that probability and a tag its logarithm. A box (a
likely boilerplate element, such as an advert between two paragraphs) is scored as a single unit.
If its score is not positive, it is skipped and penalized like a single tag.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, product
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    text_udf,
    configure_arrow_batch_size,
    to_utf8_bytes,
    append_struct_fields,
)
from tickloom.llm.markup import (
    BLOCK_TAGS,
    BOILERPLATE_HINTS,
    Token,
    tokens_to_text,
    tokenize,
)
from tickloom.llm.texts import iter_chunk_slices, to_struct_array

# (zone, name, is_tag). Inside a box, the zone is "box" and the name is the box's boilerplate hint.
# A skipped box is represented as a tag named "box".
TokenKind = tuple[str, str, bool]

_ZONES = ("article", "outside", "headed", "beside", "plain")
TOKEN_KINDS = (
    *product(_ZONES, (*sorted(BLOCK_TAGS), "a", "inline", "box"), (False, True)),
    *product(["box"], sorted(BOILERPLATE_HINTS), (False, True)),
)

# Elements that usually contain prose.
_PROSE_TAGS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 inline p pre".split())

# Smoothing pseudo-count: each token kind's prior is weighted like this many labelled tokens.
_PRIOR_TOKENS = 20

# Caps the penalty for a tag at the score of about four words.
_MIN_TAG_PROBABILITY = 0.02


def fit_weights(
    pages: DataFrame, label_col: str | None = None
) -> dict[TokenKind, float]:
    """Learn the weight of each token kind from the ``html`` of all labelled pages.

    ``label_col`` names the column with each page's ground-truth text. A page without a label is
    labelled from its article markup if it has any, and ignored otherwise. Each page is also counted
    as if it had no article markup, which trains the weights for pages that lack it. Kinds that
    occur in no labelled page fall back to their prior, as do all kinds if no page is labelled.
    """

    def count_token_kinds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total_counts = Counter()
        content_counts = Counter()
        for batch in batches:
            for chunk in iter_chunk_slices(batch["html"]):
                for page in batch[chunk].to_pylist():
                    _update_kind_counts(
                        _group_into_units(tokenize(page["html"].decode())),
                        page["truth"],
                        total_counts,
                        content_counts,
                    )
        kind_ids = [
            kind_id for kind_id, kind in enumerate(TOKEN_KINDS) if total_counts[kind]
        ]
        counts = (
            [counter[TOKEN_KINDS[kind_id]] for kind_id in kind_ids]
            for counter in (total_counts, content_counts)
        )
        columns = [pa.array(values, pa.int64()) for values in (kind_ids, *counts)]
        yield pa.record_batch(columns, ["kind", "seen", "inside"])

    configure_arrow_batch_size()
    ground_truth = (
        F.make_valid_utf8(label_col) if label_col else F.lit(None).cast("string")
    )
    labelled = pages.select(
        to_utf8_bytes("html").alias("html"), ground_truth.alias("truth")
    )
    partition_counts = labelled.mapInArrow(
        count_token_kinds, "kind long, seen long, inside long"
    )
    totals = partition_counts.groupBy("kind").sum("seen", "inside").collect()
    counts_by_kind = {
        TOKEN_KINDS[kind_id]: (n_total, n_content)
        for kind_id, n_total, n_content in totals
    }
    return {
        kind: _estimate_weight(kind, *counts_by_kind.get(kind, (0, 0)))
        for kind in TOKEN_KINDS
    }


def extract_main_text(
    pages: DataFrame, weights: Mapping[TokenKind, float]
) -> DataFrame:
    """Append ``text``, the main text of ``html``; it is empty if the page is null or has none.

    Character references are decoded, and words and blocks are joined by single spaces. Ties between
    regions go to the first one. Long pages are not truncated.

    Returns one row per input row, so duplicates are preserved and empty input gives empty output.
    An existing ``text`` column is overwritten and all others pass through, including nulls.
    """

    def score_token(token: Token) -> float:
        return weights[_token_kind(token, token.zone)] * _token_size(token)

    def score_unit(unit: list[Token]) -> tuple[float, list[Token]]:
        total = sum(map(score_token, unit))
        if unit[0].box and total <= 0:
            return weights[unit[0].zone, "box", True], unit[:1]
        return total, unit

    def extract_page(html: bytes) -> str:
        scored_units = list(map(score_unit, _group_into_units(tokenize(html.decode()))))
        best_units = scored_units[find_max_subarray(total for total, _ in scored_units)]
        return tokens_to_text([token for _, unit in best_units for token in unit])

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return to_struct_array(
            {"text": pa.array(map(extract_page, htmls.to_pylist()), pa.string())}
        )

    return append_struct_fields(
        pages, text_udf(extract_batch, "text string")(to_utf8_bytes("html"))
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_slice


def _token_size(token: Token) -> int:
    return 1 if token.text is None else token.n_words


def _token_kind(token: Token, zone: str) -> TokenKind:
    return (
        *(("box", token.hint) if token.box else (zone, token.name)),
        token.text is None,
    )


def _group_into_units(tokens: list[Token]) -> list[list[Token]]:
    """Group tokens into indivisible scoring units: a whole box, or a single token outside one."""
    units = []
    for box, group in groupby(tokens, attrgetter("box")):
        units += [list(group)] if box else ([token] for token in group)
    return units


def _update_kind_counts(
    units: list[list[Token]],
    ground_truth: str | None,
    total_counts: Counter,
    content_counts: Counter,
) -> None:
    """Add a page's tokens to the total and in-content counts per kind, if the page is labelled."""
    if ground_truth is None:
        article_indices = [
            i for i, unit in enumerate(units) if unit[0].zone == "article"
        ]
        if not article_indices:
            return
        content_range, agreement = range(article_indices[0], article_indices[-1] + 1), [
            0
        ] * len(units)
    else:
        ground_truth = " ".join(ground_truth.split())
        agreement = [
            sum(_label_agreement_score(token, ground_truth) for token in unit)
            for unit in units
        ]
        scores = (
            max(score, 0) if unit[0].box else score
            for score, unit in zip(agreement, units)
        )
        content_range = range(len(units))[find_max_subarray(scores)]

    def increment_counts(kind: TokenKind, size: int, is_content: bool) -> None:
        total_counts[kind] += size
        content_counts[kind] += size * is_content

    for i, unit in enumerate(units):
        first, in_content = unit[0], i in content_range
        for zone in {first.zone, first.unmarked_zone}:
            increment_counts(
                (zone, "box", True) if first.box else _token_kind(first, zone),
                _token_size(first),
                in_content,
            )
        for token in unit if first.box else ():
            increment_counts(
                _token_kind(token, "box"),
                _token_size(token),
                in_content and agreement[i] > 0,
            )


def _label_agreement_score(token: Token, ground_truth: str) -> int:
    return token.n_words * (
        1 if " ".join((token.text or "").split()) in ground_truth else -1
    )


def _estimate_weight(kind: TokenKind, n_total: int, n_content: int) -> float:
    probability = (n_content + _PRIOR_TOKENS * _prior_probability(*kind)) / (
        n_total + _PRIOR_TOKENS
    )
    return math.log(max(probability, _MIN_TAG_PROBABILITY)) if kind[2] else probability


def _prior_probability(zone: str, name: str, is_tag: bool) -> float:
    if zone in ("box", "outside"):
        return 1e-5
    if zone == "article" or (zone, name) == ("headed", "box"):
        return 0.99
    if zone == "beside":
        return 0.1
    if name in _PROSE_TAGS:
        return 0.9
    if name in ("a", "li"):
        return 0.5 if is_tag or name == "li" else 0.1
    return 0.1 if is_tag else 0.6
