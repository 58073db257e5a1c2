"""Detect licence notices by exact phrase matching and a set-similarity join against templates.

Words are runs of ASCII letters, digits and any non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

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
    text_udf,
    to_utf8_bytes,
    append_struct_fields,
    join_results,
)
from tickloom.llm.texts import (
    ByteClass,
    TokenizedTexts,
    ascii_lower,
    flatten,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_struct_array,
    run_offsets,
    split_words,
)
from tickloom.sources.workspace import materialize

# A (licence label, notice text) pair.
Notice = tuple[str, str]

# Phrases that identify a licence when matched as an exact word sequence.
PHRASES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

# The standard notices and opening sentences of common licences.
TEMPLATES = (
    ("agpl", "licensed under the GNU Affero General Public License"),
    (
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation",
    ),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    (
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation",
    ),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "public-domain",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Matching blocks that start at most this many words apart are treated as the same notice.
SAME_NOTICE_WORDS = 2

_is_word_byte = ByteClass(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def scan_licenses(
    documents: DataFrame,
    phrases: Sequence[Notice] = PHRASES,
    templates: Sequence[Notice] = TEMPLATES,
    containment: float = 0.9,
) -> DataFrame:
    """Detect the licences mentioned in each document.

    A template matches a block of text that contains at least the fraction ``containment`` of its
    distinct words, regardless of order or line wrapping. A block starts at any of those words and
    is 25% longer than the template. Among matches that start within `SAME_NOTICE_WORDS` of each
    other, the highest containment is kept, with ties broken by overlap size, so that a licence
    variant is not also reported as its base licence.

    Appends ``n_words``, ``phrases`` (``word, label`` per occurrence, with 0-based word positions),
    ``matches`` (``word, label, containment`` per matching block), ``labels`` (from both, distinct
    and sorted) and ``score``: 1 for a phrase match, else the highest containment, else 0.
    Null or empty texts have no words or labels, and long texts are not truncated. Ids may be null
    or duplicated. Returns one row per input row; existing columns with these names are replaced and
    all others pass through.
    """
    phrase_udf = text_udf(
        partial(_locate_phrases, phrases=phrases),
        "n_words long, phrases array<struct<word: long, label: string>>",
    )
    match = F.struct("word", "label", "containment")
    matches_df = (
        _find_matching_blocks(
            documents, templates, Fraction(containment).limit_denominator(10_000)
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
    scanned_df = join_results(
        append_struct_fields(documents, phrase_udf(to_utf8_bytes())),
        broadcast_if_small(matches_df, F.size("matches")),
        row_key_columns(),
    )
    phrase_matches = F.col("phrases")
    template_matches = F.coalesce("matches", F.array())
    max_containment = F.coalesce(
        F.array_max(template_matches["containment"]), F.lit(0.0)
    )
    return scanned_df.withColumns(
        {
            "matches": template_matches,
            "labels": distinct_labels(
                F.concat(phrase_matches["label"], template_matches["label"])
            ),
            "score": F.when(F.size(phrase_matches) > 0, 1.0).otherwise(max_containment),
        }
    )


def distinct_labels(labels: Column) -> Column:
    """Deduplicate and sort an array of labels."""
    return F.sort_array(F.array_distinct(labels))


def _find_matching_blocks(
    documents: DataFrame, templates: Sequence[Notice], containment: Fraction
) -> DataFrame:
    """Join text windows to templates with prefix filtering, ordering words by ascending frequency.

    Windows are twice the longest block and overlap by half, so every block fits entirely in one.
    If two sorted sets share ``needed`` words, the first shared word must appear early enough in
    each to leave room for the rest. Only those prefixes are joined, so frequent words generate no
    candidate pairs.
    """
    template_tokens = _tokenize_notices(templates)
    token_sets = [
        np.unique(codes)
        for codes in np.split(template_tokens.codes, template_tokens.offsets[1:-1])
    ]
    min_overlaps = [math.ceil(containment * len(words)) for words in token_sets]
    block_lengths = np.diff(template_tokens.offsets) * 5 // 4
    extract_windows = partial(
        _extract_overlapping_windows,
        vocabulary=template_tokens.vocabulary,
        stride=int(block_lengths.max()),
    )
    schema = "word long, codes array<int>, places array<int>"
    windows_df = materialize(
        flat_map_texts(documents, row_key_columns(), extract_windows, schema)
    )

    counts_df = windows_df.select(F.explode("codes")).groupBy("col").count()
    counts_by_code = dict(counts_df.collect())
    frequencies = [
        counts_by_code.get(code, 0) for code in range(len(template_tokens.vocabulary))
    ]
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))
    template_ranks = [np.sort(ranks[words]).tolist() for words in token_sets]
    labels = [label for label, _ in templates]
    index_df = documents.sparkSession.createDataFrame(
        pa.table(
            {
                "label": labels,
                "wanted": template_ranks,
                "needed": min_overlaps,
                "span": block_lengths,
            }
        ),
        "label string, wanted array<int>, needed int, span int",
    ).select(
        "*", F.explode(_filter_prefix(F.col("wanted"), F.col("needed"))).alias("rank")
    )

    rank_lookup = F.lit(ranks.tolist())
    words = F.col("words")
    probes_df = (
        windows_df.filter(F.size(F.array_distinct("codes")) >= min(min_overlaps))
        .withColumn("codes", F.transform("codes", lambda code: rank_lookup[code]))
        .withColumn("words", F.sort_array(F.array_distinct("codes")))
        .select(
            "*",
            F.posexplode_outer(_filter_prefix(words, F.lit(min(min_overlaps)))).alias(
                "place", "rank"
            ),
        )
    )
    length_filter = F.size(words) >= F.col("needed")
    position_filter = F.size(words) - F.col("place") >= F.col("needed")
    overlap = F.size(F.array_intersect(words, "wanted"))
    candidates_df = probes_df.join(
        broadcast_if_small(index_df, F.size("wanted")), "rank"
    )
    return _select_best_blocks(
        candidates_df.filter(
            length_filter & position_filter & (overlap >= F.col("needed"))
        )
    )


def _select_best_blocks(candidates_df: DataFrame) -> DataFrame:
    """Score the blocks of each candidate window-template pair and keep the best per notice."""
    start = F.col("start")

    def is_in_block(_: Column, index: Column) -> Column:
        return F.col("places")[index].between(
            start["places"], start["places"] + F.col("span") - 1
        )

    overlap = F.size(F.array_intersect("wanted", F.filter("codes", is_in_block))).alias(
        "overlap"
    )
    score = F.struct(
        (F.col("overlap") / F.size("wanted")).alias("containment"), "overlap"
    )
    matches_df = (
        candidates_df.withColumn("start", F.explode(F.arrays_zip("places", "codes")))
        .filter(F.array_contains("wanted", start["codes"]))
        .select("*", overlap)
        .filter("overlap >= needed")
        .withColumn("word", F.col("word") + start["places"])
        .select(*ROW_KEY, "word", "label", score.alias("merit"))
    )
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("word")
    best_score = F.max("merit").over(
        window_spec.rangeBetween(-SAME_NOTICE_WORDS, SAME_NOTICE_WORDS)
    )
    scored_df = matches_df.distinct().withColumn("best", best_score)
    return scored_df.filter("merit = best").select(
        *ROW_KEY, "word", "label", "merit.containment"
    )


def _filter_prefix(sorted_tokens: Column, min_overlap: Column) -> Column:
    return F.slice(sorted_tokens, 1, F.size(sorted_tokens) - min_overlap + 1)


def _words(texts: pa.Array) -> TokenizedTexts:
    data, offsets = flatten(texts)
    data = ascii_lower(data)
    return split_words(data, offsets, _is_word_byte(data))


def _tokenize_notices(notices: Sequence[Notice]) -> TokenizedTexts:
    tokens = _words(pa.array([text for _, text in notices], pa.string()))
    if not notices or not np.diff(tokens.offsets).all():
        raise ValueError("at least one notice is needed, and each must have a word")
    return tokens


def _remap_to_vocabulary(tokens: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Return each token's index in ``vocabulary``, or -1 if it is out of vocabulary."""
    return (
        pc.index_in(tokens.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[tokens.codes]
    )


def _locate_phrases(texts: pa.Array, phrases: Sequence[Notice]) -> pa.Array:
    tokens = _words(texts)
    phrase_tokens = _tokenize_notices(phrases)
    codes, matches = _remap_to_vocabulary(tokens, phrase_tokens.vocabulary), []
    for (label, _), phrase in zip(
        phrases, np.split(phrase_tokens.codes, phrase_tokens.offsets[1:-1])
    ):
        starts = np.flatnonzero(codes == phrase[0])
        text_ends = tokens.offsets[np.searchsorted(tokens.offsets, starts, "right")]
        starts = starts[starts + len(phrase) <= text_ends]
        is_match = (codes[starts[:, None] + np.arange(len(phrase))] == phrase).all(
            axis=1
        )
        matches += [(start, label) for start in starts[is_match].tolist()]
    matches.sort()
    starts = np.array([start for start, _ in matches], np.int64)
    labels = pa.array([label for _, label in matches], pa.string())
    offsets = np.searchsorted(starts, tokens.offsets)
    occurrences = to_struct_array(
        {
            "word": starts - tokens.offsets[offsets_to_parent_indices(offsets)],
            "label": labels,
        }
    )
    return to_struct_array(
        {
            "n_words": np.diff(tokens.offsets),
            "phrases": to_list_array(offsets, occurrences),
        }
    )


def _extract_overlapping_windows(
    texts: pa.Array, vocabulary: pa.Array, stride: int
) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
    """Return each window's text index, start offset, and in-vocabulary words with their positions."""
    tokens = _words(texts)
    codes = _remap_to_vocabulary(tokens, vocabulary)
    token_indices = np.flatnonzero(codes >= 0)
    text_indices = np.searchsorted(tokens.offsets, token_indices, "right") - 1
    window_offsets = sizes_to_offsets(-(-np.diff(tokens.offsets) // stride))
    local_window_ids, positions = np.divmod(
        token_indices - tokens.offsets[text_indices], stride
    )
    window_ids = window_offsets[text_indices] + local_window_ids
    in_previous_window = local_window_ids > 0
    window_ids = np.append(window_ids, window_ids[in_previous_window] - 1)
    order = np.argsort(window_ids, kind="stable")
    runs = run_offsets(window_ids[order])
    window_ids = window_ids[order[runs[:-1]]]
    text_indices = np.searchsorted(window_offsets, window_ids, "right") - 1
    token_columns = {
        "codes": codes[np.append(token_indices, token_indices[in_previous_window])],
        "places": np.append(positions, positions[in_previous_window] + stride),
    }
    return text_indices, {
        "word": (window_ids - window_offsets[text_indices]) * stride,
        **{
            name: to_list_array(runs, values[order].astype(np.int32))
            for name, values in token_columns.items()
        },
    }
