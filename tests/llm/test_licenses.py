"""Test license scanning against a brute-force comparison of every block with every template."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, rows, table
from tickloom.llm import queries
from tickloom.llm.licenses import PHRASES, SAME_NOTICE_WORDS, TEMPLATES, scan_licenses


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def places(text: str | None) -> list[tuple[int, str]]:
    tokens = split(text)
    phrases = [(label, split(phrase)) for label, phrase in PHRASES]
    return [
        (pos, label)
        for pos in range(len(tokens))
        for label, phrase in phrases
        if tokens[pos : pos + len(phrase)] == phrase
    ]


def matches(text: str | None, threshold: float) -> list[tuple]:
    tokens = split(text)
    templates = [(label, split(template)) for label, template in TEMPLATES]
    blocks = {
        (pos, label, overlap / len(set(template)), overlap)
        for pos, token in enumerate(tokens)
        for label, template in templates
        if token in template
        for overlap in [
            len(set(template) & set(tokens[pos : pos + len(template) * 5 // 4]))
        ]
        if overlap / len(set(template)) >= threshold
    }
    return sorted(
        block[:3]
        for block in blocks
        if block[2:]
        == max(b[2:] for b in blocks if abs(b[0] - block[0]) <= SAME_NOTICE_WORDS)
    )


@pytest.mark.parametrize("threshold", [0.6, 0.9, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for i in range(150):
        notice_words = [
            word for word in rng.choice(TEMPLATES)[1].split() if rng.random() < 0.9
        ]
        rng.shuffle(notice_words)
        texts.append(
            f"{prose(i, i)} the of and {' '.join(notice_words)} {prose(0, 30)}"
        )
    results = rows(scan_licenses(documents(spark, texts), containment=threshold))
    actual = [[tuple(match.values()) for match in row["matches"]] for row in results]
    assert actual == [matches(text, threshold) for text in texts]
    assert 20 < sum(map(bool, actual)) < len(texts)


def test_matches_hand_labelled_examples(spark):
    texts = [
        "CC BY-NC; see UNDER\nthe (MIT) license, cc_by_nc",
        f"{prose(1, 60_000)}\nThis work is licensed under\nthe GNU General Public License.",
        "Released under the Apache licence. Écc by nc",
        "cc by",
        "nc",
    ]
    results = rows(scan_licenses(documents(spark, texts)))
    assert [tuple(match.values()) for match in results[0]["phrases"]] == places(
        texts[0]
    )
    assert places(texts[0]) == [(0, "cc-by-nc"), (4, "mit"), (8, "cc-by-nc")]
    assert [row["labels"] for row in results] == [
        ["cc-by-nc", "mit"],
        ["gpl"],
        [],
        [],
        [],
    ]
    assert [row["score"] for row in results] == [1, 1, 0, 0, 0]


def test_ignores_scattered_keywords_and_distinguishes_license_variants(spark):
    gnu_notice = (
        "You can redistribute it and/or modify it under the terms of the GNU {} General Public "
        "License as published by the Free Software Foundation. All rights reserved."
    )
    cases = {
        "We reserved a table and all of us talked about human rights.": [],
        "The MIT study released today follows drivers under 25 who lost their license.": [],
        "Licensed under CC BY-NC-SA": ["cc-by-nc", "cc-by-nc-sa"],
        "It is licensed under the GNU Lesser General Public License.": ["lgpl"],
        gnu_notice.format("Lesser"): ["all-rights-reserved", "lgpl"],
        gnu_notice.format(""): ["all-rights-reserved", "gpl"],
    }
    results = rows(scan_licenses(documents(spark, list(cases))))
    assert [row["labels"] for row in results] == list(cases.values())


def test_report_matches_brute_force_on_documents_table(spark, medium_tables):
    report = rows(queries.license_report(spark, medium_tables))
    for row, document in zip(report, table(medium_tables, "documents"), strict=True):
        expected = dict(places(document["text"]))
        assert (row["n_words"], row["n_base"]) == (
            len(split(document["text"])),
            len(expected),
        )
        assert row["first_word"] == min(expected, default=None)
        assert row["last_word"] == max(expected, default=None)
        assert row["base_labels"] == ",".join(sorted(set(expected.values())))
        assert set(expected.values()) <= set(row["labels"].split(","))
        assert ("gpl" in row["labels"]) == (
            "gnu general public" in document["text"].lower()
        )
