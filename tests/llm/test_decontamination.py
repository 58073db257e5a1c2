"""Test detection of benchmark items in synthetic documents, verbatim or with slots substituted."""

from __future__ import annotations

import random
import re
from itertools import groupby

from tests.llm.corpus import column, documents, prose, table, words
from tickloom.llm import queries
from tickloom.llm.decontamination import find_leaks

# A synthetic exam question.
QUESTION_TEMPLATE = (
    "{} rides {} {} to visit {}, who then cycles {} {} further. How far is {} from home, if {} "
    "stayed behind?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "3", "km", "Lena", "4.5", "km", "Lena", "Tom"
)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def embed_in_prose(passages: list[str]) -> list[str]:
    return [
        f"{prose(100 + n)} {text} {prose(200 + n)}" for n, text in enumerate(passages)
    ]


def collect_leaked_ids(result_df) -> list[list[int | None]]:
    return [[leak["item_id"] for leak in row] for row in column(result_df, "leaks")]


def test_slot_substitutions_match_only_when_consistent(spark):
    passages = [
        ORIGINAL_QUESTION,
        QUESTION_TEMPLATE.format(
            "Ann", "twelve", "miles", "Joe", "1,200", "miles", "Joe", "Ann"
        ),
        ORIGINAL_QUESTION.upper().replace(",", " —").replace(" TO ", " TO\n"),
        QUESTION_TEMPLATE.format(
            "Ann", "7", "miles", "Joe", "9", "hours", "Eve", "Max"
        ),
        QUESTION_TEMPLATE.format("5", "Ann", "Joe", "6", "km", "7", "8", "9"),
    ]
    result_df = find_leaks(
        documents(spark, embed_in_prose(passages)),
        benchmark(spark, [ORIGINAL_QUESTION]),
    )
    full_match = {"item_id": 0, "n_words": 23, "share": 1.0}
    expected_leaks = [[{**full_match, "n_changed": count}] for count in (0, 8, 0)]
    assert column(result_df, "leaks") == [*expected_leaks, [], []]


def test_partial_match_requires_thirteen_words(spark):
    item = words(1, 50)
    parts = [item[5:18], item[5:17], [*item[:9], "inserted", *item[9:18]], item[::-1]]
    texts = [
        *embed_in_prose([" ".join(part) for part in parts]),
        prose(2, 50_000) + " " + prose(1),
    ]
    result_df = find_leaks(documents(spark, texts), benchmark(spark, [" ".join(item)]))
    assert column(result_df, "contaminated") == [True, False, True, False, True]


def test_unrelated_number_and_name_lists_are_not_flagged(spark):
    items = [" ".join(map(str, range(30))), prose(1, 30).title()]
    texts = [" ".join(map(str, range(100, 130))), prose(2, 30).title(), prose(1, 30)]
    result_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert column(result_df, "contaminated") == [False, False, True]


def test_detects_short_items_and_cjk_text(spark):
    items = [
        "Who wrote the novel Moby Dick?",
        "如果一个篮子里有五个苹果，拿走两个以后还剩下几个苹果？",
    ]
    passages = [
        "who wrote the novel MOBY DICK",
        "Who wrote the novel Emma?",
        "Who wrote the novel",
    ]
    texts = [
        *embed_in_prose(passages),
        f"请看例题：{items[1]}答案是三个。",
        "我今天买了五个苹果。",
    ]
    result_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert column(result_df, "contaminated") == [True, False, False, True, False]


def test_instruction_shared_by_many_items_is_not_flagged(spark):
    instruction = prose(1, 16)
    items = [f"{instruction} {prose(1000 + n, 5 + n % 7)}" for n in range(300)]
    passages = [
        instruction,
        items[7],
        prose(1004, 9),
        f"{instruction} {prose(1003, 2)}",
    ]
    result_df = find_leaks(
        documents(spark, embed_in_prose(passages)), benchmark(spark, items)
    )
    assert collect_leaked_ids(result_df) == [[], [7], [4], []]


def test_reports_shared_template_once_plus_any_verbatim_item(spark):
    items = [
        QUESTION_TEMPLATE.format("Tom", n, "km", "Lena", n + 1, "km", "Lena", "Tom")
        for n in range(99)
    ]
    variant = QUESTION_TEMPLATE.format(
        "Jo Li", "two hundred", "m", "Ann", 9, "m", "Ann", "Jo Li"
    )
    result_df = find_leaks(
        documents(spark, embed_in_prose([variant, items[17]])), benchmark(spark, items)
    )
    assert collect_leaked_ids(result_df) == [[0], [0, 17]]


def plainly_leaks(item: list[str], document: list[str]) -> bool:
    """Detect a leak by brute force, trying every offset and masking mode without hashing."""

    def tokenize(text: list[str], slot_types: str) -> list[tuple[str, tuple]]:
        def get_slot_type(word: str) -> str:
            slot_type = "#" if word.isdigit() else "@" if word.istitle() else ""
            return slot_type if slot_type in slot_types else ""

        runs = [(key, tuple(run)) for key, run in groupby(text, get_slot_type)]
        return [
            t
            for key, run in runs
            for t in ([(key, run)] if key else [(w, (w,)) for w in run])
        ]

    for slot_types in ("#@", "#", ""):
        item_tokens, doc_tokens, covered = (
            tokenize(item, slot_types),
            tokenize(document, slot_types),
            set(),
        )
        for offset in range(-len(item_tokens), len(doc_tokens)):
            matched = {
                pos
                for start in range(max(0, -offset), len(item_tokens) - 7)
                for ngram in [[key for key, _ in item_tokens[start : start + 8]]]
                if ngram == [key for key, _ in doc_tokens[start + offset :][:8]]
                and sum(key not in "#@" and not key.isdigit() for key in ngram) >= 3
                for pos in range(start, start + 8)
            }
            slot_pairs = [
                (item_tokens[n][1], doc_tokens[n + offset][1])
                for n in matched
                if item_tokens[n][0] in "#@"
            ]
            conflicts = sum(
                len(set(slot_pairs)) - len(set(side)) for side in zip(*slot_pairs)
            )
            if len(slot_pairs) - conflicts >= 0.8 * len(slot_pairs):
                covered |= matched
        if sum(len(item_tokens[pos][1]) for pos in covered) >= min(13, 0.8 * len(item)):
            return True
    return False


def test_matches_brute_force_on_generated_rewrites(spark):
    rng = random.Random(5)
    slot_values = [["Ann", "Joe", "Joe Smith", "Mary Ann Lee"], ["3", "40", "7 500"]]

    def fill_template(template: list, noise_rate: float) -> list[str]:
        chosen = [rng.choice(slot_values[slot % 2]) for slot in range(4)]
        parts = (part if isinstance(part, str) else chosen[part] for part in template)
        return " ".join(
            "other" if rng.random() < noise_rate else part for part in parts
        ).split()

    templates = [
        [
            rng.randrange(4) if rng.random() < 0.3 else word
            for word in words(n, 14 + n % 12)
        ]
        for n in range(1000, 1120)
    ]
    items, rewrites = (
        [fill_template(t, noise_rate) for t in templates] for noise_rate in (0, 0.04)
    )
    expected = list(map(plainly_leaks, items, rewrites))
    texts = embed_in_prose(list(map(" ".join, rewrites)))
    result_df = find_leaks(
        documents(spark, texts), benchmark(spark, list(map(" ".join, items)))
    )
    actual = [n in ids for n, ids in enumerate(collect_leaked_ids(result_df))]
    assert actual == expected and 30 < sum(expected) < 100


def test_handles_benchmark_edge_cases(spark):
    docs = documents(spark, [prose(1), prose(2), "too short", None])
    items = benchmark(
        spark, [prose(1), prose(1), prose(2), "too short", None], [4, 4, None, 5, 6]
    )
    leaks = column(find_leaks(docs, items), "leaks")
    assert [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks] == [
        [4],
        [None],
        [],
        [],
    ]
    assert not any(column(find_leaks(docs, benchmark(spark, [])), "contaminated"))


def test_report_flags_documents_containing_benchmark_items(spark, medium_tables):
    def extract_ngrams(text: str) -> set:
        tokens = re.findall(r"\w+", text.casefold())
        return set(zip(*(tokens[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in table(medium_tables, "benchmark"))
    )
    expected = [
        bool(extract_ngrams(row["text"]) & benchmark_ngrams)
        for row in table(medium_tables, "documents")
    ]
    assert any(expected)
    assert (
        column(queries.benchmark_leaks(spark, medium_tables), "contaminated")
        == expected
    )
