"""Test main-text extraction on synthetic pages with semantic, generic and malformed markup."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import column, documents, prose, rows, table
from tickloom.llm import queries
from tickloom.llm.extraction import find_max_subarray, extract_main_text, fit_weights

LINKS_HTML = "".join(f'<li><a href="/{n}">{prose(n, 2)}</a></li>' for n in range(8))


def pages(spark, htmls, **extra_cols):
    return documents(spark, [None] * len(htmls), html=htmls, **extra_cols)


def article_text(page: str) -> str:
    article = re.search(r"<article>(.*)</article>", page, re.DOTALL).group(1)
    return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())


@pytest.fixture(scope="module")
def weights(spark, medium_tables):
    return fit_weights(spark.read.parquet(f"{medium_tables}/pages.parquet"))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        weight < 0 if is_tag else weight > 0
        for (_, _, is_tag), weight in weights.items()
    )


def test_generalizes_to_unseen_layouts(spark, weights):
    para1 = prose(1, 40)
    para2 = prose(2, 30)
    noise = prose(3, 200)
    cases = {
        f"<header><h1>Site</h1></header><div class='cookie-notice'>{noise}</div><main><article>"
        f"<header><h1>Title</h1></header><ul class=shareBar>{LINKS_HTML}</ul><p>{para1}"
        f"<aside>{noise}</aside><p class='ad'>Buy<p>{para2}<form><label>Mail</label></form></article>"
        f"<div id=comments><article><p>{noise}</article></div></main>": f"Title {para1} {para2}",
        f"<body class='has-sidebar'><div><ul>{LINKS_HTML}</ul></div><div class='x with-ads'><h1>Title"
        f"</h1><p>{para1}</p><div class=promo>Buy</div><p>{para2}</p></div><div><div><ul>{LINKS_HTML}</ul>"
        "<p>Made by us</p></div></div>": f"Title {para1} {para2}",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{para1}<br>{para2}<tr><td><a>Top</a>": f"{para1} {para2}",
        f"<div><article>Teaser</article></div><div><div>{para1} {para2}</div></div>": f"{para1} {para2}",
        f"<div><p>{noise}</p></div><article><h1>Hi</h1><ul><li><a>x</a></ul></article>": "Hi x",
        f"<div><div><h2>Title</h2><p>{para1}</p></div><div><div><p>{para2}</p></div>"
        f"<div><p>{para2}</p></div></div></div>": f"Title {para1}",
        f"<nav>{noise}</nav><p hidden>{para1}</p><p style='display: none'>{para2}": "",
    }
    assert column(extract_main_text(pages(spark, [*cases]), weights), "text") == [
        *cases.values()
    ]


def test_keeps_content_despite_misleading_tags_and_class_names(spark, weights):
    text, noise = prose(1, 80), prose(2, 30)
    body = f"<h1>Title</h1><p>{text}</p>"
    menu = f"<nav>{LINKS_HTML}</nav>"
    layouts = [
        f"{menu}<div class=content-sidebar-wrap><article>{body}</article><aside>{noise}</div>",
        f"<form>{menu}<div>{body}</div><footer>{noise}</footer></form>",
        f"{menu}<article class='post category-social'>{body}</article>",
        f"<article class='post comments-open'>{body}<div class=comments>{noise}</div></article>",
        f"<div class='page sticky-header'>{menu}<div>{body}</div></div>",
        f"<nav>{LINKS_HTML}<main>{body}</main>",
        f"<article>{body}<section id=responses><p>{noise}</p></section></article>",
    ]
    cases = dict.fromkeys(layouts, f"Title {text}") | {
        f"<p>{text} at <span class=share-price>12 euro</span> now": f"{text} at 12 euro now",
        f"<form>{menu}<p>{text}</form>": text,
        f"<div class=menu-closed>{menu}<p>{text}</div>": text,
        f"<div class=cookie-notice>{text}</div>": "",
    }
    assert column(extract_main_text(pages(spark, [*cases]), weights), "text") == [
        *cases.values()
    ]


def test_labels_override_markup_hints_and_uniform_weights_keep_all_text(spark, weights):
    def make_page(n: int) -> str:
        return f"<p>{prose(n)}<div class=notice>{prose(n + 1, 20)}</div><p class=ad>Buy it now</p>"

    ground_truth = [f"{prose(n)} {prose(n + 1, 20)}" for n in range(31)]
    supervised = fit_weights(
        pages(spark, [*map(make_page, range(30))], truth=ground_truth[:30]), "truth"
    )
    uniform = {feature: -1.0 if feature[2] else 1.0 for feature in weights}
    test_df = pages(spark, [make_page(30)])
    assert [
        column(extract_main_text(test_df, w), "text")
        for w in (weights, supervised, uniform)
    ] == [[prose(30)], [ground_truth[30]], [f"{ground_truth[30]} Buy it now"]]


def test_handles_empty_malformed_and_deeply_nested_html(spark, weights):
    cases = {
        None: "",
        "": "",
        "bare  text\n1 < 2": "bare text 1 < 2",
        "<P title='a>b'>un<B>bro</B>ken &amp;lt; &#233;&#x41;&copy;</div>": "unbroken &lt; éA©",
        "<p>one<script>x='</p><p>no'</script> two<!-- <p>no --> three<style>p{}": "one two three",
        "<p>cut off <a href='x": "cut off",
        "<div>" * 20_000 + prose(1, 50_000): prose(1, 50_000),
    }
    assert column(extract_main_text(pages(spark, [*cases]), weights), "text") == [
        *cases.values()
    ]


def test_supervised_weights_work_without_semantic_markup(spark, medium_tables):
    originals = [row["html"] for row in table(medium_tables, "pages")]
    ground_truth = list(map(article_text, originals))
    generic_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in originals
    ]
    generic_pages = [page.replace("h1>", "p>") for page in generic_pages]
    test_df = pages(spark, generic_pages[150:])

    def compute_accuracy(train_df) -> float:
        extracted = column(
            extract_main_text(test_df, fit_weights(train_df, "truth")), "text"
        )
        return sum(map(str.__eq__, extracted, ground_truth[150:])) / len(extracted)

    assert compute_accuracy(pages(spark, [], truth=[])) < 0.7
    assert (
        compute_accuracy(pages(spark, generic_pages[:150], truth=ground_truth[:150]))
        > 0.97
    )


def test_report_returns_article_text_for_each_page(spark, medium_tables):
    report = rows(queries.main_texts(spark, medium_tables), "page_id")
    for row, page in zip(report, table(medium_tables, "pages"), strict=True):
        text = article_text(page["html"])
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )
