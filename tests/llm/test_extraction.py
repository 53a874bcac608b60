"""Tests for HTML main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import PAGES_SCHEMA, prose, with_conflicting_columns
from tests.rows import make_df
from tillwright.llm import extraction, queries
from tillwright.llm.dom import DomForest
from tillwright.llm.layouts import generate_page

TITLE = "A title"
FIRST = prose(1, 60)
SECOND = prose(2, 35)
NOISE = prose(3, 45, "bb")
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU_HTML = "<ul>" + '<li><a href="/x">Section</a></li>' * 5 + "</ul>"
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article></main><footer>{NOISE}</footer>",
    f'<div id="cookieBanner"><p>{NOISE}</p></div><div class="post-body">{ARTICLE_HTML}</div><div id="sidebar">{NOISE}</div>',
    f'<article>{ARTICLE_HTML}</article><section id="comments">{f"<article><p>{NOISE}</p></article>" * 8}</section>',
    f'<main><h1>{TITLE}</h1><p>{FIRST}<div class="ad">{NOISE}</div><p>{SECOND}<form><p>Join us<input></form></main>',
    f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><aside>{NOISE}</aside><p>{SECOND}</p></article>",
    f'<div class="has-sidebar"><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>© 2020 <a href="/">Site</a></div></div>',
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table>",
    f'<article>{ARTICLE_HTML}<div class="comments"><h3>Replies</h3><div><p>{NOISE}</p></div></div></article>',
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def model(spark):
    return extraction.fit_extractor(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(1, None, None), (2, None, ARTICLE_HTML), (None, None, ARTICLE_HTML)],
        )
    )


def blocks(page):
    forest = DomForest()
    forest.add_page(page)
    return [(text, label) for text, label in zip(forest.texts, forest.labels) if text]


def extract_texts(spark, model, pages):
    df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [(n, None, page) for n, page in enumerate(pages)]),
        "text",
    )
    return [
        text
        for _, text in sorted(
            extraction.extract_main_text(df, model).select("page_id", "text").collect()
        )
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c\n\t&amp;lt;&nbsp;&#233;<p>d<br>e", ["a bc &lt; é", "d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<svg/>f<noscript>g</noscript></i></div>",
            ["aef"],
        ),
        ('<div>a<div style="display: none"><p>b</div>c</div><a href="', ["a", "c"]),
        pytest.param(
            "<![odd]>&#" + "9" * 5000 + ";<script>never closed",
            ["\ufffd"],
            id="endless reference",
        ),
    ],
)
def test_parses_html_into_text_blocks(page, expected):
    assert [text for text, _ in blocks(page)] == expected


def test_decode_finds_optimal_selection_without_orphaned_nodes():
    rng = np.random.default_rng(0)
    for _ in range(50):
        parents, log_odds = np.array(
            [0, *(rng.integers(node) for node in range(1, 8))]
        ), rng.normal(size=8)
        valid_masks = [
            mask
            for mask in map(np.array, product([False, True], repeat=8))
            if all(mask <= mask[parents])
        ]
        assert (
            extraction.decode(parents, log_odds).tolist()
            == max(valid_masks, key=lambda mask: mask @ log_odds).tolist()
        )


def test_extracts_article_from_handwritten_layouts(spark, model):
    assert extract_texts(spark, model, LAYOUTS) == [
        f"{TITLE}\n{FIRST}\n{SECOND}"
    ] * len(LAYOUTS)


def test_extraction_meets_f1_threshold_on_held_out_layouts(spark, model):
    pages = [generate_page(f"held out {n}") for n in range(1500)]
    f1_scores = []
    for page, text in zip(pages, extract_texts(spark, model, pages)):
        expected = Counter(text for text, label in blocks(page) if label)
        actual = Counter(text.splitlines())
        f1_scores.append(
            2
            * sum(map(len, (expected & actual).elements()))
            / sum(map(len, (expected + actual).elements()))
        )
    assert np.mean(f1_scores) > 0.96


def test_handles_empty_malformed_long_and_deeply_nested_pages(spark, model):
    long_page = f"<article><h1>{TITLE}</h1>" + f"<p>{FIRST}" * 8000
    nested_page = "<div>" * 20_000 + f"<article>{ARTICLE_HTML}"
    texts = extract_texts(
        spark,
        model,
        [None, "", "<", f"<nav>{MENU_HTML}</nav>", long_page, nested_page, nested_page],
    )
    assert texts[:2] + texts[3:] == [
        "",
        "",
        "",
        TITLE + f"\n{FIRST}" * 8000,
        *[f"{TITLE}\n{FIRST}\n{SECOND}"] * 2,
    ]
    assert extract_texts(spark, model, []) == []


def test_html_extraction_query_returns_article_text(spark, small_data):
    def extract_article(page):
        parts = re.split(
            "</?(?:h1|p|br|b)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = {
        row.page_id: extract_article(row.html)
        for row in queries.read_table(spark, small_data, "pages").collect()
    }
    assert {
        row.page_id: row.text
        for row in queries.html_extraction(spark, small_data).collect()
    } == expected
