"""Tests for main-text extraction, using synthetic pages with known article text."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowweir.llm import queries
from flowweir.llm.corpus import read_corpus
from flowweir.llm.html_extraction import (
    find_content_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_df,
    prose,
    with_conflicting_columns,
)
from tests.llm.web_pages import anonymous_page


def make_sentence(seed: int, length: int) -> str:
    return " ".join(prose(seed, length).split())


TITLE, *PARAGRAPHS = BLOCKS = [
    make_sentence(1, 5),
    make_sentence(2, 80),
    "Yes.",
    make_sentence(3, 200),
    make_sentence(4, 30),
    "End.",
]
HEADING = f"<h1>{TITLE}</h1>"
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{seed}">{make_sentence(seed, 3)}</a></li>' for seed in range(8)
    )
    + "</ul>"
)
USER_COMMENTS = "".join(
    f"<article><b>reader</b><p>{make_sentence(seed, 150)}</p></article>"
    for seed in range(10, 14)
)
COPYRIGHT_NOTICE = (
    "<div><span><i>All</i> <b>rights</b></span> <span>reserved</span></div>"
)
SECTIONS = "".join(
    f"<section><p>{'<p>'.join(PARAGRAPHS[i : i + 2])}</section>" for i in (0, 2, 4)
)
UNCLOSED_PARAGRAPHS = "".join(f"<p><b>{paragraph}<br>" for paragraph in PARAGRAPHS)
TAGS = "<p> </p> <p/> <div> </div> <td> <li> <h1> </a> <article> <nav> <header> <br> <script> <b> </b>".split()
FRAGMENTS = [
    *TAGS,
    "<a href=x>",
    "<",
    ">",
    "</",
    "<![",
    "<!--",
    "&",
    f"&#{'9' * 5_000};",
    "word",
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{HEADING}{BODY}</article>"
    f"<aside><p>{make_sentence(7, 90)}</p></aside><section id='comments'>{USER_COMMENTS}</section></main><footer>Us</footer>",
    "named divisions": f"<div class='cookieBar'>{make_sentence(8, 40)}</div><div class='page has-sidebar'><div class=post>"
    f"{HEADING}{BODY}</div><div id=sidebar>{make_sentence(9, 60)}</div></div>",
    "bare divisions": f"<div>{LINKS}</div><div><div>{HEADING}{BODY}</div>"
    f"<div>{LINKS}{make_sentence(5, 20)}</div></div>{COPYRIGHT_NOTICE}",
    "title apart": f"<div>{LINKS}</div><div>{HEADING}<div>{BODY}</div></div>{COPYRIGHT_NOTICE}",
    "sections": f"{LINKS}<div>{HEADING}{SECTIONS}</div>{COPYRIGHT_NOTICE}",
    "table": f"<table><tr><td>{LINKS}<td>{HEADING}{BODY}<tr><td>{COPYRIGHT_NOTICE}</table>",
    "no container": f"{LINKS}{HEADING}{BODY}{LINKS}{COPYRIGHT_NOTICE}",
    "breaks": f"{LINKS}<div>{HEADING}{'<br> <br>'.join(PARAGRAPHS)}</div>",
    "unclosed": f"<nav>{LINKS}</nav><article>{HEADING}{UNCLOSED_PARAGRAPHS}</article><footer>Us",
    "one big form": f"<form>{LINKS}<div>{HEADING}{BODY}</div></form>",
    "interrupted": f"<article><header>{HEADING}<p>By us</p></header><div class=ad>{make_sentence(6, 30)}</div>{BODY}{LINKS}"
    "<script>let p = '<p>no</p>'</script><style>p {}</style><!-- no --><p hidden>no</p><form>Name</form></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(
        f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
    ) == "\n\n".join(BLOCKS)


def test_extracts_articles_without_semantic_markup_hints():
    pages = map(anonymous_page, range(10_000, 10_500))
    assert (
        np.mean(
            [extract_page_text(page) == "\n\n".join(blocks) for page, blocks in pages]
        )
        >= 0.98
    )


def test_decodes_entities_once_and_normalizes_whitespace():
    page = "<p>\n Fish &amp;amp; <i>ch</i>ips &lt;b&gt;\t&#233;&#x1F600;<br>x <a href=/>link</a>. </p>"
    assert extract_page_text(page) == "Fish &amp; chips <b> é😀 x link."


def test_smoothing_preserves_constant_input_and_threshold_separates_clusters():
    assert gaussian_smooth(np.full(3, 2.0), 1.0) == pytest.approx([2, 2, 2])
    assert 0.5 < find_content_threshold(np.array([0.1, 0.5, 0.2, 5, 4, 6])) < 4


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 20_000 + "<p>deep"
    long_page = "<article>" + "<p>A line of text." * 30_000
    pages = [
        (0, None),
        (1, ""),
        (2, f"<nav>{LINKS}</nav>"),
        *[(3, "just text")] * 2,
        (4, nested_page),
        (None, long_page),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, html string", pages), "text"
    )
    texts = [
        row.text for row in collect_sorted_by_id(extract_main_text(pages_df), "page_id")
    ]
    assert texts == [
        "",
        "",
        "",
        "just text",
        "just text",
        "deep",
        "\n\n".join(["A line of text."] * 30_000),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_extracts_article_from_every_sample_page(spark, medium_dir):
    pages = collect_sorted_by_id(read_corpus(spark, medium_dir, "pages"), "page_id")
    for page, row in zip(
        pages,
        collect_sorted_by_id(queries.page_texts(spark, medium_dir), "page_id"),
        strict=True,
    ):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert tuple(row) == (page.page_id, page.url, expected, len(expected))
