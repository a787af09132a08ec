"""Tests for main text extraction from synthetic pages: templates, markup rules and invalid HTML."""

import html
import re
from random import Random

import pytest

from tests.building import make_df, collect_sorted
from tests.llm.corpus import PAGE_SCHEMA, prose, with_conflicting_columns
from wakeline.llm.queries import page_texts, read_pages
from wakeline.llm.templates import extract_main_text, detect_site_templates

BODY = "A paragraph that is long enough to be most of the page."
PAGES = {
    None: "",
    "": "",
    "a < b &amp;amp; c&nbsp;&#10;d &#x1F600; <": "a < b &amp; c d 😀 <",
    "<TITLE>t</TITLE><P>one<b>tw</b>o<BR>three<li>four</i></div><!-- <p>no": "onetwo\nthree\nfour",
    """<script>if (a<b) x = "</p>"</script><p title="a>b" id='c>'>text<style>p{}""": "text",
    f"<nav>Home</nav><div class='top ad'>Buy</div><p>{BODY}<p hidden>no<footer>c": BODY,
    f"<header><h1>Site</h1></header><article><header><h1>T</h1></header>{BODY}<aside>x</aside>"
    f"<div id=comments><article>{BODY * 3}</article></div></article><p>Next</p>": f"T\n{BODY}",
    f"<form><div class=has-sidebar><main><h1>T</h1><p>{BODY}</main></div></form>": f"T\n{BODY}",
    f"<div><h1>T</h1><p>{BODY}</p><ul><li><a>a</a><li><a>b</a><li><a>c</a></ul></div><p>Imprint": (
        f"T\n{BODY}"
    ),
    f"<table><tr><td>Site<tr><td><b>Offer</b><td><h2 id=related-work>T</h2><p>{BODY}"
    f"<p>{BODY}<tr><td><p>Nice!</table>": f"T\n{BODY}\n{BODY}",
    f"<h1>Site</h1><div>Offer</div><div><h2>T</h2><p>{BODY}<p>{BODY}</div><div><p>Nice!</div>": (
        f"T\n{BODY}\n{BODY}"
    ),
    f"<div><section><p>{BODY}<p>a</section><section><p>b</section></div>Imprint": f"{BODY}\na\nb",
    f"<div><div class=post-header><h1>T</h1></div><pre><i class=comment>{BODY}": f"T\n{BODY}",
    "<table><tr><td>a<td>b<tr><td>c</table>": "a\nb\nc",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
    "<p>word " * 50_000 + "&#" + "9" * 5_000: "word\n" * 49_999 + "word �",
}


def make_site_pages(host, articles):
    """Build page rows whose boilerplate cannot be identified from the markup alone."""
    return [
        (
            page_id,
            f"https://{host}/{page_id}",
            f"<div><div>Welcome</div><div>Offer {page_id}</div><div><h1>{title}</h1>"
            + "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
            + "<p>Tell a friend</p></div><div>Imprint</div></div>",
        )
        for page_id, (title, *paragraphs) in enumerate(articles)
    ]


@pytest.fixture(scope="module")
def articles():
    rng = Random(1)
    return [
        [f"Title {n}", prose(rng, 40), *["A much quoted line"] * (n % 2)]
        for n in range(14)
    ]


def test_removes_template_without_markup_heuristics(spark, articles, nothing_is_small):
    pages = make_df(spark, make_site_pages("a.example", articles), PAGE_SCHEMA)
    result = extract_main_text(pages, heed_markup=False)
    assert collect_sorted(result, "page_id", "text", "n_template_subtrees") == [
        (page_id, "\n".join(article), 4) for page_id, article in enumerate(articles)
    ]


def test_applies_markup_heuristics_after_template_removal(spark, articles):
    (page_id, url, page), *rest = make_site_pages("a.example", articles)
    page_with_ad = page.replace("</h1>", "</h1><div class=ad>Only today</div>")
    pages = make_df(spark, [(page_id, url, page_with_ad), *rest], PAGE_SCHEMA)
    templates = detect_site_templates(pages)

    def extract_lines(*args):
        return (
            extract_main_text(pages, *args)
            .filter("page_id = 0")
            .first()
            .text.split("\n")
        )

    assert extract_lines(templates) == articles[0]
    assert "Only today" in extract_lines(templates, False)
    assert "Tell a friend" in extract_lines(templates.limit(0))


def test_template_detection_groups_by_host_and_ignores_duplicates(spark, articles):
    rows = make_site_pages("A.example", articles[:3]) + make_site_pages(
        "a.example", articles[3:]
    )
    rows += make_site_pages("few.example", articles[:4]) + make_site_pages(
        "copies.example", articles[:1] * 30
    )
    assert collect_sorted(
        detect_site_templates(make_df(spark, rows, PAGE_SCHEMA)), "host"
    ) == [("a.example",)]


def test_handles_edge_case_pages_and_rows(spark):
    rows = [
        (n, [None, "no url", "//b.example"][n % 3], page)
        for n, page in enumerate(PAGES)
    ]
    pages = make_df(spark, [(None, None, "x"), *rows, rows[-1]], PAGE_SCHEMA)
    result = extract_main_text(
        with_conflicting_columns(pages, "host", "text", "around")
    )
    expected = list(enumerate(PAGES.values()))
    assert collect_sorted(result, "page_id", "text") == [
        (None, "x"),
        *expected,
        expected[-1],
    ]


def test_extracts_article_text_from_sample_pages(spark, sample):
    for row in (
        page_texts(spark, sample).join(read_pages(spark, sample), "page_id").collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(segment).split())
            for segment in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
