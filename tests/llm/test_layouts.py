"""Tests for main text extraction on synthetic sites whose markup does not identify the article."""

from random import Random

import pytest

from tests.building import make_df
from tests.llm.corpus import PAGE_SCHEMA, prose
from wakeline.llm.templates import extract_main_text

# The expected text is the title, lead, remaining paragraphs (in one of four markup variants) and
# any listing.
LAYOUTS = {
    "comments-beside": "<div class=k1>{title}{lead}{rest}</div><div class=k2>{comments}</div>",
    "comments-within": "<div>{title}{lead}{rest}<div><h3>Readers</h3>{comments}</div></div>",
    "comments-in-article": "<article>{title}{lead}{rest}<section>{comments}</section></article>",
    "title-apart": "<div><div class=k1>{title}</div><div class=k2>{lead}{rest}</div>"
    "<div class=k3>{comments}</div></div>",
    "flat": "{title}{lead}{rest}<div class=k1>{comments}</div>",
    "teaser": "<main>{title}<div class=k1>{lead}{rest}</div><div class=k2>{teaser}</div></main>",
    "adverts": "<div>{title}{lead}<div class=k1>{offer}</div><div>{slogan}</div>{rest}</div>",
    "table": "<table><tr><td>{offer}<td>{title}{lead}{rest}<div>{comments}</div></table>",
    "two-parts": "<article>{title}<div class=k1>{lead}</div><div class=k2>{rest}</div></article>",
    "nested-parts": "<div>{title}{lead}<div><section>{rest}</section></div></div>",
    "loose-body": "<main>{title}{lead}<div class=k1>{loose}</div></main>",
    "div-paragraphs": "<article>{title}{lead}{divs}</article>",
    "wrapped-paragraphs": "<div>{title}{lead}<div>{wrapped}</div></div>",
    "listing-last": "<div>{title}{lead}{rest}<div class=k1><div>{listing}</div></div></div>",
}
PAGES_PER_SITE = 30


def generate_page(rng, layout):
    def render_paragraphs(texts, template="<p>{}</p>"):
        return "".join(map(template.format, texts))

    title, listing = prose(rng, 6), prose(rng, 12)
    lead = [prose(rng, 50) for _ in range(rng.randint(1, 5))]
    rest = [prose(rng, 30) for _ in range(rng.randint(1, 2))]
    if "{rest}" not in layout:
        lead, rest = lead[:1], lead[1:] + rest
    comments = [
        f"<div><b>{prose(rng, 2)}</b><p>{prose(rng, 30)}</p></div>"
        for _ in range(rng.choice([1, 3, 40]))
    ]
    body = layout.format(
        title=f"<h1>{title}</h1>",
        lead=render_paragraphs(lead),
        rest=render_paragraphs(rest),
        loose="<br>".join(rest),
        divs=render_paragraphs(rest, "<div class=k1>{}</div>"),
        wrapped=render_paragraphs(rest, "<div><p>{}</p></div>"),
        listing=f"<pre>{listing}</pre>",
        comments="".join(comments),
        teaser=render_paragraphs([prose(rng, 20)]),
        offer=f"<a href=/buy>{prose(rng, 8)}</a>",
        slogan=rng.choice(["Buy now", "Two for one"]),
    )
    html = f"<body><div class=k8>{prose(rng, 9)}</div>{body}<div class=k9>Imprint</div></body>"
    return html, "\n".join([title, *lead, *rest, *[listing] * ("{listing}" in layout)])


@pytest.fixture(scope="module")
def extracted(spark):
    rng = Random(1)
    pages = [
        (name, *generate_page(rng, LAYOUTS[name]))
        for name in [*LAYOUTS] * PAGES_PER_SITE
    ]
    rows = [
        (page_id, f"https://{name}.example/{page_id}", html)
        for page_id, (name, html, _) in enumerate(pages)
    ]
    result = (
        extract_main_text(make_df(spark, rows, PAGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    return [
        (name, row.text, expected) for row, (name, _, expected) in zip(result, pages)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_every_page(extracted, layout):
    match_count = sum(
        text == expected for name, text, expected in extracted if name == layout
    )
    assert match_count == PAGES_PER_SITE
