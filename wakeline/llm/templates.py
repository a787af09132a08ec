"""Main-text extraction from web pages by site template (boilerplate) removal.

Every block element's subtree is hashed twice: a content hash that includes text and a structural
hash that does not. Spark counts the hashes per host, and subtrees that appear on many of a host's
pages are removed. The structural hash catches the menus, ads and comments around an article, whose
text varies between pages, even when they share a container with it. Frequency counts do not work
for hosts with only a page or two, so the remaining content is also filtered by the page's markup.

Counting shuffles only hashes, with partial aggregation in each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, regexp_extract

from wakeline.functions import sql_columns
from wakeline.llm.arrays import map_batches, split_batches
from wakeline.llm.markup import Element, Page, Zone
from wakeline.llm.tables import lean_scratch
from wakeline.operators.distribution import broadcast_if_small
from wakeline.storage.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
_DIGEST_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and fraction of a host's distinct pages that must contain a template subtree.

    Outside the article a small fraction is enough, since a site has several layouts. Inside it,
    nearly all pages must contain the subtree with identical text, since articles quote each other.
    """

    min_pages: int = 5
    share_around_article: float = 0.005
    share_inside_article: float = 0.8


def detect_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each ``host``'s template subtree digests ``around`` and ``inside`` articles.

    Pages are deduplicated by article, so a frequently copied page is not mistaken for a template.
    Regardless of host size, each list's length is bounded by the mean number of subtrees per page
    divided by the threshold fraction.
    """

    def hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            parsed_pages = [Page(html) for html in batch["html"].to_pylist()]
            subtree_digests = [_get_subtree_digests(page) for page in parsed_pages]
            article_digests = pa.array(
                [page.main.digest for page in parsed_pages], pa.int64()
            )
            columns = [
                batch["host"],
                article_digests,
                pa.array(subtree_digests, _DIGEST_LIST_TYPE),
            ]
            yield pa.record_batch(columns, ["host", "article", "subtrees"])

    pages_with_host = _with_host(pages).filter("host != ''").select("host", "html")
    page_digests = map_batches(
        pages_with_host, hash_pages, "host string, article long, subtrees array<long>"
    )
    with lean_scratch(pages.sparkSession) as scratch:
        distinct_pages = scratch.materialize(
            page_digests.groupBy("host", "article").agg(
                expr("min(subtrees) AS subtrees")
            )
        )
        page_counts = scratch.materialize(
            distinct_pages.groupBy("host").agg(expr("count(*) AS pages"))
        )
        subtrees = distinct_pages.selectExpr("host", "explode(subtrees) AS subtree")
        subtree_counts = subtrees.groupBy("host", "subtree").count()
        candidates = subtree_counts.filter(col("count") >= thresholds.min_pages).join(
            page_counts, "host"
        )
        around_expr, inside_expr = (
            f"collect_list(if(count >= {min_fraction} * pages, subtree, NULL))"
            for min_fraction in (
                thresholds.share_around_article,
                thresholds.share_inside_article,
            )
        )
        aggregations = sql_columns(
            f"{around_expr} AS around", f"{inside_expr} AS inside"
        )
        return materialize(candidates.groupBy("host").agg(*aggregations))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, heed_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_template_subtrees`` removed for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. With ``heed_markup``, only the article is kept, excluding elements marked up as a
    menu, header, footer, sidebar, notice, ad, form or comment. ``templates`` are detected from
    ``pages`` unless provided, for example from an earlier crawl.

    Null or empty pages yield empty text, and long pages are not truncated. Pages whose URL is null
    or has no host have no template. Duplicate rows are preserved, and other columns are ignored.
    """

    def clean_page(
        html: str, around: pa.ListScalar, inside: pa.ListScalar
    ) -> tuple[str, int]:
        page = Page(html)
        around_digests, inside_digests = (
            set(digests.values.to_numpy().tolist() if digests.is_valid else ())
            for digests in (around, inside)
        )
        # Subtrees closer to the article must meet stricter criteria to be removed.
        digests_by_zone = {
            Zone.ARTICLE: (inside_digests, ()),
            Zone.INSET: (around_digests, ()),
            Zone.FRINGE: (around_digests, inside_digests),
            Zone.OUTSIDE: (around_digests, around_digests),
        }

        def matches_template(element: Element) -> bool:
            content_digests, structure_digests = digests_by_zone[element.zone]
            return (
                element.digest in content_digests or element.shape in structure_digests
            )

        removed_count = page.delete(matches_template)
        if not heed_markup:
            return page.text(page.root), removed_count
        page.delete(lambda element: element.is_furniture)
        return page.text(page.main), removed_count

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            cleaned = map(
                clean_page, batch["html"].to_pylist(), batch["around"], batch["inside"]
            )
            columns = [batch["page_id"], batch["url"], *map(pa.array, zip(*cleaned))]
            yield pa.record_batch(
                columns, ["page_id", "url", "text", "n_template_subtrees"]
            )

    templates = detect_site_templates(pages) if templates is None else templates
    pages_with_templates = _with_host(pages).join(
        broadcast_if_small(templates), "host", "left"
    )
    return map_batches(
        pages_with_templates,
        extract_batches,
        "page_id long, url string, text string, n_template_subtrees long",
    )


def _get_subtree_digests(page: Page) -> list[int]:
    structure_digests = {
        element.shape
        for element in page.elements
        if element.zone in (Zone.FRINGE, Zone.OUTSIDE)
    }
    return sorted(structure_digests | {element.digest for element in page.elements})


def _with_host(pages: DataFrame) -> DataFrame:
    typed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS html",
    )
    return typed_pages.withColumn(
        "host", lower(regexp_extract("url", _HOST_PATTERN, 1))
    )
