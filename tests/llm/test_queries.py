"""Tests for the built-in queries (SQL parity and empty inputs) and the corpus pipeline."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import make_arrow_table
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LANGUAGES,
    PAGE_SCHEMA,
    make_documents_df,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    split_words,
)
from wakeline.llm import queries, statements
from wakeline.storage.workspace import materialize

QUERIES_WITH_SQL = {
    queries.substring_dedup: statements.SUBSTRING_DEDUP_SQL,
    queries.jaccard_groups: statements.JACCARD_GROUPS_SQL,
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
}
QUERIES_WITHOUT_SQL = [
    *(
        queries.quality_verdicts,
        queries.page_texts,
        queries.packed_pieces,
        queries.source_mix,
    ),
    *(queries.personal_data_spans, queries.language_predictions, corpus_pipeline.run),
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), QUERIES_WITH_SQL[query], sample)


def test_empty_tables_return_empty_results(in_background, tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(make_arrow_table([], PAGE_SCHEMA), tmp_path / "pages.parquet")
    futures = [
        in_background(query, str(tmp_path))
        for query in [*QUERIES_WITHOUT_SQL[::-1], *QUERIES_WITH_SQL]
    ]
    assert all(future.result().num_rows == 0 for future in futures)


def test_each_pipeline_stage_produces_expected_output(spark):
    rng = Random(1)
    clean = [
        (
            n,
            prose(rng, 20_000 if n == 9 else 300, lang),
            lang,
            ["a", "b", "c", None][n % 4],
        )
        for n, lang in enumerate(list(LANGUAGES) * 12)
    ]
    invalid = [(100, None), (101, ""), (102, "12 34", "ka")]
    duplicates = [(200, clean[0][1]), (201, apply_random_edits(rng, clean[1][1], 2))]
    duplicates += [clean[2], (None, "kari to")]
    with_pii = [(300, f"{prose(rng, 99)} jo@mail.example", None, "a")]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean + invalid + duplicates + with_pii),
        "score",
        "size",
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    identified, deduplicated, redacted, mixed, packed = results

    assert all(
        list(rows[0].asDict()) == corpus_pipeline.COLUMNS for rows in results[:-1]
    )
    assert len(identified) == len(clean + duplicates + with_pii)
    assert sorted(row[:4] for row in deduplicated) == [
        *clean,
        (300, with_pii[0][1], "ka", "a"),
    ]
    assert sorted(row[:4] for row in redacted)[:-1] == clean
    assert max(redacted).text.endswith(" [EMAIL]")
    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2)
    assert all(row.n_chars == len(row.text) for row in mixed)
    doc_counts = Counter(piece.doc_id for piece in packed if piece.start == 0)
    assert (
        doc_counts == Counter(row.doc_id for row in mixed)
        and max(doc_counts.values()) == 2
    )
