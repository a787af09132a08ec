"""Tests for substring deduplication, against a brute-force sliding-window reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.building import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    split_words,
)
from wakeline.llm.arrays import TokenizedBatch
from wakeline.llm.repeats import find_earlier_occurrences
from wakeline.llm.substrings import find_duplicate_spans, remove_duplicate_spans


def reference_dedup_words(texts, width):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return deduplicated


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    passage = prose(rng, 60)
    long_text = prose(rng, 30_000)
    cases = [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 900),
        passage,
        passage,
        f"{passage}\n{passage}",
    ]
    cases += [f"{prose(rng, n)} {passage} {prose(rng, 5)}" for n in (0, 230, 250)]
    cases += [" ".join(passage.split()[7 : 7 + n]) for n in (19, 20, 21)]
    # A two-word vocabulary produces many overlapping matches that cross each other's boundaries.
    cases += [" ".join(rng.choices("ab", [9, 1], k=300)) for _ in range(8)]
    return dict(
        zip(
            rng.sample([-(2**63), 2**63 - 1, *range(len(cases) - 2)], len(cases)), cases
        )
    )


@pytest.mark.parametrize(("width", "block_words"), [(20, 256), (9, 5)])
def test_removes_exactly_the_duplicate_windows(spark, texts, width, block_words):
    result = remove_duplicate_spans(
        make_documents_df(spark, texts.items()), width, block_words
    ).collect()
    expected = reference_dedup_words(texts, width)
    assert {row.doc_id: split_words(row.text) for row in result} == expected
    for row in result:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])


def test_duplicate_spans_match_an_earlier_occurrence(spark, texts, nothing_is_small):
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    spans = find_duplicate_spans(make_documents_df(spark, texts.items())).collect()
    assert len(spans) > 100
    for doc_id, start, length, source_id, source_start in spans:
        assert length >= 20 and (source_id, source_start) < (doc_id, start)
        assert (
            words[doc_id][start:][:length] == words[source_id][source_start:][:length]
        )


def test_handles_invalid_ids_conflicting_columns_and_whitespace(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta  b c\ny\n"),
        (2, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "spans", "block", "n_words"
    )
    assert collect_sorted(remove_duplicate_spans(docs, 3)) == [
        (1, "a b c", 3, 0),
        (2, " x\ty\n", 5, 3),
    ]


def test_finds_matching_hashes_across_multiple_shuffles(spark):
    rng = Random(2)
    texts = {doc_id: prose(rng, 40) for doc_id in range(60)}

    def hash_words(batch):
        tokenized = TokenizedBatch(batch)
        return tokenized.hashes(), tokenized.rows, np.zeros_like(tokenized.rows)

    docs = make_documents_df(spark, texts.items())
    pairs = find_earlier_occurrences(
        docs, hash_words, chunk_hashes=200, bits_per_shuffle=2
    ).collect()
    duplicate_counts = Counter()
    for pair in pairs:
        assert pair.earlier_doc_id <= pair.doc_id
        assert set(texts[pair.doc_id].split()) & set(texts[pair.earlier_doc_id].split())
        duplicate_counts[pair.doc_id] += pair.hashes
    assert duplicate_counts == Counter(
        {
            doc_id: 40 - len(words)
            for doc_id, words in reference_dedup_words(texts, 1).items()
        }
    )
