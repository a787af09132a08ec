"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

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
from wakeline.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    count_links,
    near_duplicate_groups,
    find_similar_pairs,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_links(shingle_sets, threshold_percent):
    pairs = combinations(sorted(shingle_sets), 2)
    candidates = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    )
    return [
        link
        for link in candidates
        if link[2] and 100 * link[2] >= threshold_percent * link[3]
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    base_text, chained_text, long_text = (
        prose(rng, 90),
        prose(rng, 90),
        prose(rng, 20_000),
    )
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two Three four",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 400),
    ]
    corpus += [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(150)
    ]
    corpus += [
        chained_text := apply_random_edits(rng, chained_text, 2) for _ in range(25)
    ]
    # Threshold boundary: the first 75 of 100 shingles match the full text; the last 74 do not.
    words = [f"w{i}" for i in range(104)]
    corpus += [" ".join(part) for part in (words, words[:79], words[26:])]
    corpus += [f"{base_text} {prose(rng, 60)}" for _ in range(20)]
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(corpus)), corpus))


def test_groups_match_connected_components(spark, texts):
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b, _, _ in brute_force_links(shingle_sets, 75):
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in sorted(texts)
    ]
    assert (
        collect_sorted(near_duplicate_groups(make_documents_df(spark, texts.items())))
        == expected
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, texts, nothing_is_small
):
    config = JaccardConfig(width=3, percent=80, fragments=3, tile=16)
    links, members = find_similar_pairs(make_documents_df(spark, texts.items()), config)
    shingle_sets = {
        doc_id: shingles(text, 3)
        for doc_id, text in sorted(texts.items(), reverse=True)
    }
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in shingle_sets.items()
        if shingle_set
    }
    assert collect_sorted(members, "doc_id", "representative_id") == [
        (doc_id, min_id_by_set.get(shingle_sets[doc_id], doc_id))
        for doc_id in sorted(texts)
    ]
    assert collect_sorted(links) == brute_force_links(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, 80
    )
    degrees = Counter(
        doc_id for link in brute_force_links(shingle_sets, 80) for doc_id in link[:2]
    )
    assert collect_sorted(count_links(links, members)) == [
        (doc_id, degrees[doc_id]) for doc_id in sorted(texts)
    ]


def test_deduplication_handles_null_ids_repeated_ids_and_column_conflicts(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, None),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "size", "component_id", "shared"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id") == [(None,), (1,), (1,), (3,), (4,)]
