"""Tests for quality filtering: metrics against a Python reference, and verdicts against labels."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)
from wakeline.llm.queries import quality_verdicts
from wakeline.llm.quality import (
    fit_reference_profiles,
    jensen_shannon_distance,
    with_quality_metrics,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        *(len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or "")),
        *(
            len(lines) - len(set(lines)),
            n_repeated,
            len(words) < 50 or 2 * n_repeated > len(words),
        ),
    )


@pytest.fixture(scope="module")
def references(spark):
    rng = Random(1)
    rows = [(0, prose(rng, 300, lang), lang) for lang in list(LANGUAGES) * 20]
    return fit_reference_profiles(
        make_documents_df(spark, [*rows, (0, prose(rng, 300), "rare")])
    )


def test_base_counts_match_reference_on_edge_cases(spark):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, n, "zh") for n in (49, 50, 60_000))]
    texts += ["".join(rng.choices("ab<é \n", k=400)) for _ in range(20)]
    texts += [" ".join([*map(str, range(100 - n)), *"x" * n]) for n in (50, 51)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts * 2]),
        "kept",
        "n_words",
    )
    result = with_quality_metrics(docs).collect()
    assert Counter(row.text for row in result) == Counter(texts * 2)
    for row in result:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_base_counts(
            row.text
        )
        assert not (row.base_failed and row.kept)


def test_reference_profiles_rank_stopwords_highest(references):
    rows = references.collect()
    assert sorted(row.lang for row in rows) == sorted(LANGUAGES)
    for row in rows:
        frequencies, (_, stopwords) = row.words, LANGUAGES[row.lang]
        assert set(sorted(frequencies, key=frequencies.get)[-5:]) == set(
            stopwords.split()
        )


def test_keeps_only_good_text_with_or_without_language_label(spark, references):
    rng = Random(2)
    text = prose(rng, 200, "lo")
    # Synthetic texts that are deliberately corrupted but still pass the base rules.
    bad_texts = [text.upper(), text.replace(" ", "| "), text.replace(" ", "### ")]
    bad_texts += [" ".join(word for word in text.split() if len(word) > 3)]
    bad_texts += [" ".join(map(str, range(99)))]
    good_texts = [prose(rng, n_words, "lo") for n_words in (50, 80, 200, 5_000) * 5]
    rows = [
        (0, text, lang)
        for text in bad_texts + good_texts
        for lang in ("lo", None, "unheard of")
    ]
    for row in with_quality_metrics(
        make_documents_df(spark, rows), references=references
    ).collect():
        assert not row.base_failed and row.kept == (row.text in good_texts)


def test_rare_language_metrics_are_independent_of_corpus_size(spark):
    rng = Random(3)
    rare_df = make_documents_df(
        spark, [(n, prose(rng, 300, "zh"), "zh") for n in range(5)]
    )
    common_df = make_documents_df(spark, [(9, prose(rng, 50), "ka")])
    large_df = rare_df.union(spark.range(60_000).crossJoin(common_df).drop("id"))
    small_result, large_result = (
        sorted(with_quality_metrics(docs).filter("lang = 'zh'").collect())
        for docs in (rare_df, large_df)
    )
    assert [row.kept for row in large_result] == [True] * 5
    assert large_result == small_result


def test_finds_nearest_of_many_profiles_without_broadcast(spark, nothing_is_small):
    rng = Random(4)
    # Synthetic data: 150 languages with distinct vocabularies, plus one containing only numbers.
    texts = [
        " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(60))
        for _ in range(150)
    ]
    texts += [" ".join(map(str, range(60)))]
    labelled = [(n, text, f"l{n}") for n, text in enumerate(texts)]
    references = fit_reference_profiles(make_documents_df(spark, labelled * 5))
    assert references.count() == len(texts)

    rows = labelled + [
        (n, text, lang) for n, text, _ in labelled for lang in (None, None, "new")
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "doc", "bundle", "digest", "verdict"
    )
    result = with_quality_metrics(docs, references=references).collect()
    assert Counter(row[:3] for row in result) == Counter(rows)
    for row in result:
        assert row.kept and row.word_distance == pytest.approx(0, abs=1e-6)
        assert {row.doc, row.bundle, row.digest, row.verdict, row["a.b"]} == {"clash"}


def test_short_keyword_list_is_rejected_on_word_distribution_alone(spark):
    rng = Random(6)

    def make_word():
        return "".join(rng.choices("aeiklmnost", k=6))

    def make_text(length, stopword_ratio):
        return " ".join(
            rng.choice(stopwords) if rng.random() < stopword_ratio else make_word()
            for _ in range(length)
        )

    # Synthetic data: a language whose 32 stopwords make up 23% of its text, one heavily duplicated
    # document, and symbol-free keyword lists containing either no stopwords or just one.
    stopwords = [make_word() for _ in range(32)]
    good_rows = [(n, make_text(rng.randint(50, 200), 0.23), "ka") for n in range(1_000)]
    duplicate_rows = [(1_000, make_text(80, 0.4), "ka")] * 1_000
    keyword_texts = [
        make_text(80, 0),
        make_text(50, 0),
        f" {stopwords[0]} ".join(make_text(15, 0) for _ in range(8)),
    ]
    keyword_rows = [(-1, text, lang) for text in keyword_texts for lang in ("ka", None)]
    result = with_quality_metrics(
        make_documents_df(spark, good_rows + duplicate_rows + keyword_rows)
    ).collect()
    keyword_results = [row for row in result if row.doc_id == -1]
    assert all(
        not row.base_failed and row.character_distance < 0.05 for row in keyword_results
    )
    assert [row.kept for row in keyword_results] == [False] * len(keyword_rows)
    assert sum(row.kept for row in result if 0 <= row.doc_id < 1_000) >= 995


def test_falls_back_to_base_rules_without_reference_profiles(spark):
    docs = make_documents_df(
        spark, [(0, prose(Random(5), 60), "ka"), (1, "too short"), (2, None)]
    )
    result = with_quality_metrics(docs).select(
        "doc_id", "kept", "character_distance", "word_distance"
    )
    assert sorted(result.collect()) == [
        (0, True, 0, 0),
        (1, False, 0, 0),
        (2, False, 0, 0),
    ]


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 7], [3, 3]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_quality_verdicts_match_labels(spark, sample):
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    verdicts_df = (
        quality_verdicts(spark, sample).filter("NOT base_failed").join(labels, "doc_id")
    )
    keep_rates = dict(
        verdicts_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
