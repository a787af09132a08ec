"""Tests for similarity digests, using a sliding-window reference implementation and edited texts."""

import base64
import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from wakeline.llm import fingerprints
from wakeline.llm.arrays import hash_spans
from wakeline.llm.fingerprints import (
    Digester,
    fingerprint_similarity,
    with_fingerprints,
)

TEXTS = [*EDGE_CASE_TEXTS, *(prose(Random(n), n, "lo") for n in (3, 10, 40, 1_500))]


def get_byte_windows(text):
    data = (text or "").encode().ljust(16, b"\0")
    return [data[offset : offset + 16] for offset in range(len(data) - 15)]


def entropy_class(window):
    return sum(round(16 * n * math.log2(n)) for n in Counter(window).values())


def reference_digest(text, ranks):
    windows = get_byte_windows(text)
    ranked_offsets = [
        (ranks[entropy_class(window)], offset) for offset, window in enumerate(windows)
    ]
    votes = Counter(
        min(ranked_offsets[max(start, 0) : start + 32])[1]
        for start in range(-31, len(ranked_offsets))
    )
    features = list(
        dict.fromkeys(windows[offset] for offset in sorted(votes) if votes[offset] >= 8)
    )
    bloom_filters = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for index, feature in enumerate(features):
        (feature_hash,) = hash_spans(
            np.frombuffer(feature, np.uint8), np.array([0]), np.array([16])
        )
        bloom_filters[
            index // 160, [int(feature_hash) >> 11 * i & 2047 for i in range(5)]
        ] = True
    return base64.b64encode(np.packbits(bloom_filters)).decode()


@pytest.fixture(scope="module")
def digester(spark):
    return Digester.fit(make_documents_df(spark, enumerate(TEXTS)))


def test_rarer_entropy_classes_rank_first(digester):
    counts = Counter(
        entropy_class(window) for text in TEXTS for window in get_byte_windows(text)
    )
    informative_classes = sorted(
        (class_id for class_id in counts if class_id < 768),
        key=digester.ranks.__getitem__,
    )
    assert [counts[class_id] for class_id in informative_classes] == sorted(
        counts[class_id] for class_id in informative_classes
    )


def test_fingerprint_matches_reference_for_each_row(spark, digester):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in TEXTS * 2]), "fingerprint"
    )
    result = with_fingerprints(docs, digester).collect()
    assert len(result) == 2 * len(TEXTS)
    assert all(
        row.fingerprint == reference_digest(row.text, digester.ranks) for row in result
    )


def test_chunking_long_text_does_not_change_digest(digester, monkeypatch):
    monkeypatch.setattr(fingerprints, "_STRETCH_BYTES", 97)
    digests = digester._digests(pa.array(TEXTS)).to_pylist()
    assert digests == [reference_digest(text, digester.ranks) for text in TEXTS]


@pytest.mark.parametrize("words", [60, 600, 40_000])
def test_similarity_increases_with_text_overlap(spark, digester, words):
    rng = Random(words)
    text = prose(rng, words)
    unrelated_text = prose(rng, words)
    midpoint = len(text) // 2
    variants = [
        text,
        apply_random_edits(rng, text, words // 50),
        text[:midpoint] + unrelated_text[midpoint:],
        unrelated_text,
    ]
    pairs = make_df(
        spark, [(text, variant) for variant in variants], "a string, b string"
    )
    a, b = (digester.fingerprint(col(name)) for name in "ab")
    scores = pairs.select(
        fingerprint_similarity(a, b),
        fingerprint_similarity(b, a),
        fingerprint_similarity(a, lit(None)),
    ).collect()
    forward, backward, null_scores = zip(*scores)
    assert (
        forward[0] == 1 and forward[1] > 0.7 > forward[2] > 0.3 > 0.2 > forward[3] >= 0
    )
    assert backward == pytest.approx(forward) and set(null_scores) == {None}
    direct_scores = pairs.select(
        digester.compare(col("a"), col("b")).likenesses[0]
    ).collect()
    assert direct_scores == list(zip(forward))
