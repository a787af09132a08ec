"""Tests for source mixing: targets against a reference implementation, and sampling invariants."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tests.building import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)
from wakeline.llm import mixing

# Number of documents per source, with sources sorted by code point.
SOURCE_DOC_COUNTS = {"": 2, "B": 150, "a": 40, "b": 12, "é": 60, None: 25}
ROWS = [
    (name, prose(Random(n), 7 * n % 90))
    for name in SOURCE_DOC_COUNTS
    for n in range(SOURCE_DOC_COUNTS[name])
]
ROWS += [
    *(("b", text) for text in EDGE_CASE_TEXTS),
    ("B", prose(Random(0), 9_000)),
    ("blank", ""),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(doc_id, text, "ka", source) for doc_id, (source, text) in enumerate(ROWS)]
    rows += [rows[5], (None, "no id", "ka", "a")]
    return with_conflicting_columns(
        make_documents_df(spark, rows), "size", "stream", "epoch", "_parts"
    )


@pytest.fixture(scope="module")
def sizes(docs):
    return mixing.document_sizes(docs)


@pytest.fixture(scope="module")
def targets(sizes):
    return mixing.source_targets(sizes, mixing.cyclic_weights(sizes, (5, 2, 1)))


@pytest.fixture(scope="module")
def pieces(sizes, targets):
    return mixing.build_mixture(sizes, targets, block_words=16, shard_blocks=200)


def test_targets_redistribute_excess_from_capped_sources(targets):
    totals = Counter()
    for source, text in ROWS:
        totals[source] += len(split_words(text))
    sources = sorted(totals, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, [5, 2, 1] * 3)), {}
    while True:
        scale = (1.5 * totals.total() - sum(capped.values())) / sum(weights.values())
        over_cap = {
            s: 2 * totals[s] for s, w in weights.items() if w * scale > 2 * totals[s]
        }
        if not over_cap:
            break
        capped, weights = capped | over_cap, {
            s: w for s, w in weights.items() if s not in over_cap
        }
    expected = capped | {source: weight * scale for source, weight in weights.items()}
    assert {row.source: row.target for row in targets.collect()} == pytest.approx(
        expected
    )


def test_targets_are_capped_and_zero_for_unweighted_sources(spark, sizes):
    weights = make_df(spark, [("a", 1.0)], "source string, weight double")
    for row in mixing.source_targets(sizes, weights).collect():
        assert row.target == (2 * row.source_size if row.source == "a" else 0)


def test_sampling_meets_targets_without_replacement_per_epoch(targets, pieces):
    sampled = defaultdict(list)
    for piece in pieces.collect():
        assert (
            0
            <= piece.start
            < piece.start + piece.length
            <= len(split_words(ROWS[piece.doc_id][1]))
        )
        positions = range(piece.start, piece.start + piece.length)
        sampled[piece.source, piece.epoch] += [(piece.doc_id, pos) for pos in positions]
    assert all(
        len(set(positions)) == len(positions) and key[1] < 2
        for key, positions in sampled.items()
    )
    for source, size, target in targets.collect():
        assert len(sampled[source, 0]) == pytest.approx(min(target, size), abs=0.5)
        assert len(sampled[source, 1]) == pytest.approx(max(target - size, 0), abs=0.5)


def test_shards_preserve_source_proportions(pieces):
    slots = pieces.groupBy("shard", "slot", "source").sum("length").collect()
    assert (
        len({row[:2] for row in slots}) == len(slots)
        and max(row[3] for row in slots) == 16
    )
    overall_share = sum(row.source == "B" for row in slots) / len(slots)
    for shard, n_blocks in Counter(row.shard for row in slots).items():
        n_b_blocks = sum(row.source == "B" and row.shard == shard for row in slots)
        assert 170 < n_blocks < 220 and n_b_blocks / n_blocks == pytest.approx(
            overall_share, abs=0.15
        )


def test_mixture_is_deterministic_and_uses_no_python_udfs(
    sizes, targets, pieces, nothing_is_small
):
    rerun_df = mixing.build_mixture(
        sizes.repartition(5), targets, block_words=16, shard_blocks=200
    )
    assert collect_sorted(rerun_df) == collect_sorted(pieces)
    assert "Python" not in rerun_df._jdf.queryExecution().executedPlan().toString()


def test_mixed_documents_contain_sampled_words(docs, pieces):
    expected = defaultdict(list)
    for doc_id, epoch, start, length in collect_sorted(
        pieces, "doc_id", "epoch", "start", "length"
    ):
        expected[doc_id, epoch] += split_words(ROWS[doc_id][1])[start : start + length]
    mixed = mixing.mixed_documents(docs, pieces, ["lang"]).collect()
    assert {(row.doc_id, row.epoch): split_words(row.text) for row in mixed} == expected
    complete_docs = [
        row
        for row in mixed
        if split_words(row.text) == split_words(ROWS[row.doc_id][1])
    ]
    assert complete_docs and all(
        row.text == ROWS[row.doc_id][1] for row in complete_docs
    )


@pytest.mark.parametrize("size", [1, 2, 97, 1_000])
def test_permutation_is_bijective_with_few_fixed_points(spark, size):
    permuted = (
        spark.range(size)
        .selectExpr(mixing.permutation_sql("id", str(size), "7"))
        .collect()
    )
    assert sorted(value for (value,) in permuted) == list(range(size))
    assert sum(value == index for index, (value,) in enumerate(permuted)) < 6
