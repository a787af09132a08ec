"""Tests for sequence packing: lossless round trip of token IDs, and sequence layout."""

import os
from collections import Counter
from itertools import groupby, pairwise
from operator import attrgetter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.building import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from wakeline.llm.packing import assemble_sequences, pack

TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|>THEIRS 's ́",
    prose(Random(0), 9_000, "lo"),
]
TEXTS += [prose(Random(n), int(Random(n).lognormvariate(4, 1.3))) for n in range(300)]
# Characters that change under normalisation, mixed with combining marks and contractions.
FRAGMENTS = [
    *"aSÉßÿàíİΣ\u0958\u0301.,'!<|  \n\xa01",
    "'s",
    "'LL",
    "<|ENDOFTEXT|>",
    "<|endoftext|>",
]
FUZZ_TEXTS = ["".join(Random(n).choices(FRAGMENTS, k=2_000)) for n in range(20)]


def group_rows(rows, group_key, sort_key):
    sorted_rows = sorted(rows, key=attrgetter(group_key, sort_key))
    return {
        key: list(group) for key, group in groupby(sorted_rows, attrgetter(group_key))
    }


@pytest.fixture(scope="module")
def packed(spark):
    return pack(make_documents_df(spark, enumerate(TEXTS)), step_tokens=8_192)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_reconstruct_tokenized_documents(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = TEXTS + FUZZ_TEXTS
    pieces = pack(
        make_documents_df(spark, enumerate(texts)),
        tokenizer_file=path,
        pool_bytes=100_000,
    )
    by_document = group_rows(pieces.collect(), "doc_id", "start")
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ids = []
        for piece in by_document[doc_id]:
            assert (piece.start, piece.doc_tokens) == (len(ids), len(expected))
            assert len(piece.ids) == 4 * piece.length > 0
            ids += np.frombuffer(piece.ids, "<u4").tolist()
        assert ids == expected


def test_sequences_are_contiguous_and_full(packed):
    pieces_by_sequence = group_rows(packed.collect(), "sequence_id", "offset")
    assembled = assemble_sequences(packed).collect()
    for sequence in assembled:
        pieces = pieces_by_sequence[sequence.sequence_id]
        assert [piece.offset for piece in pieces] == [
            0,
            *np.cumsum(sequence.lengths)[:-1],
        ]
        assert sequence.ids == b"".join(piece.ids for piece in pieces)
        assert sequence.tier == 512 or pieces[0].length > sequence.tier / 2
    padding = sorted(sequence.tier - sum(sequence.lengths) for sequence in assembled)
    assert set(padding[:-1]) == {0}
    assert {sequence.tier for sequence in assembled} == {512, 1024, 2048, 4096}


def test_steps_have_single_tier_and_are_ordered_by_cost(packed):
    steps = group_rows(assemble_sequences(packed).collect(), "step_id", "tier").values()
    costs = [
        sorted((s.tier, sum(n * n for n in s.lengths)) for s in step) for step in steps
    ]
    assert all(step[0].tier == step[-1].tier <= 8_192 / len(step) for step in steps)
    assert sum(step[0].tier * len(step) < 8_192 for step in steps) <= 4
    assert all(step[-1] <= next_step[0] for step, next_step in pairwise(costs))


def test_packing_is_independent_of_row_order(spark, packed):
    reversed_df = make_documents_df(spark, list(enumerate(TEXTS))[::-1]).repartition(5)
    assert collect_sorted(pack(reversed_df, step_tokens=8_192)) == collect_sorted(
        packed
    )


def test_null_and_duplicate_ids_are_packed_as_separate_documents(spark):
    rows = [(None, "a"), (None, None), *[(1, "a b")] * 1_200]
    pieces = pack(
        with_conflicting_columns(make_documents_df(spark, rows), "pool", "ids"),
        pool_bytes=1_000,
    ).collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {None: 3, 1: 3_600}
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
