"""Pack documents into training sequences of several context sizes.

Short documents do not benefit from a long context window, so each is assigned to the smallest tier
that fits it. Tiers are packed longest first, and leftover space is filled from shorter tiers.
Sequences in the same tier with similar attention cost are then grouped into a training step to
balance load across devices (Yao et al., "Hierarchical Balance Packing", 2025).

Documents are hash-partitioned into pools of bounded size, which are packed independently.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.llm.tables import total_bytes
from wakeline.llm.tokens import ID_TYPE, tokenize

_INTEGER_COLUMNS = (
    *("doc_id", "start", "length", "doc_tokens"),
    *("sequence_id", "offset", "tier", "step_id"),
)
_SCHEMA = pa.schema(dict.fromkeys(_INTEGER_COLUMNS, pa.int64()) | {"ids": pa.binary()})
_IDS_PER_POOL = 1 << 32
_PIECES_PER_BATCH = 256


class _Piece(NamedTuple):
    """A slice of ``length`` token ids from pool row ``row``, starting at offset ``skipped``."""

    length: int
    row: int
    skipped: int = 0


class _Sequence(NamedTuple):
    tier: int
    attention_cost: int
    pieces: list[_Piece]


def pack(
    docs: DataFrame,
    tiers: Sequence[int] = (512, 1024, 2048, 4096),
    step_tokens: int = 32_768,
    end_id: int = 2,
    tokenizer_file: str | None = None,
    pool_bytes: int = 1 << 23,
) -> DataFrame:
    """Tokenize ``text`` and assign each token to exactly one piece of one sequence.

    Each output row is a piece: ``length`` token ``ids`` beginning at token ``start`` of ``doc_id``,
    which has ``doc_tokens`` tokens in total. The piece is located at ``offset`` in ``sequence_id``.
    Each sequence has context size ``tier`` and belongs to ``step_id``, a group of same-tier
    sequences totalling up to ``step_tokens``. All sequences are completely filled, except at most
    one per ``pool_bytes`` of text.

    A document is split only if it exceeds the longest tier, or to fill space where no whole piece
    fits. Null or empty text yields only ``end_id``. Each input row is a separate document, even if
    its id is null or duplicated (e.g. after mixing). Ties are broken by id, and other columns are
    ignored.
    """
    tiers = sorted(tiers)

    def pack_pool(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py() * _IDS_PER_POOL
        while pool_rows := _read_pool_rows(batches, 8 * pool_bytes):
            steps = _group_into_steps(
                _pack_best_fit([row["length"] for row in pool_rows], tiers), step_tokens
            )
            piece_rows = _iter_piece_rows(pool_rows, steps, next_id)
            while batch_rows := list(islice(piece_rows, _PIECES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows, _SCHEMA)
            next_id += sum(map(len, steps))

    num_pools = max(math.ceil(total_bytes(docs, "text") / pool_bytes), 1)
    pieces = tokenize(docs, tiers[-1], end_id, tokenizer_file)
    pooled_pieces = pieces.withColumn(
        "pool", expr(f"pmod(xxhash64(doc_id, start, ids), {num_pools})")
    )
    schema = ", ".join([*(f"{name} long" for name in _INTEGER_COLUMNS), "ids binary"])
    return pooled_pieces.groupBy("pool").applyInArrow(pack_pool, schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and piece ``lengths`` for attention masking."""
    grouped = pieces.groupBy("step_id", "tier", "sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces")
    )
    return grouped.selectExpr(
        *("step_id", "tier", "sequence_id", "pieces.length AS lengths"),
        "aggregate(pieces.ids, binary(''), (head, tail) -> concat(head, tail)) AS ids",
    )


def _read_pool_rows(batches: Iterator[pa.RecordBatch], byte_budget: int) -> list[dict]:
    """Read up to about ``byte_budget`` bytes of a pool's rows and sort them deterministically.

    The limit bounds memory use when a pool is skewed by many identical rows.
    """
    rows = []
    while byte_budget > 0 and (batch := next(batches, None)) is not None:
        rows += batch.to_pylist()
        byte_budget -= batch.nbytes
    return sorted(
        rows, key=lambda r: (r["doc_id"] is None, r["doc_id"], r["start"], r["ids"])
    )


def _pack_best_fit(lengths: list[int], tiers: list[int]) -> list[_Sequence]:
    """Start each sequence with the longest pending piece, then fill its tier size by best fit."""
    pending = sorted(
        _Piece(length, row_index) for row_index, length in enumerate(lengths)
    )
    sequences = []
    while pending:
        tier = remaining = tiers[bisect_left(tiers, pending[-1].length)]
        pieces = []
        while remaining and pending:
            num_fitting = bisect_right(pending, remaining, key=attrgetter("length"))
            piece = pending.pop(max(num_fitting - 1, 0))
            if piece.length > remaining:
                insort(
                    pending,
                    _Piece(
                        piece.length - remaining, piece.row, piece.skipped + remaining
                    ),
                )
                piece = piece._replace(length=remaining)
            pieces.append(piece)
            remaining -= piece.length
        sequences.append(
            _Sequence(tier, sum(piece.length**2 for piece in pieces), pieces)
        )
    return sequences


def _group_into_steps(
    sequences: list[_Sequence], step_tokens: int
) -> list[list[_Sequence]]:
    """Group sequences with the same tier and similar attention cost into training steps."""
    steps = []
    for tier, group in groupby(sorted(sequences), attrgetter("tier")):
        tier_sequences, step_size = list(group), max(step_tokens // tier, 1)
        steps += [
            tier_sequences[i : i + step_size]
            for i in range(0, len(tier_sequences), step_size)
        ]
    return steps


def _iter_piece_rows(
    pool_rows: list[dict], steps: list[list[_Sequence]], sequence_id: int
) -> Iterator[dict]:
    """Yield one output row per packed piece. A step's id is the id of its first sequence."""
    bytes_per_token = ID_TYPE.itemsize
    for step in steps:
        step_id = sequence_id
        for tier, _, pieces in step:
            placement = {
                "sequence_id": sequence_id,
                "offset": 0,
                "tier": tier,
                "step_id": step_id,
            }
            for length, row_index, token_offset in pieces:
                pool_row = pool_rows[row_index]
                ids = pool_row["ids"][
                    token_offset
                    * bytes_per_token : (token_offset + length)
                    * bytes_per_token
                ]
                piece_fields = {
                    "start": pool_row["start"] + token_offset,
                    "length": length,
                    "ids": ids,
                }
                yield pool_row | piece_fields | placement
                placement["offset"] += length
            sequence_id += 1
