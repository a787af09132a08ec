"""Find document blocks that contain a hash already seen earlier in the corpus.

There is one hash per word and most are unique, so shuffling one row per hash would be mostly
overhead. Hashes are instead shuffled as arrays, one per hash range (bucket). Each task first
deduplicates its hashes locally and emits only the earliest posting of each. This avoids skew: a
passage shared by a third of all documents costs no more to shuffle than any other.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wakeline.llm.arrays import map_batches, find_duplicate_indices, split_batches
from wakeline.llm.tables import total_bytes

# Maps texts to three arrays of equal length: hashes, and the row and block index of each hash.
Hasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

PAIR_COLUMNS = ["doc_id", "block", "earlier_doc_id", "earlier_block"]

_BYTES_PER_WORD = 6
_CHUNKS_PER_RANGE = 4
# Cap on shuffle partitions. With more buckets than this, each task processes several sequentially.
_MAX_TASKS = 1 << 18
_POSTING_COLUMNS = ["hash", "doc_id", "block"]
_DUPLICATE_SCHEMA = (
    "doc_id bigint, block int, earlier_doc_id bigint, earlier_block int, hashes bigint"
)
_BUCKET_SCHEMA = (
    "bucket bigint, hash array<bigint>, doc_id array<bigint>, block array<int>, "
    f"repeats array<struct<{_DUPLICATE_SCHEMA}>>"
)


def find_earlier_occurrences(
    docs: DataFrame,
    hasher: Hasher,
    chunk_hashes: int = 1 << 18,
    bits_per_shuffle: int = 13,
) -> DataFrame:
    """Pair each occurrence of a hash after the first with one earlier occurrence.

    Occurrences are identified and ordered by ``doc_id`` and ``block``. A block that contains a hash
    twice can be paired with itself. Returns ``PAIR_COLUMNS`` and the number of ``hashes`` for each
    pair. ``docs`` must have one row per ID.

    Each task buffers ``chunk_hashes`` hashes at a time, or a few times that in the final stage. A
    shuffle splits them into at most ``2 ** bits_per_shuffle`` buckets to keep the arrays long.
    Larger corpora use additional shuffles to subdivide the buckets.
    """
    estimated_words = total_bytes(docs, "text") // _BYTES_PER_WORD
    total_bits = max(
        (estimated_words // (_CHUNKS_PER_RANGE * chunk_hashes)).bit_length(), 1
    )
    n_shuffles = math.ceil(total_bits / bits_per_shuffle)
    stage_bits = [
        math.ceil(total_bits * (stage + 1) / n_shuffles) for stage in range(n_shuffles)
    ]

    def build_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = (_build_postings(batch, hasher) for batch in split_batches(batches))
        for chunk in _chunk_batches(postings, chunk_hashes, len):
            yield _pack_buckets(*_deduplicate_postings(chunk), stage_bits[0])

    def split_buckets(
        batches: Iterator[pa.RecordBatch], bits: int
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(
            batches, chunk_hashes, lambda batch: len(batch["hash"].flatten())
        ):
            yield _pack_buckets(*_merge_buckets(chunk), bits)

    def extract_duplicates(bucket_rows: pa.Table) -> pa.Table:
        return _merge_buckets(bucket_rows)[1]

    # Task output depends on input row order, so sort to keep retries deterministic.
    sorted_rows = docs.select("doc_id", "text").sortWithinPartitions("doc_id")
    bucket_rows = map_batches(sorted_rows, build_buckets, _BUCKET_SCHEMA)
    for coarse_bits, fine_bits in pairwise(stage_bits):
        sort_keys = (col(name)[0] for name in _POSTING_COLUMNS)
        sorted_rows = _repartition_by_bucket(
            bucket_rows, coarse_bits
        ).sortWithinPartitions("bucket", *sort_keys)
        bucket_rows = map_batches(
            sorted_rows, partial(split_buckets, bits=fine_bits), _BUCKET_SCHEMA
        )
    by_bucket = _repartition_by_bucket(bucket_rows, total_bits).groupBy("bucket")
    return (
        by_bucket.applyInArrow(extract_duplicates, _DUPLICATE_SCHEMA)
        .groupBy(*PAIR_COLUMNS)
        .agg(expr("sum(hashes) AS hashes"))
    )


def _repartition_by_bucket(bucket_rows: DataFrame, bits: int) -> DataFrame:
    return bucket_rows.repartition(min(1 << bits, _MAX_TASKS), "bucket")


def _build_postings(batch: pa.RecordBatch, hasher: Hasher) -> pa.RecordBatch:
    hashes, rows, blocks = hasher(batch["text"])
    columns = [
        hashes.view(np.int64),
        batch["doc_id"].take(rows),
        blocks.astype(np.int32),
    ]
    return pa.record_batch(columns, _POSTING_COLUMNS)


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int, size_fn: Callable
) -> Iterator[pa.Table]:
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch) + 1
        if buffered_size >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _deduplicate_postings(postings: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the earliest posting of each hash, and a duplicate pair for every other posting."""
    hashes, doc_ids, blocks = (postings[name].to_numpy() for name in _POSTING_COLUMNS)
    dup_idx = find_duplicate_indices(hashes)
    dup_idx = dup_idx[np.lexsort((blocks[dup_idx], doc_ids[dup_idx], hashes[dup_idx]))]
    earliest_idx = dup_idx[np.searchsorted(hashes[dup_idx], hashes[dup_idx])]
    later_idx = dup_idx[dup_idx != earliest_idx]
    earliest_idx = earliest_idx[dup_idx != earliest_idx]
    is_first = np.ones(len(hashes), bool)
    is_first[later_idx] = False
    pairs = [
        doc_ids[later_idx],
        blocks[later_idx],
        doc_ids[earliest_idx],
        blocks[earliest_idx],
    ]
    return postings.filter(is_first), pa.table(
        [*pairs, np.ones_like(later_idx)], [*PAIR_COLUMNS, "hashes"]
    )


def _merge_buckets(bucket_rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    *columns, prior_duplicates = (
        bucket_rows[name].combine_chunks().flatten()
        for name in [*_POSTING_COLUMNS, "repeats"]
    )
    first_postings, duplicates = _deduplicate_postings(
        pa.table(columns, _POSTING_COLUMNS)
    )
    return first_postings, pa.concat_tables(
        [duplicates, pa.table(prior_duplicates.flatten(), schema=duplicates.schema)]
    )


def _pack_buckets(
    first_postings: pa.Table, duplicates: pa.Table, bits: int
) -> pa.RecordBatch:
    """Build one row per bucket, with its postings and an even share of the duplicate pairs."""
    pair_counts = duplicates.group_by(PAIR_COLUMNS, use_threads=False).aggregate(
        [("hashes", "sum")]
    )
    duplicates = pair_counts.select([*PAIR_COLUMNS, "hashes_sum"]).rename_columns(
        duplicates.column_names
    )
    bucket_ids = (
        first_postings["hash"].to_numpy().view(np.uint64) >> (64 - bits)
    ).astype(np.min_scalar_type((1 << bits) - 1))
    sort_order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[sort_order].astype(np.int64)
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    posting_offsets = np.append(bucket_starts, len(sort_order))
    duplicate_offsets = np.linspace(0, len(duplicates), len(posting_offsets)).astype(
        np.int64
    )
    return pa.record_batch(
        [
            bucket_ids[bucket_starts],
            *(
                pa.ListArray.from_arrays(posting_offsets, column.to_numpy()[sort_order])
                for column in first_postings
            ),
            pa.ListArray.from_arrays(duplicate_offsets, _to_struct_array(duplicates)),
        ],
        ["bucket", *_POSTING_COLUMNS, "repeats"],
    )


def _to_struct_array(table: pa.Table) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [column.to_numpy() for column in table], table.column_names
    )
