"""Exact substring deduplication using relative Lempel-Ziv (RLZ) parsing.

The corpus is split into blocks of words and serves as its own reference. Each block is parsed
greedily against indexed reference blocks, and factors of at least ``min_words`` words are duplicate
spans (Kuruppu, Puglisi and Zobel, SPIRE 2010). A reference block can only yield such a factor if it
shares a window of that length, and one reference per shared window is enough. A corpus-wide index
of window hashes therefore pairs each block with only the few references it needs.

Hashes only generate candidates. Every factor is verified word by word, so hash collisions never
cause unique text to be removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract_all

from wakeline.functions import pushdown_barrier
from wakeline.llm.arrays import (
    TokenizedBatch,
    hash_windows,
    map_batches,
    mix64,
    split_batches,
)
from wakeline.llm.repeats import PAIR_COLUMNS, find_earlier_occurrences
from wakeline.llm.tables import WORD_PATTERN, lean_scratch, deduplicate_by_id
from wakeline.operators.distribution import broadcast_if_small
from wakeline.storage.workspace import materialize

_SPAN_COLUMNS = ["doc_id", "start", "length", "source_doc_id", "source_start"]


def find_duplicate_spans(
    docs: DataFrame, min_words: int = 20, block_words: int = 256
) -> DataFrame:
    """Find spans of at least ``min_words`` words that also occur earlier in the corpus.

    An occurrence is earlier if it is in a document with a smaller ID, or starts at a lower offset
    in the same document. In each output row, the ``length`` words at word offset ``start`` of
    ``doc_id`` match those at ``source_start`` of ``source_doc_id``. Spans can overlap, and together
    they cover every repeated window.

    Null, empty and short texts produce no spans. Long texts are parsed in blocks across multiple
    tasks. Rows with a null ID are dropped, and the rest are deduplicated by ID.
    """
    return _compute_spans(
        deduplicate_by_id(docs, "doc_id", "text"), min_words, block_words
    )


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 20, block_words: int = 256
) -> DataFrame:
    """Remove duplicate spans and return ``doc_id``, ``text``, ``n_words`` and ``n_removed``.

    The first occurrence of each passage is kept. Words are removed with their trailing whitespace,
    and all other whitespace is preserved. Null text becomes an empty string, and other columns are
    dropped. Remaining edge cases are handled as in :func:`find_duplicate_spans`.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    grouped_spans = _compute_spans(docs, min_words, block_words).groupBy("doc_id")
    spans_per_doc = materialize(
        grouped_spans.agg(expr("collect_set(struct(start, length)) AS spans"))
    )
    docs_with_spans = docs.join(broadcast_if_small(spans_per_doc), "doc_id", "left")
    return map_batches(
        docs_with_spans,
        lambda batches: map(_remove_spans_from_batch, split_batches(batches)),
        "doc_id bigint, text string, n_words bigint, n_removed bigint",
    )


def _compute_spans(docs: DataFrame, min_words: int, block_words: int) -> DataFrame:
    def hash_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens = TokenizedBatch(texts)
        starts = tokens.window_starts(min_words)
        rows = tokens.rows[starts]
        blocks = (starts - tokens.firsts[rows]) // block_words
        return hash_windows(tokens.hashes(), min_words)[starts], rows, blocks

    factorize = partial(_factorize_pairs, min_words=min_words, block_words=block_words)
    with lean_scratch(docs.sparkSession) as scratch:
        candidate_pairs = scratch.materialize(
            find_earlier_occurrences(docs, hash_texts).select(*PAIR_COLUMNS)
        )
        block_keys = candidate_pairs.selectExpr(
            f"stack(2, {', '.join(PAIR_COLUMNS)}) AS (doc_id, block)"
        )
        required_blocks = block_keys.groupBy("doc_id").agg(
            expr("collect_set(block) AS blocks")
        )
        candidate_docs = docs.join(
            broadcast_if_small(scratch.materialize(required_blocks)), "doc_id"
        )
        blocks = scratch.materialize(
            _extract_block_texts(candidate_docs, min_words, block_words)
        )
        references = blocks.toDF("earlier_doc_id", "earlier_block", "reference")
        pairs = candidate_pairs.join(blocks, PAIR_COLUMNS[:2]).join(
            references, PAIR_COLUMNS[2:]
        )
        schema = ", ".join(f"{name} bigint" for name in _SPAN_COLUMNS)
        return materialize(
            map_batches(
                pairs, lambda batches: map(factorize, split_batches(batches)), schema
            )
        )


def _extract_block_texts(
    docs: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Extract the text of each block in ``blocks``, extended to the end of its last window."""
    words = pushdown_barrier(regexp_extract_all("text", lit(WORD_PATTERN), 0)).alias(
        "words"
    )
    block_text_sql = f"array_join(slice(words, b * {block_words} + 1, {block_words + min_words - 1}), ' ')"
    return docs.select("doc_id", "blocks", words).selectExpr(
        "doc_id",
        f"inline(transform(blocks, b -> named_struct('block', b, 'text', {block_text_sql})))",
    )


def _factorize_pairs(
    pairs: pa.RecordBatch, min_words: int, block_words: int
) -> pa.RecordBatch:
    """Parse each ``text`` against its ``reference`` and return factors of at least ``min_words``."""
    word_lists = pc.split_pattern(
        pa.concat_arrays([pairs["text"], pairs["reference"]]), " "
    )
    list_offsets = word_lists.offsets.to_pylist()
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    window_hashes = hash_windows(mix64(word_ids.astype(np.uint64)), min_words)

    def get_block(row: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = list_offsets[row : row + 2]
        return word_ids[start:end], window_hashes[start : end - min_words + 1]

    spans = []
    for row, pair in enumerate(
        zip(*(pairs[name].to_pylist() for name in PAIR_COLUMNS))
    ):
        doc_id, block_idx, source_doc_id, source_block_idx = pair
        offset = block_idx * block_words
        source_offset = source_block_idx * block_words
        factors = _find_greedy_factors(
            *get_block(row),
            *get_block(len(pairs) + row),
            min_words,
            pair[:2] == pair[2:],
        )
        for start, length, source_start in factors:
            spans.append(
                (
                    doc_id,
                    offset + start,
                    length,
                    source_doc_id,
                    source_offset + source_start,
                )
            )
    return pa.record_batch(
        list(np.array(spans, np.int64).reshape(-1, len(_SPAN_COLUMNS)).T), _SPAN_COLUMNS
    )


def _find_greedy_factors(
    target: np.ndarray,
    target_hashes: np.ndarray,
    reference: np.ndarray,
    reference_hashes: np.ndarray,
    min_words: int,
    is_self_reference: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, source_start)`` for each greedy factor of at least ``min_words``.

    The reference is indexed by its sorted window hashes. A standard parse resumes after each factor
    and misses matches that cross its end, so this one resumes at the first window that crosses it.
    """
    sort_order = np.argsort(reference_hashes, kind="stable")
    low, high = (
        reference_hashes.searchsorted(target_hashes, side, sort_order)
        for side in ("left", "right")
    )
    next_start = 0
    for start in np.flatnonzero(high - low > is_self_reference).tolist():
        if start >= next_start:
            candidates = sort_order[low[start] : high[start]]
            candidates = (
                candidates[candidates < start] if is_self_reference else candidates
            )
            length, source_start = _find_longest_match(
                target[start:], reference, candidates.tolist()
            )
            if length >= min_words:
                yield start, length, source_start
                next_start = start + length - min_words + 1


def _find_longest_match(
    suffix: np.ndarray, reference: np.ndarray, candidates: list[int]
) -> tuple[int, int]:
    best_length, best_start = 0, 0
    for start in candidates:
        max_length = min(len(suffix), len(reference) - start)
        if (
            max_length > best_length
            and reference[start + best_length] == suffix[best_length]
        ):
            mismatches = np.flatnonzero(
                suffix[:max_length] != reference[start : start + max_length]
            )
            length = int(mismatches[0]) if len(mismatches) else max_length
            if length > best_length:
                best_length, best_start = length, start
    return best_length, best_start


def _remove_spans_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = TokenizedBatch(batch["text"])
    spans = batch["spans"].flatten()
    rows = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0))
    start_word_idx = tokens.firsts[rows] + spans.field("start").to_numpy()
    end_offsets = np.append(tokens.starts, len(tokens.data))[
        start_word_idx + spans.field("length").to_numpy()
    ]

    coverage = np.zeros(len(tokens.data), np.int32)
    np.add.at(coverage, tokens.starts[start_word_idx], 1)
    np.add.at(coverage, np.minimum(end_offsets, tokens.bounds[rows + 1] - 1), -1)
    keep_mask = np.cumsum(coverage, out=coverage) == 0
    keep_mask[tokens.bounds[1:] - 1] = False

    byte_lengths = np.add.reduceat(keep_mask, tokens.bounds[:-1], dtype=np.int32)
    offsets = np.append(0, np.cumsum(byte_lengths)).astype(np.int32)
    buffers = pa.py_buffer(offsets), pa.py_buffer(tokens.data[keep_mask])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.StringArray.from_buffers(len(batch), *buffers),
            "n_words": tokens.counts,
            "n_removed": np.bincount(
                tokens.rows[~keep_mask[tokens.starts]], minlength=len(batch)
            ),
        }
    )
