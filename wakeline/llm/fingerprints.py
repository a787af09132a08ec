"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each byte window is ranked by how rare its entropy is in the corpus. A window is selected as a
feature if it is the rarest in many overlapping neighbourhoods. Features are inserted into a
sequence of Bloom filters, and the similarity of two digests is measured by how far the bit overlap
of their filters exceeds the overlap expected by chance.

Windows are shorter than those used in file forensics, since many documents are only a few
sentences long.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wakeline.llm.arrays import (
    hash_spans,
    map_batches,
    mix64,
    apply_text_udf,
    ragged_indices,
    split_batches,
    make_struct_array,
    to_utf8_buffer,
)

WINDOW_BYTES = 16
NEIGHBOURHOOD = 32
MIN_VOTES = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5

# A window's entropy class is 16 * sum(n * log2(n)) over its byte counts; 0 is maximum entropy.
_ENTROPY_TERMS = np.round(
    [16 * n * np.log2(max(n, 1)) for n in range(WINDOW_BYTES + 1)]
).astype(np.int16)
_NUM_ENTROPY_CLASSES = int(_ENTROPY_TERMS[-1]) + 1
# Windows below a quarter of the maximum entropy (e.g. separator lines) are rare but uninformative.
_LOW_ENTROPY_CLASS_START = 3 * _NUM_ENTROPY_CLASSES // 4
# An overlap counts only if it exceeds the expected overlap by this multiple of sqrt(expected).
_NOISE_DEVIATIONS = 2.5
_POSITION_BITS = 18
_STRETCH_BYTES = 1 << 17
_TEXT_SEPARATOR = "\0" * NEIGHBOURHOOD


@dataclass(frozen=True)
class Digester:
    """Computes fingerprints using the ``ranks`` of the entropy classes, where 0 is the rarest.

    Fingerprints are only comparable if they come from the same digester, so store its ranks
    alongside them.
    """

    ranks: tuple[int, ...]

    @classmethod
    def fit(cls, docs: DataFrame) -> "Digester":
        """Rank the entropy classes by their window count across the ``text`` column."""

        def count_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_NUM_ENTROPY_CLASSES, np.int64)
            for batch in split_batches(batches):
                for _, classes, is_window in _iter_chunks(
                    *to_utf8_buffer(batch["text"], _TEXT_SEPARATOR)
                ):
                    unpadded = slice(NEIGHBOURHOOD, NEIGHBOURHOOD + _STRETCH_BYTES)
                    counts += np.bincount(
                        classes[unpadded][is_window[unpadded]],
                        minlength=_NUM_ENTROPY_CLASSES,
                    )
            yield pa.record_batch(
                [np.flatnonzero(counts), counts[counts > 0]], ["class", "n"]
            )

        partial_counts = map_batches(
            docs.selectExpr("string(text) AS text"), count_windows, "class long, n long"
        )
        totals = dict(partial_counts.groupBy("class").sum("n").collect())
        order = sorted(
            range(_NUM_ENTROPY_CLASSES),
            key=lambda i: (i >= _LOW_ENTROPY_CLASS_START, totals.get(i, 0)),
        )
        return cls(tuple(np.argsort(order).tolist()))

    def fingerprint(self, text: Column) -> Column:
        """Return the full text's digest: Base64-encoded Bloom filters, about a sixth of its size.

        Identical texts have identical digests. Null is treated as an empty string, and a text
        shorter than one window produces a single feature. Longer texts produce more filters.
        """
        return apply_text_udf(self._digests, "string", text)

    def compare(self, text: Column, *others: Column) -> Column:
        """Fingerprint ``text`` and ``others``, and score ``text`` against each, in a single UDF.

        Returns a struct of ``fingerprints`` (that of ``text`` first) and ``likenesses`` (similarity
        scores). This uses one Python worker per task, whereas calling
        :func:`fingerprint_similarity` on several fingerprints uses two.
        """

        def digest_and_score(*text_arrays: pa.Array) -> pa.Array:
            row_digests = list(
                zip(*(self._digests(texts).to_pylist() for texts in text_arrays))
            )
            scores = [
                [_digest_similarity(reference, other) for other in rest]
                for reference, *rest in row_digests
            ]
            return make_struct_array(
                fingerprints=row_digests,
                likenesses=pa.array(scores, pa.list_(pa.float64())),
            )

        schema = "fingerprints array<string>, likenesses array<double>"
        return apply_text_udf(digest_and_score, schema, text, *others)

    def _digests(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(texts, _TEXT_SEPARATOR)
        starts = np.concatenate(
            [self._features(*chunk) for chunk in _iter_chunks(data, offsets)]
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        hashes = hash_spans(data, starts, starts + WINDOW_BYTES)
        unique_indices = np.sort(
            np.unique(hashes + mix64(row_indices.view(np.uint64)), return_index=True)[1]
        )
        hashes = hashes[unique_indices]
        counts = np.bincount(row_indices[unique_indices], minlength=len(texts))

        row_indices, positions = ragged_indices(counts)
        filter_offsets = np.append(0, np.cumsum(-(-counts // FILTER_FEATURES)))
        bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
        for _ in range(BITS_PER_FEATURE):
            hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
            bits[
                filter_offsets[row_indices] + positions // FILTER_FEATURES, bit_indices
            ] = True
        filters_by_text = np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
        return pa.array(
            [base64.b64encode(filters) for filters in filters_by_text], pa.string()
        )

    def _features(
        self, chunk_start: int, classes: np.ndarray, is_window: np.ndarray
    ) -> np.ndarray:
        """Return the start offsets of the features in a chunk.

        Each neighbourhood votes for its rarest window, with ties going to the earliest.
        """
        ranks = np.where(
            is_window,
            np.array(self.ranks, np.int32).take(classes),
            _NUM_ENTROPY_CLASSES,
        )
        min_keys = ranks << _POSITION_BITS | np.arange(len(ranks), dtype=np.int32)
        for level in range(NEIGHBOURHOOD.bit_length() - 1):
            min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
        votes = np.bincount(
            min_keys & ((1 << _POSITION_BITS) - 1), minlength=len(ranks)
        )
        is_feature = (votes >= MIN_VOTES) & is_window
        return chunk_start + np.flatnonzero(
            is_feature[NEIGHBOURHOOD : NEIGHBOURHOOD + _STRETCH_BYTES]
        )


def with_fingerprints(docs: DataFrame, digester: Digester | None = None) -> DataFrame:
    """Add or replace the ``fingerprint`` of ``text``, keeping all rows, including duplicates."""
    digester = digester or Digester.fit(docs)
    return docs.withColumn("fingerprint", digester.fingerprint(col("text")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints: 1 if identical, near 0 if unrelated.

    Edits shift features along the filter sequence, so each filter is matched against the two
    adjacent filters of the other digest that overlap it most. The overlap expected by chance is
    subtracted. Returns null if either fingerprint is null.
    """

    def score_pairs(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [_digest_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return apply_text_udf(score_pairs, "double", left, right)


def _iter_chunks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """Yield the start offset, entropy classes and window-start mask of each chunk of ``data``.

    The arrays extend one neighbourhood beyond each end of the chunk.
    """
    window_counts = np.maximum(
        np.diff(offsets) - len(_TEXT_SEPARATOR) - WINDOW_BYTES + 1, 1
    )
    run_lengths = np.column_stack(
        [window_counts, np.diff(offsets) - window_counts]
    ).ravel()
    padding = (NEIGHBOURHOOD, NEIGHBOURHOOD + WINDOW_BYTES)
    is_window = np.pad(
        np.repeat(np.tile([True, False], len(window_counts)), run_lengths), padding
    )
    padded = np.pad(data, padding)
    for chunk_start in range(0, len(data), _STRETCH_BYTES):
        classes = _entropy_classes(
            padded[chunk_start : chunk_start + _STRETCH_BYTES + sum(padding)]
        )
        yield chunk_start, classes, is_window[chunk_start : chunk_start + len(classes)]


def _entropy_classes(data: np.ndarray) -> np.ndarray:
    """Compute each window's entropy class incrementally, as bytes enter and leave the window."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    increments = np.diff(_ENTROPY_TERMS)
    deltas = increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= increments.take(matches_after[:-WINDOW_BYTES])
    return np.cumsum(deltas, dtype=np.int16)[WINDOW_BYTES - 1 :]


def _digest_similarity(left: str, right: str) -> float:
    shorter, longer = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in sorted((left, right), key=len)
    )
    short_bits, long_bits = (
        np.bitwise_count(filters).sum(axis=1) for filters in (shorter, longer)
    )
    matched_bits = 0.0
    best_long_scores = np.zeros(len(longer))
    prev_long_scores = 0.0
    for bloom_filter, set_bits in zip(shorter, short_bits.tolist()):
        expected = long_bits * (set_bits / FILTER_BITS)
        excess = np.bitwise_count(bloom_filter & longer).sum(axis=1) - expected
        excess[excess < _NOISE_DEVIATIONS * np.sqrt(np.maximum(expected, 1))] = 0
        short_scores = excess / (set_bits - expected)
        long_scores = excess / (long_bits - expected)
        short_scores[1:] += short_scores[:-1]
        matched_bits += set_bits * min(short_scores.max(), 1)
        best_long_scores = np.maximum(best_long_scores, prev_long_scores + long_scores)
        prev_long_scores = long_scores
    return (matched_bits + np.minimum(best_long_scores, 1) @ long_bits) / (
        short_bits.sum() + long_bits.sum()
    )
