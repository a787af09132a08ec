"""Vectorised Arrow and NumPy helpers for processing text batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input, so process batches in small slices.
SLICE_BYTES = 1 << 19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 21
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def compute_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of at most ``size`` bytes, excluding each one's first text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones holding about ``size`` bytes of ``column`` each."""
    for batch in batches:
        for row_slice in compute_slices(batch[column], size):
            yield batch[row_slice]


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` on small batches, then release the worker's unused Arrow memory."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to string columns as an Arrow UDF, in slices sized by the first column."""

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = (
            [array[row_slice] for array in arrays]
            for row_slice in compute_slices(arrays[0])
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)(*(column.cast("string") for column in columns))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    With Spark's default, a text batch can reach 64 MiB, and it is copied several times off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def make_struct_array(**fields: Iterable) -> pa.StructArray:
    """Build a struct array from equal-length columns."""
    return pa.record_batch(fields).to_struct_array()


def to_utf8_buffer(texts: pa.Array, suffix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Append ``suffix`` to each text and return the concatenated bytes and ``len + 1`` offsets."""
    joined = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), suffix, ""
    )
    _, offsets_buffer, data_buffer = joined.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1).astype(np.int64)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's row index and position in a ragged array with row lengths ``counts``."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the bytes ``data[start:end]`` for each span."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    span_idx, block_idx = ragged_indices(np.maximum((lengths + 7) >> 3, 1))
    offsets = starts[span_idx] + 8 * block_idx
    blocks = (
        uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(ends[span_idx] - offsets, 8)]
    )
    sums = np.add.reduceat(
        mix64(mix64(blocks) + block_idx.view(np.uint64)), np.flatnonzero(block_idx == 0)
    )
    return mix64(sums + lengths.view(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` values in ``hashes``."""
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += hashes[offset : offset + len(window_hashes)]
    return mix64(window_hashes)


def find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys that occur more than once."""
    order = np.argsort(keys)
    equals_next = np.diff(keys[order]) == 0
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = True
    return np.flatnonzero(is_duplicate)


class TokenizedBatch:
    """A batch of texts tokenized into words, stored as byte ranges of ``data``.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``, including an appended newline. Its word indices
    run from ``firsts[i]`` to ``firsts[i + 1]``, exclusive. ``rows`` maps each word to its text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = to_utf8_buffer(texts, "\n")
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.firsts)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that lies within one text."""
        end_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)
