"""Text tokenization with a pretrained tokenizer."""

import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wakeline.llm.arrays import (
    map_batches,
    ragged_indices,
    split_batches,
    to_utf8_buffer,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Token IDs are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 22
# A task clears its cache once it holds more than this many word parts.
_MAX_CACHED_PARTS = 1 << 20
_WORDS_PER_CALL = 500
_ID_LIST_TYPE = pa.large_list(pa.uint32())
# Plain words contain only these letters, which normalisation never merges with trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+$"
_TRAILING_PUNCTUATION = string.punctuation
_PROBE_TEXT = f" It's  a\tProbe\n{_LETTERS} 12 " + " ".join(
    f"Of{char}" for char in _TRAILING_PUNCTUATION
)


def tokenize(
    docs: DataFrame,
    max_piece_tokens: int,
    eos_token_id: int,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id`` and split into pieces of up to ``max_piece_tokens``.

    Returns ``doc_id``, ``doc_tokens``, ``start``, ``length`` and the binary column ``ids``. Null or
    empty text yields only the EOS token. ``tokenizer_file`` is a ``tokenizers`` library file, by
    default in ``$TOKENIZER_DIR``. It is shipped to the executors, so they need no local copy.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _select_encoder(Tokenizer.from_str(tokenizer_json))
        for batch in split_batches(batches, size=_SLICE_BYTES):
            ids = encoder(batch["text"])
            offsets = ids.offsets.to_numpy()
            ids_with_eos = np.insert(
                ids.values.to_numpy(), offsets[1:], eos_token_id
            ).astype(ID_TYPE, copy=False)
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_piece_tokens
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return map_batches(
        texts,
        encode_batches,
        "doc_id long, doc_tokens long, start long, length long, ids binary",
    )


def _select_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Return the fastest encoding function that gives exact results for this tokenizer."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_encoder = partial(_encode_full_texts, tokenizer)
    probe = pa.array([_PROBE_TEXT])
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return full_encoder
    word_encoder = _CachingWordEncoder(tokenizer).encode
    return (
        word_encoder
        if word_encoder(probe).equals(full_encoder(probe))
        else full_encoder
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.tolist()
    )
    return pa.array((encoding.ids for encoding in encodings), _ID_LIST_TYPE)


class _CachingWordEncoder:
    """Encodes each distinct word once and caches its token IDs.

    Requires a tokenizer that drops whitespace, ignores case and splits punctuation from letters.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        normalized = {
            letter: tokenizer.normalizer.normalize_str(letter) for letter in _LETTERS
        }
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        symbols = {
            letter: pre_tokenize(text)[0][0] for letter, text in normalized.items()
        }
        self._alphabet = str.maketrans(symbols | {" ": " "})
        self._parts = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        ids_by_part = self._look_up(parts.dictionary).take(parts.indices)
        ids_by_word = _concat_lists(ids_by_part, slice(None, None, 2)).take(
            words.indices
        )
        return _concat_lists(ids_by_word, word_lists.offsets.to_numpy())

    def _look_up(self, parts: pa.Array) -> pa.Array:
        """Return the token IDs of distinct word parts, encoding only the cache misses."""
        if len(self._parts) > _MAX_CACHED_PARTS:
            self._parts, self._ids = self._parts[:0], self._ids[:0]
        part_indices = pc.index_in(self._parts, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )

        is_plain = pc.match_substring_regex(parts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        cached_parts = [self._parts]
        cached_ids = [self._ids]
        for encode_fn, mask in (
            (self._spell_plain, is_plain),
            (self._spell_any, ~is_plain),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = sum(map(len, cached_parts)) + np.arange(len(misses))
            for start in range(0, len(misses), _WORDS_PER_CALL):
                cached_parts.append(parts.take(misses[start : start + _WORDS_PER_CALL]))
                cached_ids.append(encode_fn(cached_parts[-1].tolist()))
        self._parts, self._ids = pa.concat_arrays(cached_parts), pa.concat_arrays(
            cached_ids
        )
        return self._ids.take(cache_indices)

    def _spell_plain(self, words: list[str]) -> pa.Array:
        """Encode plain words directly with the tokenizer's model, as they need no pre-tokenization."""
        tokenize_word = self._tokenizer.model.tokenize
        symbols = " ".join(words).translate(self._alphabet)
        return pa.array(
            [[token.id for token in tokenize_word(word)] for word in symbols.split()],
            _ID_LIST_TYPE,
        )

    def _spell_any(self, parts: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(parts) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoding.ids, pa.uint32())
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a lowercase plain stem and its punctuation, or else the word and ``""``."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_plain = pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN)
    data, word_offsets = to_utf8_buffer(
        pc.if_else(is_plain, pc.utf8_lower(words), words)
    )
    offsets = word_offsets.repeat(2)[:-1].astype(np.int32)
    offsets[1::2] += pc.binary_length(pc.if_else(is_plain, stems, words)).to_numpy()
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _concat_lists(lists: pa.Array, group_offsets: np.ndarray | slice) -> pa.Array:
    """Concatenate consecutive lists into groups delimited by ``group_offsets``."""
    return pa.LargeListArray.from_arrays(
        lists.offsets.to_numpy()[group_offsets], lists.values
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    max_piece_tokens: int,
) -> pa.RecordBatch:
    doc_indices, piece_indices = ragged_indices(-(-doc_lengths // max_piece_tokens))
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_piece_tokens, max_piece_tokens
    )
    offsets = np.append(0, np.cumsum(piece_lengths * ID_TYPE.itemsize)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "doc_tokens": doc_lengths[doc_indices],
            "start": piece_indices * max_piece_tokens,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
