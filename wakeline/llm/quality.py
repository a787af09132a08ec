"""Document quality filters based on text statistics and distance from a language profile.

Each language's reference profile has a character class histogram and a histogram of its most
frequent words, both fitted on the whole corpus. Keyword lists, all-caps text, symbol noise and
tables have a high Jensen-Shannon distance from their language's profile.
"""

import json
import math
import sys
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    greatest,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
)

from wakeline.llm.arrays import (
    TokenizedBatch,
    hash_spans,
    hash_windows,
    map_batches,
    mix64,
    apply_text_udf,
    ragged_indices,
    find_duplicate_indices,
    split_batches,
    make_struct_array,
)
from wakeline.llm.tables import lean_scratch
from wakeline.operators.distribution import broadcast_if_small
from wakeline.storage.workspace import materialize

CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol")
# Punctuation used in ordinary prose. Other marks are classified as symbols.
PROSE_MARKS = ".,;:?'\"()-‘’“”«»–—¿。，、"
# Characters counted by ``n_symbols``.
SYMBOLS = b"#*$%&|<>"
UNDETERMINED_LANG = "und"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_TYPES = dict.fromkeys(_COUNT_COLUMNS, "long") | {
    "base_failed": "boolean",
    "kept": "boolean",
    "character_distance": "double",
    "word_distance": "double",
}
_REPEAT_NGRAM_SIZE = 3
_SHARE_BINS = 1_000
# The conventional outlier threshold of 3.5 standard deviations, expressed in interquartile ranges.
_OUTLIER_IQR_MULTIPLIER = 3.5 / 1.349
# With fewer samples, quartile estimates are too noisy to use for rejecting documents.
_MIN_BAND_DISTANCES = 30
# Approximate number of references per bundle when a text is scored against all references.
_BUNDLE_SIZE = 64
_CACHED_BUNDLES = 256


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances range from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.30

    def fails_base(self, counts: Mapping[str, np.ndarray]) -> np.ndarray:
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def fit_reference_profiles(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 32,
    min_documents: int = 5,
) -> DataFrame:
    """Fit one reference profile per ``lang`` from all documents that pass the base rules.

    Languages with fewer than ``min_documents`` passing documents are skipped. Unlabelled documents
    are assigned the language ``und``.

    ``characters`` holds the proportion of each of the ``CHARACTER_CLASSES``, using the median over
    documents to be robust to low-quality text. ``words`` maps the most frequent words to their
    relative frequencies. ``word_limits`` maps the minimum word count of each length band to that
    band's outlier threshold for word distance.
    """
    class_table = _build_char_class_table()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=1 << 22):
            tokens = TokenizedBatch(batch["text"])
            valid_batch = batch.filter(
                ~rules.fails_base(_compute_base_counts(tokens, tokens.hashes()))
            )
            for lang in valid_batch["lang"].unique():
                texts = valid_batch["text"].filter(pc.equal(valid_batch["lang"], lang))
                yield from _compute_partial_counts(lang, texts, class_table)

    labelled_docs = docs.selectExpr(
        "string(text) text", f"coalesce(string(lang), '{UNDETERMINED_LANG}') lang"
    )
    partial_counts = map_batches(
        labelled_docs, count_partition, "lang string, kind string, item string, n long"
    )
    with lean_scratch(docs.sparkSession) as scratch:
        merged_counts = partial_counts.groupBy("lang", "kind", "item").agg(
            expr("sum(n) AS n")
        )
        counts = scratch.materialize(merged_counts)
        totals = counts.filter("kind = 'total'").groupBy("lang")
        totals = totals.pivot("item", ["documents", "words"]).sum("n")
        eligible_langs = totals.filter(col("documents") >= min_documents)

        word_rank = expr("row_number() OVER (PARTITION BY lang ORDER BY n DESC, item)")
        ranked_words = counts.filter("kind = 'word'").withColumn("place", word_rank)
        top_words = ranked_words.filter(f"place <= {common_words}").join(
            eligible_langs, "lang"
        )
        entries_sql = "array_sort(collect_list(struct(item, n / words)))"
        word_freqs = top_words.groupBy("lang").agg(
            expr(f"map_from_entries({entries_sql}) AS words")
        )

        class_histograms = counts.filter(col("kind").isin(*CHARACTER_CLASSES)).join(
            eligible_langs, "lang", "semi"
        )
        by_class = class_histograms.groupBy("lang").pivot(
            "kind", list(CHARACTER_CLASSES)
        )
        medians = by_class.agg(expr("percentile(int(item), 0.5, n)"))
        median_sum = greatest(sum(map(col, CHARACTER_CLASSES)), lit(1e-9))
        class_freqs = array(
            *(col(char_class) / median_sum for char_class in CHARACTER_CLASSES)
        )
        references = medians.join(word_freqs, "lang", "left").select(
            "lang",
            class_freqs.alias("characters"),
            expr("coalesce(words, map()) AS words"),
        )
        empty_limits = create_map().cast("map<long, double>")
        references = scratch.materialize(
            references.withColumn("word_limits", empty_limits)
        )
        limits = _fit_word_limits(labelled_docs, references, rules)
        with_limits = references.drop("word_limits").join(limits, "lang", "left")
        return materialize(
            with_limits.withColumn("word_limits", coalesce("word_limits", empty_limits))
        )


def with_quality_metrics(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Add or replace the following quality columns, preserving all rows, including duplicates.

    - ``n_words`` and ``n_symbols``: word and symbol counts.
    - ``word_chars``: the number of code points in words.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in trigrams that occur more than once.
    - ``base_failed``: the text has too few words (including null or empty text) or too many
      repeated words.
    - ``character_distance`` and ``word_distance``: distances to the reference for ``lang``, or to
      the nearest reference if ``lang`` is null or has none. Both are 0 if there are no references.
    - ``kept``: the base rules pass and both distances are within their limits. Limits are relaxed
      for short texts to allow for sampling noise. The word limit is relaxed no further than the
      reference's limit for that length band, or for the nearest shorter band available. The word
      distance must also pass with all common words pooled into one bin. This check is less
      sensitive to noise, so it detects a lack of common words even in very short texts.

    Texts are never truncated. If ``references`` is not provided, it is fitted on ``docs``.
    """
    references = (
        fit_reference_profiles(docs, rules) if references is None else references
    )
    nested_docs = docs.select(struct("*").alias("doc"), expr("string(lang) AS lang"))
    text = expr("string(doc.text)")
    lang_bundles = _build_language_bundles(references)
    matched_scores = nested_docs.join(lang_bundles, "lang").select(
        "doc", _score_text(text, rules).alias("verdict")
    )

    digest = unhex(sha2(coalesce(text, lit("")), 256))
    unmatched_docs = nested_docs.join(lang_bundles, "lang", "anti").withColumn(
        "digest", digest
    )
    nearest_scores = _score_by_nearest_reference(
        unmatched_docs.select("digest", text.alias("text")), references, rules
    )
    fallback_scores = unmatched_docs.join(
        broadcast_if_small(nearest_scores), "digest"
    ).select("doc", "verdict")

    doc = col("doc")
    for name in _RESULT_TYPES:
        doc = doc.withField(name, col("verdict")[name])
    return (
        matched_scores.union(fallback_scores).select(doc.alias("doc")).select("doc.*")
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) from each row of ``counts`` to the ``reference`` distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    probs = _normalise_counts(counts)
    divergence = (
        entropy((probs + reference) / 2) - (entropy(probs) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1e-9)


def _adjust_limit_for_sample_size(
    limit: float, n_bins: np.ndarray | int, n_samples: np.ndarray
) -> np.ndarray:
    """Increase ``limit`` by the divergence expected from sampling noise at this sample size."""
    return np.sqrt(limit**2 + (n_bins - 1) / (8 * np.log(2) * np.maximum(n_samples, 1)))


def _build_language_bundles(references: DataFrame) -> DataFrame:
    """Build a lookup table mapping each ``lang`` to a ``bundle`` with only its own reference."""
    return broadcast_if_small(
        references.selectExpr("lang", "to_json(array(struct(*))) AS bundle")
    )


def _fit_word_limits(
    labelled_docs: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Fit ``word_limits`` per ``lang`` from all documents that pass without these limits.

    Document length doubles every two bands. Distances are deduplicated so that duplicate documents
    do not tighten a band's limit.
    """
    docs_with_bundles = labelled_docs.join(_build_language_bundles(references), "lang")
    scored_docs = docs_with_bundles.select(
        "lang", _score_text(col("text"), rules).alias("verdict")
    )
    # Filter inside a generator so Spark does not evaluate the scoring UDF again for the predicate.
    distances = scored_docs.selectExpr(
        "lang",
        "ceil(sqrt(pow(2, length(bin(verdict.n_words * verdict.n_words)) - 1))) AS band",
        "explode(if(verdict.kept, array(round(verdict.word_distance, 12)), NULL)) AS distance",
    )
    distance_bin = F.round(col("distance") * _SHARE_BINS).alias("step")
    histogram = distances.distinct().groupBy("lang", "band", distance_bin).count()
    band_stats = histogram.groupBy("lang", "band").agg(
        expr("percentile(step, array(0.25, 0.5, 0.75), count) AS q"),
        expr("sum(count) AS n"),
    )
    limit_sql = f"(q[1] + {_OUTLIER_IQR_MULTIPLIER}D * (q[2] - q[0])) / {_SHARE_BINS}"
    entries_sql = f"array_sort(collect_list(struct(band, {limit_sql})))"
    by_lang = band_stats.filter(col("n") >= _MIN_BAND_DISTANCES).groupBy("lang")
    return by_lang.agg(expr(f"map_from_entries({entries_sql}) AS word_limits"))


def _score_by_nearest_reference(
    texts: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Score each ``text`` against its nearest reference and return one ``verdict`` per ``digest``."""
    n_bundles = math.ceil(references.count() / _BUNDLE_SIZE)
    # With no references, the global aggregation still produces one empty bundle.
    groups = (
        references.groupBy(pmod(F.hash("lang"), n_bundles))
        if n_bundles
        else references.groupBy()
    )
    bundle_json = to_json(collect_list(struct(*references.columns)))
    with lean_scratch(texts.sparkSession) as scratch:
        bundles = scratch.materialize(
            groups.agg(bundle_json.alias("bundle")).select("bundle")
        )
        pairs = texts.crossJoin(broadcast_if_small(bundles))
        scores = pairs.select(
            "digest", _score_text(col("text"), rules).alias("verdict")
        )
        sort_key_sql = (
            "struct(verdict.character_distance + verdict.word_distance, verdict)"
        )
        nearest_scores = scores.groupBy("digest").agg(
            expr(f"min({sort_key_sql}).verdict AS verdict")
        )
        return materialize(nearest_scores)


def _score_text(text: Column, rules: QualityRules) -> Column:
    """Return a ``_RESULT_TYPES`` struct scoring ``text`` against the nearest reference in ``bundle``."""
    class_table = _build_char_class_table()
    bundle_cache = _BundleCache()

    def score_batch(texts: pa.Array, bundles: pa.Array) -> pa.Array:
        tokens = TokenizedBatch(texts)
        hashes = tokens.hashes()
        char_counts = _count_char_classes(texts, class_table)
        counts = _compute_base_counts(tokens, hashes)
        metrics = _compute_distances(tokens, hashes, char_counts, bundles, bundle_cache)
        char_distance, word_distance, pooled_distance, n_bins, band_limit = metrics
        # Character classes are correlated within a word (e.g. a long number), so the sample size
        # is the word count.
        char_limit = _adjust_limit_for_sample_size(
            rules.max_character_distance, char_counts.shape[1], tokens.counts
        )
        max_word_limit = _adjust_limit_for_sample_size(
            rules.max_word_distance, n_bins, tokens.counts
        )
        word_limit = np.clip(band_limit, rules.max_word_distance, max_word_limit)
        pooled_limit = _adjust_limit_for_sample_size(
            rules.max_word_distance, 2, tokens.counts
        )
        within_word_limits = (word_distance <= word_limit) & (
            pooled_distance <= pooled_limit
        )
        base_failed = rules.fails_base(counts)
        return make_struct_array(
            **counts,
            base_failed=base_failed,
            kept=~base_failed & (char_distance <= char_limit) & within_word_limits,
            character_distance=char_distance,
            word_distance=word_distance,
        )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    return apply_text_udf(score_batch, schema, text, col("bundle"))


class _ReferenceBundle:
    """A JSON list of reference profiles, decoded into arrays with one row per reference.

    ``common`` holds the indices of each reference's words in ``vocabulary``. Short rows are padded
    with the sentinel index ``len(vocabulary)``, which matches no word.
    """

    def __init__(self, bundle_json: str):
        references = sorted(
            json.loads(bundle_json), key=lambda reference: reference["lang"]
        )
        word_freqs = [reference["words"] for reference in references]
        tokens = TokenizedBatch(
            pa.array([word for freqs in word_freqs for word in freqs], pa.string())
        )
        vocabulary, vocab_indices = np.unique(tokens.hashes(), return_inverse=True)
        sizes = np.array([len(freqs) for freqs in word_freqs])
        self.vocabulary = pa.array(vocabulary)
        self.bins = sizes + 1
        self.characters = np.array(
            [reference["characters"] for reference in references]
        )
        self.common = np.full((len(word_freqs), sizes.max()), len(vocabulary))
        self.common[ragged_indices(sizes)] = vocab_indices
        freq_matrix = np.zeros(self.common.shape)
        freq_matrix[ragged_indices(sizes)] = [
            freq for freqs in word_freqs for freq in freqs.values()
        ]
        self.shares = _with_remainder_bin(freq_matrix, 1)
        self._bands = [reference["word_limits"] for reference in references]

    def word_limits(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the limit for each reference row and text length, or infinity below the first band."""
        limits = np.full(len(rows), np.inf)
        for row in np.unique(rows):
            for min_length in sorted(self._bands[row], key=int):
                limits[(rows == row) & (lengths >= int(min_length))] = self._bands[row][
                    min_length
                ]
        return limits


class _BundleCache(dict):
    """A bounded per-task cache of decoded bundles, keyed by their JSON."""

    def __missing__(self, bundle_json: str) -> _ReferenceBundle:
        if len(self) >= _CACHED_BUNDLES:
            self.popitem()
        return self.setdefault(bundle_json, _ReferenceBundle(bundle_json))


def _with_remainder_bin(histogram: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Append a bin holding the part of ``total`` not accounted for by ``histogram``."""
    return np.concatenate(
        [histogram, np.maximum(total - histogram.sum(axis=-1, keepdims=True), 0)], -1
    )


def _compute_distances(
    tokens: TokenizedBatch,
    hashes: np.ndarray,
    char_counts: np.ndarray,
    bundles: pa.Array,
    bundle_cache: _BundleCache,
) -> np.ndarray:
    """Compare each text with the nearest reference in its bundle.

    Returns an array with one column per text and five rows: character distance, word distance,
    word distance with common words pooled, the reference's number of word bins, and its word limit.
    """
    metrics = np.tile([[0], [0], [0], [1], [np.inf]], len(bundles))
    encoded_bundles = bundles.dictionary_encode()
    for bundle_idx, bundle_json in enumerate(encoded_bundles.dictionary.to_pylist()):
        if bundle_json == "[]":
            continue
        bundle = bundle_cache[bundle_json]
        text_indices = np.flatnonzero(encoded_bundles.indices.to_numpy() == bundle_idx)
        lengths = tokens.counts[text_indices]
        width = len(bundle.vocabulary) + 1
        rows, positions = ragged_indices(lengths)
        vocab_indices = pc.index_in(
            hashes[tokens.firsts[text_indices][rows] + positions], bundle.vocabulary
        )
        vocab_indices = vocab_indices.fill_null(-1).to_numpy()
        counts = np.bincount(
            (rows * width + vocab_indices)[vocab_indices >= 0],
            minlength=len(text_indices) * width,
        )
        counts = _with_remainder_bin(
            counts.reshape(-1, width)[:, bundle.common], lengths[:, None, None]
        )
        char_distances = jensen_shannon_distance(
            char_counts[text_indices, None], bundle.characters
        )
        word_distances = jensen_shannon_distance(counts, bundle.shares)
        row_idx = np.arange(len(text_indices))
        nearest_idx = (char_distances + word_distances).argmin(axis=1)
        pooled_distances = jensen_shannon_distance(
            _with_remainder_bin(counts[row_idx, nearest_idx, -1:], lengths[:, None]),
            _with_remainder_bin(bundle.shares[nearest_idx, -1:], 1),
        )
        metrics[:3, text_indices] = (
            char_distances[row_idx, nearest_idx],
            word_distances[row_idx, nearest_idx],
            pooled_distances,
        )
        metrics[3:, text_indices] = bundle.bins[nearest_idx], bundle.word_limits(
            nearest_idx, lengths
        )
    return metrics


def _compute_base_counts(
    tokens: TokenizedBatch, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    data, n_rows = tokens.data, len(tokens.counts)

    def count_per_row(byte_offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(byte_offsets, tokens.bounds))

    def salt_by_row(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return keys + mix64(rows.view(np.uint64))

    line_ends = np.flatnonzero(data == ord("\n"))
    line_starts = np.append(0, line_ends[:-1] + 1)
    has_words = np.searchsorted(tokens.starts, line_starts) < np.searchsorted(
        tokens.starts, line_ends
    )
    line_starts = line_starts[has_words]
    line_ends = line_ends[has_words]
    line_rows = np.searchsorted(tokens.bounds, line_starts, "right") - 1
    _, first_indices = np.unique(
        salt_by_row(hash_spans(data, line_starts, line_ends), line_rows),
        return_index=True,
    )

    ngram_starts = tokens.window_starts(_REPEAT_NGRAM_SIZE)
    ngram_starts = ngram_starts[
        find_duplicate_indices(
            salt_by_row(
                hash_windows(hashes, _REPEAT_NGRAM_SIZE)[ngram_starts],
                tokens.rows[ngram_starts],
            )
        )
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[ngram_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True

    word_bytes = np.diff(
        np.append(0, np.cumsum(tokens.ends - tokens.starts))[tokens.firsts]
    )
    return {
        "n_words": tokens.counts,
        "word_chars": word_bytes - count_per_row(np.flatnonzero((data & 0xC0) == 0x80)),
        "n_symbols": count_per_row(
            np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS)).take(data))
        ),
        "n_dup_lines": np.bincount(
            np.delete(line_rows, first_indices), minlength=n_rows
        ),
        "n_repeat_words": np.bincount(tokens.rows[is_repeated], minlength=n_rows),
    }


@cache
def _build_char_class_table() -> bytes:
    """Build a lookup table from each code point to its index in ``CHARACTER_CLASSES``."""
    letter, capital, digit, space, punctuation, symbol = range(len(CHARACTER_CLASSES))
    class_by_category = dict.fromkeys(["Ll", "Lm", "Lo", "Mn", "Mc"], letter)
    class_by_category |= {"Lu": capital, "Lt": capital, "Nd": digit, "Zs": space}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = bytearray(
        class_by_category.get(category, symbol) for category in categories
    )
    for characters, class_idx in (("\t\n\v\f\r", space), (PROSE_MARKS, punctuation)):
        for character in characters:
            table[ord(character)] = class_idx
    return bytes(table)


def _count_char_classes(texts: pa.Array, class_table: bytes) -> np.ndarray:
    """Count the characters in each class for each text."""
    table = np.frombuffer(class_table, np.uint8)
    code_points = (
        np.frombuffer((text or "").encode("utf-32-le"), "<u4")
        for text in texts.to_pylist()
    )
    return np.array(
        [
            np.bincount(table.take(p), minlength=len(CHARACTER_CLASSES))
            for p in code_points
        ]
    )


def _compute_partial_counts(
    lang: pa.Scalar, texts: pa.Array, class_table: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield totals, word counts and histograms of per-document character class proportions."""

    def build_batch(kind: str, items: pa.Array, counts: pa.Array) -> pa.RecordBatch:
        columns = [
            pa.repeat(lang, len(items)),
            pa.repeat(kind, len(items)),
            items,
            counts,
        ]
        return pa.record_batch(columns, ["lang", "kind", "item", "n"])

    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts)).flatten()
    yield build_batch(
        "total", pa.array(["documents", "words"]), pa.array([len(texts), len(words)])
    )
    word_counts = words.value_counts()
    yield build_batch(
        "word",
        *word_counts.filter(pc.utf8_is_alpha(word_counts.field("values"))).flatten(),
    )
    binned_freqs = np.round(
        _SHARE_BINS * _normalise_counts(_count_char_classes(texts, class_table))
    ).astype(np.int64)
    for char_class, class_bins in zip(CHARACTER_CLASSES, binned_freqs.T):
        yield build_batch(
            char_class, *pa.array(class_bins).cast(pa.string()).value_counts().flatten()
        )
