"""Language identification with a small byte-level convolutional neural network.

The network embeds the bytes of a fixed-length window, applies convolution filters of several
widths, max-pools each filter and predicts the language with a softmax layer (Kim, EMNLP 2014).
Predictions are averaged over all windows of a document, so the score of a multilingual text
approximates the fraction written in its main language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from wakeline.llm.arrays import (
    apply_text_udf,
    ragged_indices,
    make_struct_array,
    to_utf8_buffer,
)
from wakeline.operators.distribution import broadcast_if_small
from wakeline.storage.workspace import Scratch

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 64
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters share one weight matrix, with narrower filters zero-padded to the maximum width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None]
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
).astype(np.float32)
_BATCH_WINDOWS = 64
_EXCERPT_CHARACTERS = 1_024


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its outputs map to ``languages``, which may be empty."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean window probabilities, weighted by window length in bytes."""
        windows, row_indices, lengths = _extract_windows(texts)
        batches = np.split(windows, range(_BATCH_WINDOWS, len(windows), _BATCH_WINDOWS))
        pooled = np.concatenate(
            [self._convolve(batch)[1].max(axis=0) for batch in batches]
        )
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, row_indices, self._classify(pooled)[1] * lengths[:, None])
        return totals / totals.sum(axis=1, keepdims=True)

    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of :meth:`weights`."""
        patches, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        hidden, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, 0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_hidden = grad_logits @ self.output.T * (hidden > 0)
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(grad_feature_maps, max_indices, grad_hidden[None], 0)
        grad_filters = (patches.transpose(0, 2, 1) @ grad_feature_maps).sum(
            axis=0
        ) * _FILTER_MASK
        flat_indices = _extract_patches(windows)[
            ..., None
        ] * EMBEDDING_SIZE + np.arange(EMBEDDING_SIZE)
        grad_patches = grad_feature_maps @ self.filters.T
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_patches.ravel(), self.embedding.size
        )
        return [
            *(
                grad_embedding.reshape(self.embedding.shape),
                grad_filters,
                grad_hidden.sum(axis=0),
            ),
            *(hidden.T @ grad_logits, grad_logits.sum(axis=0)),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the feature maps, indexed by position and window."""
        patches = self.embedding.take(_extract_patches(windows), axis=0)
        patches = patches.reshape(WINDOW_BYTES, len(windows), -1)
        return patches, patches @ self.filters

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, max_documents: int = 8_000, steps: int = 1_500, seed: int = 0
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses at most ``max_documents`` distinct texts, stratified evenly by language. Sampling
    is hash-based, so it is unaffected by row order or duplicate rows. Each text contributes one
    excerpt at a pseudorandom offset, which bounds the sample size regardless of text length.
    """
    sample = _sample_training_docs(docs, max_documents, seed)
    languages = tuple(sorted(set(sample["lang"].to_pylist())))
    rng = np.random.default_rng(seed)

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    num_inputs, num_filters = _FILTER_MASK.shape
    model = LanguageModel(
        languages,
        *(
            init_weights(0.5, 256, EMBEDDING_SIZE),
            init_weights(0.2, num_inputs, num_filters) * _FILTER_MASK,
        ),
        *(
            init_weights(0, num_filters),
            init_weights(0.1, num_filters, len(languages)),
            init_weights(0, len(languages)),
        ),
    )
    if len(languages) > 1:
        windows, row_indices, _ = _extract_windows(sample["text"].combine_chunks())
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()[
            row_indices
        ]
        _train(model, windows, labels, steps, rng)
    return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score``, keeping all rows, including duplicates.

    The prediction uses only ``text``, without truncation. Ties go to the language that sorts first.
    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
    has no languages.
    """

    def predict(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(texts)
        predicted_langs = pa.array(model.languages).take(probs.argmax(axis=1))
        return make_struct_array(lang=predicted_langs, score=probs.max(axis=1))

    prediction = apply_text_udf(predict, "lang string, score double", col("text"))
    is_classifiable = lit(bool(model.languages)) & col("text").rlike(LETTER_PATTERN)
    return docs.withColumns(
        {
            "lang_pred": when(is_classifiable, prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": when(is_classifiable, prediction["score"]).otherwise(0.0),
        }
    )


def _sample_training_docs(docs: DataFrame, max_documents: int, seed: int) -> pa.Table:
    labelled = docs.selectExpr("string(lang) AS lang", "string(text) AS text").filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    hashed = labelled.withColumn(
        "draw", expr(f"shiftrightunsigned(xxhash64({seed}, text), 1)")
    )
    with Scratch(docs.sparkSession) as scratch:
        lang_counts = hashed.groupBy("lang").agg(expr("count(DISTINCT draw) AS texts"))
        lang_counts = scratch.materialize(lang_counts)
        docs_per_lang = max(max_documents / max(lang_counts.count(), 1), 1)
        start_expr = f"1 + draw % greatest(length(text) - {_EXCERPT_CHARACTERS - 1}, 1)"
        ranked = hashed.join(broadcast_if_small(lang_counts), "lang").selectExpr(
            f"draw / {2**63}D * texts AS place",
            "lang",
            f"substring(text, int({start_expr}), {_EXCERPT_CHARACTERS}) AS text",
        )
        sampled = ranked.filter(col("place") < docs_per_lang).distinct()
        return sampled.orderBy("place", "lang", "text").limit(max_documents).toArrow()


def _train(
    model: LanguageModel,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train ``model`` in place using Adam with learning rate decay.

    Some windows are randomly truncated to simulate very short documents.
    """
    weights = model.weights()
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
        lengths = rng.integers(8, 3 * WINDOW_BYTES, (_BATCH_WINDOWS, 1))
        batch = _mask_windows(windows[batch_indices], lengths)
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        gradients = model.gradients(batch, labels[batch_indices])
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= learning_rate * m / (np.sqrt(v) + 1e-8)


def _extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split lowercased texts into windows, returned with their row indices and unpadded lengths.

    Consecutive windows overlap by a few bytes, so that no byte n-gram is lost at a boundary.
    """
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts), " ")
    row_indices, positions = ragged_indices(-(-np.diff(offsets) // WINDOW_BYTES))
    starts = offsets[row_indices] + positions * WINDOW_BYTES
    width = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    remaining = offsets[row_indices + 1] - starts
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return (
        _mask_windows(windows, remaining[:, None]),
        row_indices,
        np.minimum(remaining, WINDOW_BYTES),
    )


def _mask_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(windows.shape[1]) < lengths, windows, np.uint8(ord(" ")))


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return byte patches of the maximum filter width, indexed by position and window."""
    return sliding_window_view(
        windows.astype(np.intp), _MAX_FILTER_WIDTH, axis=1
    ).transpose(1, 0, 2)
