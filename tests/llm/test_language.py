"""Tests for language identification: gradients, held-out accuracy and edge cases."""

import dataclasses
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from wakeline.llm.language import fit_language_model, with_language
from wakeline.llm.queries import language_predictions, read_documents

TRAINING_ROWS = [
    (n, prose(Random(n), 150, lang), lang)
    for n, lang in enumerate(list(LANGUAGES) * 15)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (None, "123", "xx"), (None, "no label", None)]
    return fit_language_model(
        make_documents_df(spark, TRAINING_ROWS + invalid_rows), steps=200
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    float64_model = type(model)(
        model.languages, *(weight.astype(float) for weight in model.weights())
    )
    windows = rng.integers(256, size=(6, 68))
    labels = rng.integers(3, size=6)

    def compute_loss():
        probabilities = float64_model._classify(
            float64_model._convolve(windows)[1].max(axis=0)
        )[1]
        return -np.log(probabilities[np.arange(6), labels]).mean()

    for weight, gradient in zip(
        float64_model.weights(), float64_model.gradients(windows, labels)
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weight.flat[max_index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )
        weight.flat[max_index] -= 1e-6


def test_held_out_accuracy(spark, sample):
    predictions = language_predictions(spark, sample).join(
        read_documents(spark, sample), "doc_id"
    )
    held_out_fraction, accuracy = predictions.selectExpr(
        "avg(int(held_out))", "avg(int(lang = lang_pred)) FILTER (WHERE held_out)"
    ).first()
    assert held_out_fraction == pytest.approx(0.2, abs=0.05) and accuracy > 0.97


def test_prediction_uses_full_text(spark, model):
    rng = Random(1)
    text = f"{prose(rng, 10_000, 'ka')} {prose(rng, 30_000, 'lo')}"
    (row,) = with_language(make_documents_df(spark, [(1, text, "ka")]), model).collect()
    assert (row.lang_pred, row.score) == ("lo", pytest.approx(0.78, abs=0.05))


def test_handles_edge_case_texts(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
    )
    result = with_language(docs, model).collect()
    assert model.languages == tuple(LANGUAGES) and len(result) == 2 * len(
        EDGE_CASE_TEXTS
    )
    for row in result:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in LANGUAGES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


@pytest.mark.parametrize(("label", "expected"), [(None, ("und", 0)), ("ka", ("ka", 1))])
def test_handles_fewer_than_two_languages(spark, label, expected):
    docs = make_documents_df(spark, [(1, "kari", label)])
    predictions = with_language(docs, fit_language_model(docs))
    assert predictions.select("lang_pred", "score").first() == expected


def test_capped_training_sample_ignores_row_order_and_duplicates(spark):
    first_model, second_model = (
        fit_language_model(make_documents_df(spark, rows), max_documents=12, steps=5)
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 50)
    )
    assert all(
        map(
            np.array_equal,
            dataclasses.astuple(first_model),
            dataclasses.astuple(second_model),
        )
    )
