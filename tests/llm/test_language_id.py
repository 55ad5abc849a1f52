"""Tests for the GRU network and language identification, using synthetic languages."""

import numpy as np
import pytest

from foreloom.functions.frames import create_from_records
from foreloom.llm.kernels.gru import PADDING, Network
from foreloom.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    make_corpus,
    get_sorted_ids,
    generate_words,
)

# The first two languages have identical letter frequencies, so only the order of bytes distinguishes them.
SYLLABLES = {"kat": "kat lom rep", "tak": "tak mol per", "zhu": "жу ли на"}
LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(language: str, n_words: int, seed: object) -> str:
    return " ".join(generate_words(n_words, seed, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, 30, seed), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    return fit_language_model(
        create_from_records(
            spark, [*rows, (None, "xx"), ("12", "xx"), ("abc", None)], LABELLED_SCHEMA
        )
    )


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(3 * weights.astype(np.float64) for weights in Network.random(3, 2, rng))
    )
    symbols = np.array([[1, 2], [2, 0], [0, PADDING], [1, PADDING]])
    labels = np.array([0, 1])

    def compute_loss() -> float:
        true_label_probs = np.take_along_axis(
            network.label_positions(symbols), np.tile(labels, (1, 4, 1)), axis=0
        )[0]
        return -np.log(true_label_probs[symbols != PADDING]).mean()

    for weights, gradient in zip(network, network.gradients(symbols, labels)):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )


def test_prediction_uses_bidirectional_context_and_ignores_padding():
    network = Network.random(4, 2, np.random.default_rng(0))

    def predict_middle(*symbols: int) -> float:
        return network.label_positions(np.array(symbols)[:, None])[0, 1, 0]

    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)
    assert predict_middle(1, 2, 3, PADDING, PADDING) == pytest.approx(
        predict_middle(1, 2, 3)
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (doc_id, generate_language_text(language, 8, f"new{doc_id}"))
        for doc_id, language in enumerate([*SYLLABLES] * 10)
    ]
    predictions = (
        identify_languages(make_corpus(spark, rows), model).orderBy("doc_id").collect()
    )
    assert model.languages == list(SYLLABLES)
    assert [row.lang_pred for row in predictions] == [*SYLLABLES] * 10 and min(
        row.score for row in predictions
    ) > 0.8


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_language_text('kat', 5000, 1)} {generate_language_text('tak', 15_000, 2)}"
    row = identify_languages(make_corpus(spark, [(1, text)]), model).first()
    assert row.lang_pred == "tak" and dict(row.shares) == pytest.approx(
        {"kat": 0.25, "tak": 0.75}, abs=0.05
    )


def test_handles_edge_cases_and_empty_inputs(spark, model):
    rows = identify_languages(make_corpus(spark, EDGE_CASE_ROWS), model).collect()
    assert get_sorted_ids(rows) == EDGE_CASE_IDS and all(
        0 <= row.score <= 1 for row in rows
    )
    assert get_sorted_ids([row for row in rows if row.lang_pred == UNDETERMINED]) == [
        1,
        2,
        3,
        None,
    ]
    assert identify_languages(
        make_corpus(spark, [(1, "12 + 3 😀")]), model
    ).collect() == [(1, UNDETERMINED, 0, [])]
    assert identify_languages(make_corpus(spark, []), model).collect() == []
    empty_model = fit_language_model(create_from_records(spark, [], LABELLED_SCHEMA))
    assert identify_languages(
        make_corpus(spark, [(1, "word")]), empty_model
    ).collect() == [(1, UNDETERMINED, 0, [])]
