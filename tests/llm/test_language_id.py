"""Tests for bidirectional GRU gradients and for language identification on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gradehouse.llm.gru import PADDING, BidirectionalGru, Direction
from gradehouse.llm.language_id import identify_language, train_identifier
from tests.llm.support import EDGE_CASE_TEXTS, create_documents, generate_text
from tests.support import collect_by_key, values

LANGUAGES = ["aa", "bb", "cc"]


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 400 + ["bb", "cc"] * 10)
    ]
    invalid_rows = [
        (500, generate_text(rng, 60), None),
        (501, None, "dd"),
        (None, "123", "ee"),
    ]
    return train_identifier(
        create_documents(spark, rows + invalid_rows), sample_documents=100, steps=80
    )


def test_backpropagation_through_time_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    weights = [
        parameter.astype(float)
        for parameter in BidirectionalGru.initial(3, 2, rng).parameters()
    ]
    network = BidirectionalGru(
        Direction(*weights[:2]), Direction(*weights[2:4]), *weights[4:]
    )
    symbols = rng.integers(4, size=(7, 5))
    labels = rng.integers(2, size=5)
    symbols[4:, 0] = PADDING

    def compute_loss():
        return -np.log(network.label_positions(symbols)[:, labels, np.arange(5)])[
            symbols != PADDING
        ].mean()

    for parameter, gradient in zip(weights, network.gradients(symbols, labels)):
        step = rng.normal(0, 1e-7, parameter.shape)
        loss_before = compute_loss()
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_identifies_language_of_held_out_texts(spark, identifier):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, rng.choice([5, 50, 500]), lang), lang)
        for doc_id, lang in enumerate(LANGUAGES * 30)
    ]
    predictions = collect_by_key(
        identify_language(create_documents(spark, rows), identifier),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert identifier.languages == LANGUAGES
    assert all(
        predictions[doc_id][0] == lang and 0.5 < predictions[doc_id][1] <= 1
        for doc_id, _, lang in rows
    )


def test_long_mixed_text_probabilities_match_byte_proportions(identifier):
    rng = random.Random(4)
    parts = [
        generate_text(rng, num_words, lang)
        for lang, num_words in zip(LANGUAGES, (20_000, 60_000, 10_000))
    ]
    sizes = np.array([len(part.encode()) for part in parts])
    assert identifier.probabilities(pa.array(["".join(parts)]))[0] == pytest.approx(
        sizes / sizes.sum(), abs=0.02
    )


def test_text_without_letters_is_undetermined_and_duplicates_get_same_language(
    spark, identifier
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "thered")] * 2
    predictions = values(
        identify_language(
            create_documents(spark, rows),
            identifier,
            keep=["doc_id", "text", "score", "rank"],
        )
    )
    assert len(predictions) == len(rows) and [row[:4] for row in predictions[::2]] == [
        row[:4] for row in predictions[1::2]
    ]
    for _, text, passthrough_value, lang, score in predictions:
        assert passthrough_value == "own" and ((lang, score) == ("und", 0)) == (
            not any(map(str.isalpha, text or ""))
        )


def test_identifier_trained_on_empty_corpus_predicts_undetermined(spark):
    empty_model = train_identifier(create_documents(spark, []))
    assert values(
        identify_language(create_documents(spark, [(1, "thered")]), empty_model)
    ) == [(1, "und", 0)]
    assert identify_language(create_documents(spark, []), empty_model).isEmpty()
