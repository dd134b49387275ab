"""Tests for the CRF against brute-force enumeration and for its scores on held-out texts. Low-quality text is synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from gradehouse.llm.chain_crf import ChainCrf, SequenceBatch
from gradehouse.llm.quality import score_quality, train_quality_model
from tests.llm.support import EDGE_CASE_TEXTS, create_documents, generate_text
from tests.support import collect_by_key, create_df, values

LABELS_SCHEMA = "doc_id long, quality int"
NOISE_TRANSFORMS = [
    lambda line: line.upper().replace(" ", "!! "),
    lambda line: line.replace(" ", " | "),
    lambda line: " ".join(line.split()[:1] * 20),
]


def good_text(rng, lines):
    return "\n".join(
        generate_text(rng, rng.randint(5, 30)).capitalize() + "." for _ in range(lines)
    )


def bad_text(rng, lines):
    return "\n".join(
        map(rng.choice(NOISE_TRANSFORMS), good_text(rng, lines).split("\n"))
    )


def generate_corpus(seed, size):
    """Generate (doc_id, text) rows, with low-quality text for even ids."""
    rng = random.Random(seed)
    return [
        (doc_id, (good_text if doc_id % 2 else bad_text)(rng, rng.randint(1, 8)))
        for doc_id in range(size)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(200)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    return train_quality_model(
        create_documents(spark, generate_corpus(1, 200)),
        create_df(spark, LABELS_SCHEMA, *labels),
        sample_documents=150,
    )


def test_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 4])
    crf = ChainCrf(rng.normal(size=(5, 3)), rng.normal(size=(3, 3)))
    features = rng.normal(size=(8, 5))
    labels = rng.integers(3, size=8)

    def count_transitions(path):
        return sum(
            (np.outer(np.eye(3)[a], np.eye(3)[b]) for a, b in pairwise(path)),
            np.zeros((3, 3)),
        )

    marginals = np.zeros((8, 3))
    transition_gradient = np.zeros((3, 3))
    for indices in np.split(np.arange(8), np.cumsum(lengths)[:-1]):
        paths, scores = (
            list(product(range(3), repeat=len(indices))),
            features @ crf.emission,
        )
        weights = np.exp(
            [
                scores[indices, path].sum()
                + (count_transitions(path) * crf.transition).sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[indices, path] += probability
            transition_gradient += probability * (
                count_transitions(path) - count_transitions(labels[indices])
            )

    gradients = crf.gradients(features, labels, SequenceBatch(lengths))
    assert crf.marginals(features, SequenceBatch(lengths)) == pytest.approx(marginals)
    assert gradients.emission == pytest.approx(
        features.T @ (marginals - np.eye(3)[labels])
    )
    assert gradients.transition == pytest.approx(transition_gradient)


def test_classifies_held_out_documents(spark, model):
    scores = collect_by_key(
        score_quality(create_documents(spark, generate_corpus(2, 100)), model),
        "doc_id",
        "score",
    )
    assert {doc_id: round(score) for doc_id, score in scores.items()} == {
        doc_id: doc_id % 2 for doc_id in range(100)
    }


def test_long_mixed_text_is_scored_per_line_and_weighted_by_length(spark, model):
    rng = random.Random(3)
    good = good_text(rng, 3000)
    bad = bad_text(rng, 1000)
    [(_, score, line_scores)] = score_quality(
        create_documents(spark, [(1, f"{good}\n{bad}")]), model
    ).collect()
    assert np.mean(line_scores[:3000]) > 0.9 and np.mean(line_scores[3000:]) < 0.1
    assert score == pytest.approx(len(good) / (len(good) + len(bad)), abs=0.05)


def test_scores_edge_case_texts_and_duplicate_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x")] * 2
    scores = [
        score
        for _, score in values(
            score_quality(create_documents(spark, rows), model), "doc_id", "score"
        )
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[::2] == pytest.approx(scores[1::2])


def test_model_trained_without_labels_returns_neutral_score(spark):
    empty_model = train_quality_model(
        create_documents(spark, []), create_df(spark, LABELS_SCHEMA)
    )
    assert values(
        score_quality(create_documents(spark, [(1, "a\nb")]), empty_model), "score"
    ) == [0.5]
    assert score_quality(create_documents(spark, []), empty_model).isEmpty()
