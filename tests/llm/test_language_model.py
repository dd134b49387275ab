"""Tests for Elias-Fano sequences, the n-gram trie and the language model against plain lists and counters."""

import bisect
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradehouse.llm.elias_fano import EliasFano
from gradehouse.llm.language_model import (
    SMOOTHING,
    open_model,
    score_texts,
    train_and_score,
    train_model,
)
from gradehouse.llm.ngram_trie import MISSING, Level, NgramTrie, distinct_prefixes
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, create_documents, generate_text
from tests.support import collect_by_key, values

# A token's probability is the product of at most two quantised values, each accurate to 1/12 in log2 space.
QUANTISATION_ERROR = 2 * np.log10(2) / 12

numbers = st.lists(st.integers(0, 70) | st.integers(0, 2**50), min_size=1, max_size=300)


@settings(deadline=None, database=None)
@given(numbers.map(sorted), numbers)
def test_elias_fano_lookups_match_sorted_list(sequence, targets):
    encoded = EliasFano.of(np.array(sequence))
    assert encoded.at(np.arange(len(sequence))).tolist() == sequence
    assert encoded.at(np.array([len(sequence) - 1])).tolist() == sequence[-1:]
    for queries in (targets[:1], targets + sequence):
        indices, found = encoded.successor(np.array(queries))
        assert indices.tolist() == [
            bisect.bisect_left(sequence, target) for target in queries
        ]
        assert found.tolist() == [target in sequence for target in queries]


def test_memory_mapped_trie_is_compact_and_lookups_are_exact(tmp_path):
    stored_ngrams, other_ngrams = np.random.default_rng(1).integers(
        60, size=(2, 3, 30_000)
    )
    NgramTrie(
        [Level.of(level) for level in distinct_prefixes(stored_ngrams)], {}
    ).write(str(tmp_path / "trie"))
    trie = NgramTrie.mapped(str(tmp_path / "trie"))
    assert (tmp_path / "trie").stat().st_size < 2 * 30_000 and not trie.levels[
        2
    ].ids.low.flags.owndata

    for queries in (np.hstack([stored_ngrams, other_ngrams]), other_ngrams[:, :20]):
        for length, (nodes, query_groups) in enumerate(
            trie.find(distinct_prefixes(queries)), 1
        ):
            node_by_prefix = {
                prefix: node
                for node, prefix in enumerate(
                    sorted(set(zip(*stored_ngrams[:length].tolist())))
                )
            }
            expected = [
                node_by_prefix.get(prefix, MISSING)
                for prefix in zip(*queries[:length].tolist())
            ]
            assert query_groups.spread(nodes).tolist() == expected


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *["the cat sat on the mat"] * 40,
        *(generate_text(rng, 80) for _ in range(60)),
    ]


@pytest.fixture(scope="module")
def model(spark, training, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    train_model(create_documents(spark, enumerate(training)), folder, block_bytes=8000)
    return open_model(spark, folder)


def test_scores_match_brute_force(spark, training, model):
    unseen = [
        "The CAT sat on the mat",
        "mat the on sat cat the",
        "never seen",
        generate_text(random.Random(2), 3000),
    ]
    texts = dict(enumerate(unseen + training)) | {None: "the cat"}
    scored = score_texts(
        create_documents(spark, texts.items()), model, block_bytes=5000
    )
    actual = collect_by_key(
        scored, "doc_id", "n_tokens", "n_known", "unigram_score", "score"
    )

    assert model.shards > 10 and model.vocabulary.shards > 1
    assert model.tokens == sum(len(brute_force.words(text)) + 1 for text in training)
    expected = brute_force.language_model_scores(training, texts, SMOOTHING)
    for doc_id, (
        num_tokens,
        num_known,
        unigram_score,
        trigram_score,
    ) in expected.items():
        assert actual[doc_id][:3] == (
            num_tokens,
            num_known,
            pytest.approx(unigram_score, rel=1e-12),
        )
        assert actual[doc_id][3] == pytest.approx(
            trigram_score, abs=QUANTISATION_ERROR * num_tokens
        )
    assert (
        actual[0][2] == pytest.approx(actual[1][2]) and actual[0][3] > actual[1][3] + 10
    )


def test_training_does_not_overwrite_existing_model(spark, model):
    with pytest.raises(FileExistsError):
        train_model(create_documents(spark, []), model.vocabulary.folder)


def test_empty_model_scores_zero_and_preserves_duplicate_rows(spark):
    empty_model, scores = train_and_score(create_documents(spark, []))
    assert values(
        score_texts(
            create_documents(spark, [(1, "a b")] * 2 + [(2, None)]), empty_model
        )
    ) == [
        (1, 3, 0, 0, 0),
        (1, 3, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]
    assert scores.isEmpty()
