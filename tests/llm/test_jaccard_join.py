"""Tests for prefix signatures, connected components and the Jaccard join against an all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from gradehouse.llm.components import connected_components
from gradehouse.llm.jaccard_join import JaccardJoin
from gradehouse.llm.prefix_signatures import prefix_signatures
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    replace_random_words,
    generate_templated_texts,
    generate_text,
)
from tests.support import (
    collect_by_key,
    measure_shuffle_bytes,
    create_df,
    settings,
    values,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = generate_text(rng, 150)
    long_text = generate_text(rng, 20_000)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    numbered_words = [f"w{number}" for number in range(12)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base, base.upper()] * 10,
        *(replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(80)),
        *chain,
        *(" ".join(numbered_words[:size]) for size in range(1, 13)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(60)),
        *(f"{base[:400]} {generate_text(rng, rng.randint(0, 30))}" for _ in range(40)),
        long_text,
        replace_random_words(rng, long_text, 200),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1), Fraction(9, 10), Fraction(4, 5), Fraction(1, 2), Fraction(1, 5)],
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 120), 1000, 5000]:
        tokens = np.sort(rng.integers(2**64, size=union_size, dtype=np.uint64))
        levels = rng.integers(rng.integers(1, 13), 14, union_size)
        symmetric_diff = rng.permutation(union_size)[
            : int(union_size * (1 - threshold))
        ]
        sets = [
            np.delete(np.arange(union_size), excluded)
            for excluded in np.split(
                symmetric_diff, [rng.integers(len(symmetric_diff) + 1)]
            )
        ]
        results = [
            prefix_signatures(tokens[indices], levels[indices], threshold)
            for indices in sets
        ]
        left, right = (
            signatures[overlap_bounds >= union_size - len(symmetric_diff)]
            for signatures, overlap_bounds in results
        )
        assert len(np.intersect1d(left, right))


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.sort(
        np.random.default_rng(2).integers(2**64, size=199, dtype=np.uint64)
    )
    sets_sharing_first_token = tokens[::2], np.append(tokens[0], tokens[1::2])

    def count_shared_signatures(level):
        left, right = (
            prefix_signatures(token_set, np.full(100, level), Fraction(9, 10))[0]
            for token_set in sets_sharing_first_token
        )
        return len(np.intersect1d(left, right))

    assert [count_shared_signatures(level) for level in (1, 6, 12)] == [1, 0, 0]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, edges_per_task
):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    expected = brute_force.components(range(400), edges)
    actual = collect_by_key(
        connected_components(
            create_df(spark, "a long, b long", *edges), edges_per_task
        ),
        "node",
        "root",
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


@pytest.mark.parametrize(
    ("width", "threshold", "classes"), [(3, 0.9, (32, 1024)), (5, 0.8, (2, 8))]
)
def test_groups_classes_and_links_match_brute_force(
    spark, texts, width, threshold, classes
):
    sets = {
        doc_id: brute_force.shingle_set(text, width) for doc_id, text in texts.items()
    }
    links = brute_force.jaccard_pairs(sets, threshold)
    groups = brute_force.components(sets, links)
    class_ids = brute_force.components(
        sets,
        [
            pair
            for pair, (overlap, union_size) in links.items()
            if overlap == union_size
        ],
    )

    join = JaccardJoin(
        create_documents(spark, texts.items()),
        width,
        threshold,
        classes,
        block_bytes=20_000,
    )
    assert values(join.groups()) == [
        (doc_id, len(shingles), groups[doc_id]) for doc_id, shingles in sets.items()
    ]
    assert collect_by_key(join.classes(), "doc_id", "class_id") == class_ids
    class_links = [
        (a, b, *sizes)
        for (a, b), sizes in links.items()
        if (a, b) == (class_ids[a], class_ids[b])
    ]
    assert values(join.links()) == class_links


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(4)
    candidate_counts = []
    original_verified = JaccardJoin._verified
    base = generate_text(rng, 200)

    def spy_verified(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verified(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    groups = JaccardJoin(
        create_documents(
            spark,
            [(doc_id, replace_random_words(rng, base, 2)) for doc_id in range(1500)],
        )
    ).groups()
    assert set(values(groups, "component_id")) == {0}
    assert sum(candidate_counts) < 30 * 1500


def test_groups_are_exact_with_multiple_pivot_passes(spark, monkeypatch):
    templated_texts = generate_templated_texts(random.Random(5), 400)
    calls = []
    original_contested = JaccardJoin._contested
    sets = {
        doc_id: brute_force.shingle_set(text, 3)
        for doc_id, text in enumerate(templated_texts)
    }

    def spy_contested(join, postings):
        calls.append(postings)
        return original_contested(join, postings)

    monkeypatch.setattr(JaccardJoin, "_contested", spy_contested)
    groups = collect_by_key(
        JaccardJoin(
            create_documents(spark, enumerate(templated_texts)), 3, 0.9
        ).groups(),
        "doc_id",
        "component_id",
    )
    assert groups == brute_force.components(sets, brute_force.jaccard_pairs(sets, 0.9))
    assert len(calls) > 1


def test_verification_shuffles_only_candidate_shingle_sets(spark):
    rng = random.Random(6)
    duplicated_texts = [generate_text(rng, 2000) for _ in range(10)]
    base = generate_text(rng, 200)
    join = JaccardJoin(
        create_documents(
            spark,
            enumerate(
                [*duplicated_texts * 10, base, replace_random_words(rng, base, 1)]
            ),
        ),
        3,
        0.9,
    )
    total_shingle_bytes = 8 * sum(values(join.classes(), "n_shingles"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffle_bytes(spark, lambda: join.links().collect())
            < total_shingle_bytes / 2
        )
    assert values(join.links(), "class_a", "class_b") == [(100, 101)]


def test_preserves_rows_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (7, "A  b"),
        (None, "alone"),
        (8, None),
        (9, None),
    ]
    assert values(
        JaccardJoin(create_documents(spark, rows)).groups(), "doc_id", "component_id"
    ) == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (8, 8),
        (9, 9),
    ]


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin(create_documents(spark, [])).groups().isEmpty()
