"""Tests for Hilbert curve nearest-neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from gradehouse.llm.hilbert import hilbert_keys
from gradehouse.llm.neighbours import find_nearest_neighbours
from tests.llm import brute_force
from tests.llm.support import table, with_clashing_columns
from tests.support import values

SCHEMA = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])


def search(spark, rows, query_predicate, **options):
    return values(
        find_nearest_neighbours(
            with_clashing_columns(table(spark, SCHEMA, rows)),
            expr(query_predicate),
            **options
        )
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.indices([1 << bits] * axes).reshape(axes, -1)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert set(np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0)) == {1}


@pytest.mark.parametrize(
    ("intrinsic", "widest_window"), [(3, 30), (48, 600)], ids=["structured", "uniform"]
)
def test_adaptive_window_meets_target_recall(spark, caplog, intrinsic, widest_window):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(48, intrinsic)))[0].T
    vectors = dict(
        enumerate(
            (rng.normal(size=(3000, intrinsic)) @ basis).astype(np.float32).tolist()
        )
    )
    with caplog.at_level("INFO", "gradehouse"):
        actual = search(spark, vectors.items(), "vec_id % 10 = 0", probes=100)

    expected = brute_force.nearest(vectors, range(0, 3000, 10), 10)
    distances = {
        (query, neighbour): distance
        for query, neighbours in expected.items()
        for neighbour, distance in neighbours
    }
    hits = [
        (score, distances[query, neighbour])
        for query, _, neighbour, score in actual
        if (query, neighbour) in distances
    ]
    assert [row[:2] for row in actual] == [
        (query, rank) for query in expected for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert len(hits) >= 0.9 * len(distances)
    assert [score for score, _ in hits] == pytest.approx(
        [exact for _, exact in hits], rel=1e-12
    )
    assert caplog.records[-1].args[0] <= widest_window


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_vectors = {
        1: [1, 0],
        2: [0, 1],
        3: [-1, 0],
        4: [0, -1],
        **dict.fromkeys(range(10, 400), [3, 3]),
    }
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [float("nan"), 1],
        [1, float("-inf")],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1, 0]),
        (5, [2]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, 1000),
    ]
    actual = search(spark, rows, "vec_id IN (1, 11, 399) OR vec_id >= 1000", k=4)

    expected = brute_force.nearest(valid_vectors | {5: [2, 0]}, [1, 11, 399], 4)
    assert actual == [
        (query, rank, *row)
        for query, neighbours in expected.items()
        for rank, row in enumerate(neighbours, 1)
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert search(spark, rows, "true") == []
