"""Approximate nearest neighbour search using shifted Hilbert curves (based on Liao, Lopez and Leutenegger, 2001).

A range-partitioned sort on the Hilbert keys assigns each distinct vector a position on each curve. A query's
candidates are the vectors within a window around its position; candidates from all curves are merged and ranked by
exact distance. The window is calibrated to the smallest that reaches the target recall against brute force on probes.
"""

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gradehouse.llm.arrays import segment_ids, segment_positions
from gradehouse.llm.frames import materialise
from gradehouse.llm.hilbert import ShiftedCurves
from gradehouse.operators.ranking import rank_large_groups
from gradehouse.storage.table import empty_frame

log = logging.getLogger(__name__)

NUM_CURVES = 24
NUM_AXES = 15
TARGET_RECALL = 0.97
SAMPLE_VECTORS = 2048
NUM_PROBES = 256

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATE_SCHEMA = "query long, score double, vec_id long"
_SMALLEST_SECTION, _LARGEST_SECTION = 256, 4096
_QUERY_BATCH_SIZE = 256


def _to_matrix(points: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert the `vector` column to a float64 matrix, zero-padding short vectors."""
    lengths = np.asarray(pc.list_value_length(points["vector"]))
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = np.asarray(
        pc.list_flatten(points["vector"])
    )
    return matrix


def _find_local_neighbours(
    queries: pa.Table,
    points: pa.Table,
    dimensions: int,
    k: int,
    candidate_mask: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Find each query's `k` nearest candidate rows. Return query indices, point indices and _CANDIDATE_SCHEMA columns."""
    query_matrix = _to_matrix(queries, dimensions)
    point_matrix = _to_matrix(points, dimensions)
    sq_norms = (query_matrix**2).sum(axis=1)[:, None] + (point_matrix**2).sum(axis=1)
    approx_sq_distances = np.where(
        candidate_mask, sq_norms - 2 * query_matrix @ point_matrix.T, np.inf
    )
    # The dot-product expansion is fast but loses precision, so it only prefilters candidates for the exact distance.
    tolerance = 1e-12 * sq_norms
    kth = min(k, len(point_matrix)) - 1
    cutoff = np.partition(approx_sq_distances + tolerance, kth, axis=1)[:, kth, None]
    query_idx, point_idx = np.nonzero(
        (approx_sq_distances - tolerance <= cutoff) & candidate_mask
    )
    distances = np.sqrt(
        ((query_matrix[query_idx] - point_matrix[point_idx]) ** 2).sum(axis=1)
    )

    id_lists = points["ids"].take(point_idx)
    pairs = segment_ids(np.asarray(pc.list_value_length(id_lists)))
    ids = np.asarray(pc.list_flatten(id_lists))
    top_k = np.lexsort((ids, distances[pairs], query_idx[pairs]))[
        segment_positions(np.bincount(query_idx[pairs])) < k
    ]
    pairs = pairs[top_k]
    neighbours = {
        "query": queries["point"].take(query_idx[pairs]),
        "score": distances[pairs],
        "vec_id": ids[top_k],
    }
    return query_idx[pairs], point_idx[pairs], neighbours


def _top_n_per_group(
    df: DataFrame, group_col: str, order_cols: list[str], n: int
) -> DataFrame:
    """Keep the rows with a dense rank of at most `n` in each group. The limit is applied map-side before the shuffle."""
    ranked_df = df.withColumn(
        "rank", dense_rank().over(Window.partitionBy(group_col).orderBy(*order_cols))
    )
    return ranked_df.filter(col("rank") <= n).drop("rank")


def _deduplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct vector with its `k` smallest ids, as no others can appear in a top-`k` result."""
    grouped = _top_n_per_group(df, "point", ["vec_id"], k).groupBy("point")
    points = grouped.agg(
        sort_array(collect_set("vec_id")).alias("ids"), first("vector").alias("vector")
    )
    return materialise(
        points.join(
            df.groupBy("point").agg(bool_or("is_query").alias("is_query")), "point"
        )
    )


def _build_curve_index(points: DataFrame, curves: ShiftedCurves) -> DataFrame:
    """Add a `places` column holding each point's position on every curve."""

    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(
                curves.keys(_to_matrix(batch, len(curves.centre)))
            ):
                columns = [np.full(len(keys), curve), keys, batch["point"]]
                yield pa.record_batch(columns, ["curve", "key", "point"])

    keys_df = materialise(
        points.mapInArrow(compute_keys, "curve long, key long, point long")
    )
    positions = sort_array(collect_list(struct("curve", "place")))["place"].alias(
        "places"
    )
    ranked_df = rank_large_groups(keys_df, ["curve"], [col("key"), col("point")])
    return materialise(points.join(ranked_df.groupBy("point").agg(positions), "point"))


def _calibrate_window(
    index: DataFrame, probes: pa.Table, dimensions: int, k: int, target_recall: float
) -> int:
    """Return the smallest window (at least `k`) whose recall@k on the probes, over all curves, meets the target."""

    def get_positions(points: pa.Table) -> np.ndarray:
        return np.asarray(pc.list_flatten(points["places"])).reshape(len(points), -1)

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for points in map(pa.table, batches):
            probe_idx, point_idx, neighbours = _find_local_neighbours(
                probes, points, dimensions, k + 1
            )
            gaps = np.abs(
                get_positions(probes)[probe_idx] - get_positions(points)[point_idx]
            ).min(axis=1)
            yield from pa.table(neighbours | {"gap": gaps}).to_batches()

    ground_truth = _top_n_per_group(
        index.mapInArrow(search_brute_force, f"{_CANDIDATE_SCHEMA}, gap long"),
        "query",
        ["score", "vec_id"],
        k + 1,
    )
    required_window = (
        ground_truth.filter("gap > 0")
        .agg(ceil(percentile("gap", target_recall)))
        .first()[0]
    )
    return max(required_window or 0, k)


def _search_index(index: DataFrame, window: int, dimensions: int, k: int) -> DataFrame:
    """Return, for each `query` point, a sorted `nearest` array of the top `k` rows in its windows, including its own.

    Each curve is partitioned into bounded sections, and a query is replicated to every section its window overlaps.
    """
    section_size = min(max(window, _SMALLEST_SECTION), _LARGEST_SECTION)

    def search_section(section: pa.Table) -> pa.Table:
        points = section.filter(section["at_home"])
        queries = section.filter(section["is_query"])
        results = []
        for start in range(0, len(queries) or 1, _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            in_window = (
                np.abs(
                    np.asarray(batch["place"])[:, None] - np.asarray(points["place"])
                )
                <= window
            )
            results.append(
                pa.table(
                    _find_local_neighbours(batch, points, dimensions, k, in_window)[2]
                )
            )
        return pa.concat_tables(results)

    def get_section(position: Column) -> Column:
        return floor(
            least(greatest(position, lit(1)), lit(max_position)) / section_size
        )

    max_position = index.count()
    position = col("place")
    radius = when(col("is_query"), window).otherwise(0)
    candidates = (
        index.select(
            "point",
            "ids",
            "vector",
            "is_query",
            posexplode("places").alias("curve", "place"),
        )
        .withColumn(
            "section",
            explode(
                sequence(get_section(position - radius), get_section(position + radius))
            ),
        )
        .withColumn("at_home", col("section") == get_section(position))
        .groupBy("curve", "section")
        .applyInArrow(search_section, _CANDIDATE_SCHEMA)
    )
    grouped = _top_n_per_group(candidates, "query", ["score", "vec_id"], k).groupBy(
        "query"
    )
    return grouped.agg(
        sort_array(collect_set(struct("score", "vec_id"))).alias("nearest")
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    num_curves: int = NUM_CURVES,
    num_axes: int = NUM_AXES,
    window: int | None = None,
    target_recall: float = TARGET_RECALL,
    sample_vectors: int = SAMPLE_VECTORS,
    probes: int = NUM_PROBES,
    seed: int = 0,
) -> DataFrame:
    """Find `k` approximate nearest neighbours of each (`vec_id`, `embedding`) row matching `is_query`, excluding itself.

    Returns `query_id`, 1-based `rank`, `vec_id` and `score`, the exact Euclidean distance; ties go to the smaller id.
    All rows are indexed. The grid scale is fitted on at most `sample_vectors` vectors. If no `window` is given, it
    is calibrated by brute-force search for at most `probes` vectors, preferring query vectors.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite component.
    Duplicate rows count once, and identical vectors are detected by a 64-bit hash.
    Shorter vectors are zero-padded to the length of the longest.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    ).select(
        col("vec_id").cast("long"),
        col("embedding").alias("vector"),
        xxhash64("embedding").alias("point"),
        coalesce(is_query, lit(False)).alias("is_query"),
    )
    points = _deduplicate_vectors(valid_df, k + 1)
    dimensions = points.agg(F.max(size("vector"))).first()[0]
    if dimensions is None:
        return empty_frame(vectors.sparkSession, _RESULT_SCHEMA)

    sample = points.orderBy("point").limit(sample_vectors).toArrow()
    index = _build_curve_index(
        points,
        ShiftedCurves.fitted(
            _to_matrix(sample, dimensions), num_curves, num_axes, seed
        ),
    )
    if window is None:
        probe_points = index.orderBy(desc("is_query"), "point").limit(probes).toArrow()
        window = _calibrate_window(index, probe_points, dimensions, k, target_recall)
        log.info(
            "a window of %d places gives %d probes a recall of %.2f",
            window,
            len(probe_points),
            target_recall,
        )

    queries = (
        valid_df.filter("is_query")
        .select(col("vec_id").alias("query_id"), col("point").alias("query"))
        .distinct()
    )
    neighbours = F.slice(
        F.filter("nearest", lambda row: row["vec_id"] != col("query_id")), 1, k
    )
    return (
        queries.join(_search_index(index, window, dimensions, k + 1), "query")
        .select("query_id", posexplode(neighbours).alias("place", "found"))
        .select(
            "query_id", (col("place") + 1).alias("rank"), "found.vec_id", "found.score"
        )
    )
