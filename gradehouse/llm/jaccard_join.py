"""An exact Jaccard self-join on word shingles, using token-combination prefix filtering and verification.

Documents with identical shingle sets are first deduplicated into one node. Groups need only enough links to be
connected, so nodes that share a signature are verified against a single pivot rather than pairwise. Unresolved
candidates are then verified pairwise, but only across different groups. No link that could change a group is skipped.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    shiftleft,
    xxhash64,
)

from gradehouse.llm.blocks import BLOCK_BYTES
from gradehouse.llm.components import connected_components
from gradehouse.llm.frames import materialise, collect_sum
from gradehouse.llm.prefix_signatures import CLASS_FREQUENCIES
from gradehouse.llm.shingles import build_set_signatures
from gradehouse.operators.joins import broadcast_if_few_rows

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_SHINGLES_PER_TILE = 4_000_000
# Keep trying new pivots while unresolved pairs far outnumber the postings and each round resolves enough of them.
_PAIRS_PER_POSTING = 32
_MAX_REMAINING_RATIO = 0.75
_POSTING_COLUMNS = ("node", "group", "size", "reach")


def _compute_intersections(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """Compute the intersection and union sizes for each pair in one tile."""
    node_buffers = zip(sets["node"].to_pylist(), sets["shingles"].to_pylist())
    shingles = {node: np.frombuffer(buffer, np.uint64) for node, buffer in node_buffers}
    intersections, unions = np.zeros((2, len(pairs)), np.int64)
    for index, (a, b) in enumerate(
        zip(pairs["a"].to_numpy().tolist(), pairs["b"].to_numpy().tolist())
    ):
        set_a, set_b = shingles[a], shingles[b]
        intersections[index] = np.count_nonzero(
            set_a.take(set_a.searchsorted(set_b), mode="clip") == set_b
        )
        unions[index] = len(set_a) + len(set_b) - intersections[index]
    return pa.table(
        {
            "a": pairs["a"],
            "b": pairs["b"],
            "intersection": intersections,
            "union": unions,
        }
    )


def _assign_groups(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Set each row's `group` to the root of its `node`, defaulting to the node itself."""
    with_roots = df.join(broadcast_if_few_rows(roots), "node", "left")
    return with_roots.withColumn("group", coalesce("root", "node")).drop("root")


def _select_pivots(postings: DataFrame, min_postings: int) -> DataFrame:
    """Select a pivot for each signature that has at least `min_postings` postings.

    The pivot is the posting with the fewest preceding rare shingles, as it is the likeliest centre of its posting list.
    """
    pivot_rank = shiftleft(col("size") - col("reach"), 32) + F.hash("node")
    pivot_columns = [min_by(name, pivot_rank).alias(name) for name in _POSTING_COLUMNS]
    return materialise(
        postings.groupBy("signature")
        .agg(*pivot_columns, count("*").alias("n"))
        .filter(col("n") >= min_postings)
    )


class JaccardJoin:
    """Links documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle; a
    null text or one without words has no shingles and matches nothing. The threshold is inclusive. Every row is
    treated as a separate document, regardless of its id. Shingles are compared by their 64-bit hashes.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        class_frequencies: Sequence[int] = CLASS_FREQUENCIES,
        block_bytes: int = BLOCK_BYTES,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs at least one word"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._sets = build_set_signatures(
            docs, shingle_words, self._threshold, class_frequencies, block_bytes
        )
        sets_by_digest = self._sets.dropna(subset="digest").groupBy("digest")
        self._classes = materialise(
            sets_by_digest.agg(
                F.min("row").alias("node"), F.min("doc_id").alias("class_id")
            )
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (numerator + denominator) * overlap >= numerator * total_size

    def _postings(self) -> DataFrame:
        """Build the inverted index: one row per `signature` and `node`, with `size` and `reach`.

        Each node starts in its own `group`.
        """
        nodes = self._sets.withColumnRenamed("row", "node").join(
            broadcast_if_few_rows(self._classes), "node", "left_semi"
        )
        entries = arrays_zip(
            col("signatures").alias("signature"), col("reaches").alias("reach")
        )
        return nodes.select("node", col("node").alias("group"), "size", inline(entries))

    def _contested(self, postings: DataFrame) -> DataFrame:
        """Keep postings that share a signature with another group and have enough `reach` to match its smallest set.

        `is_outsider` flags postings outside the largest group in their posting list, and `rivals` is the list's length.
        """
        postings = postings.select("signature", *_POSTING_COLUMNS)
        group_stats = postings.groupBy("signature", "group").agg(
            count("*").alias("n"), F.min("size").alias("size")
        )
        signature_stats = group_stats.groupBy("signature").agg(
            count("*").alias("groups"),
            max_by("group", "n").alias("main"),
            F.sum("n").alias("rivals"),
            F.min("size").alias("smallest"),
        )
        return materialise(
            postings.join(
                broadcast_if_few_rows(
                    materialise(signature_stats.filter("groups > 1"))
                ),
                "signature",
            )
            .filter(self._is_enough(col("reach"), col("size") + col("smallest")))
            .select(
                "signature",
                *_POSTING_COLUMNS,
                "rivals",
                (col("group") != col("main")).alias("is_outsider"),
            )
        )

    def _candidates(self, postings: DataFrame, other_postings: DataFrame) -> DataFrame:
        """Return distinct cross-group pairs `a` < `b` that share a signature and pass the positional filter."""
        total_size = col("size") + col("other_size")
        others = other_postings.select(
            "signature",
            *(col(name).alias(f"other_{name}") for name in _POSTING_COLUMNS),
        )
        return (
            postings.join(broadcast_if_few_rows(others), "signature")
            .filter(
                (col("group") != col("other_group"))
                & self._is_enough(least("reach", "other_reach"), total_size)
            )
            .select(
                least("node", "other_node"), greatest("node", "other_node"), total_size
            )
            .toDF("a", "b", "sizes")
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their `intersection` and `union` sizes.

        Pairs are hash-partitioned into a square grid of tiles, and each set is sent once to every tile that needs it.
        Later passes involve only a few of the sets, and avoid shuffling the rest.
        """
        candidates = materialise(candidates)
        grid_size = (
            math.isqrt(collect_sum(candidates, "sizes") // _SHINGLES_PER_TILE) + 1
        )
        tile_row, tile_col = (pmod(xxhash64(node), lit(grid_size)) for node in "ab")
        pairs = candidates.select(
            (tile_row * grid_size + tile_col).alias("tile"), "a", "b"
        )
        node_tiles = pairs.withColumn("node", explode(array("a", "b")))
        nodes = broadcast_if_few_rows(materialise(node_tiles.select("node").distinct()))
        shingles = (
            self._sets.select(col("row").alias("node"), "shingles")
            .dropna()
            .join(nodes, "node", "left_semi")
        )
        sets = (
            node_tiles.groupBy("node")
            .agg(collect_set("tile").alias("tiles"))
            .join(shingles, "node")
            .select("node", "shingles", explode("tiles").alias("to_tile"))
        )
        overlaps = pairs.groupBy("tile").cogroup(sets.groupBy("to_tile"))
        overlaps = overlaps.applyInArrow(
            _compute_intersections, "a long, b long, intersection long, union long"
        )
        return overlaps.filter(
            self._is_enough(col("intersection"), col("intersection") + col("union"))
        )

    def _roots(self) -> DataFrame:
        """Map each linked `node` to the `root` of its connected component."""
        postings = self._postings()

        def find_links(other_postings: DataFrame) -> DataFrame:
            return self._verified(self._candidates(postings, other_postings)).select(
                "a", "b"
            )

        roots = connected_components(
            find_links(_select_pivots(postings, min_postings=2))
        )
        prev_num_pairs = math.inf
        while True:
            postings = self._contested(_assign_groups(postings, roots))
            minority_postings = postings.filter("is_outsider")
            num_pairs = collect_sum(minority_postings, col("rivals").cast("double"))
            if not num_pairs:
                return roots
            if (
                num_pairs <= _PAIRS_PER_POSTING * postings.count()
                or num_pairs > _MAX_REMAINING_RATIO * prev_num_pairs
            ):
                return connected_components(find_links(minority_postings).union(roots))
            roots = connected_components(
                find_links(_select_pivots(minority_postings, min_postings=1)).union(
                    roots
                )
            )
            prev_num_pairs = num_pairs

    def _labelled(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Label every row by joining on its set's `digest`, falling back to its own `doc_id`."""
        labelled = self._sets.join(broadcast_if_few_rows(labels), "digest", "left")
        return labelled.select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce(label_col, "doc_id").alias(label_col),
        )

    def classes(self) -> DataFrame:
        """Return each input row's `doc_id`, `n_shingles` and `class_id`, the minimum id with the same non-empty set."""
        return self._labelled(self._classes, "class_id")

    def links(self) -> DataFrame:
        """Return one row per link between different classes: `class_a` < `class_b`, `intersection` and `union`."""
        postings = self._contested(self._postings())
        class_ids = self._classes.select("node", "class_id")
        return (
            self._verified(self._candidates(postings, postings))
            .join(class_ids.toDF("a", "ours"), "a")
            .join(class_ids.toDF("b", "theirs"), "b")
            .select(
                least("ours", "theirs").alias("class_a"),
                greatest("ours", "theirs").alias("class_b"),
                "intersection",
                "union",
            )
        )

    def groups(self) -> DataFrame:
        """Return each input row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its component."""
        classes = _assign_groups(self._classes, self._roots())
        component_ids = materialise(
            classes.groupBy("group").agg(F.min("class_id").alias("component_id"))
        )
        return self._labelled(
            materialise(classes.join(broadcast_if_few_rows(component_ids), "group")),
            "component_id",
        )
