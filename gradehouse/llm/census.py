"""Aggregate counts and flags per hash across the corpus, and join the results back to every occurrence.

Within a bucket, a hash is identified by 32 further bits, so about one in a thousand collides, at any corpus size.
Counts and flags can therefore be too high but never too low, and all occurrences of a hash get the same result.
"""

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from gradehouse.llm.arrays import KeyGroups, downcast_integers
from gradehouse.llm.blocks import (
    PACK_SCHEMA,
    Block,
    compute_bucket_responses,
    partition_into_buckets,
    map_blocks,
    join_responses,
)


class HashOccurrences(NamedTuple):
    """A block's uniform 64-bit hashes. `counts` (default 1) are summed, `flags` are OR-ed and `notes` are not shuffled."""

    hashes: np.ndarray
    notes: Any
    counts: np.ndarray | None = None
    flags: np.ndarray | None = None


def _aggregate_counts_and_flags(
    groups: KeyGroups, counts: np.ndarray | None, flags: np.ndarray | None = None
) -> list[np.ndarray]:
    totals = (
        groups.sizes
        if counts is None
        else groups.reduced(np.add, counts.astype(np.int64))
    )
    return [totals] if flags is None else [totals, groups.reduced(np.bitwise_or, flags)]


def map_with_global_counts(
    blocks_df: DataFrame,
    num_buckets: int,
    extract_fn: Callable[[Block], HashOccurrences],
    classify_fn: Callable[..., np.ndarray],
    map_fn: Callable[[Block, HashOccurrences, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each block, its hash occurrences and one label per occurrence.

    `classify_fn` maps corpus-wide hash aggregates (counts, and flags if present) to one-byte labels. `extract_fn`
    runs twice on every block, which is cheaper than materialising its output.
    """

    def group_by_bucketed_hash(occurrences: HashOccurrences) -> KeyGroups:
        bucket_ids = (occurrences.hashes >> 32) * num_buckets >> 32
        return KeyGroups(
            (bucket_ids << 32 | occurrences.hashes.astype(np.uint32)).view(np.int64)
        )

    def aggregate_block(block: Block) -> list[list]:
        occurrences = extract_fn(block)
        groups = group_by_bucketed_hash(occurrences)
        counts, *flags = _aggregate_counts_and_flags(
            groups, occurrences.counts, occurrences.flags
        )
        return partition_into_buckets(
            block,
            groups.keys >> 32,
            groups.keys.astype(np.uint32),
            downcast_integers(counts),
            *flags
        )

    def classify_hashes(
        bucket_id: int, keys: np.ndarray, *partial_aggregates: np.ndarray
    ) -> list[np.ndarray]:
        groups = KeyGroups(keys.astype(np.int64))
        return [
            groups.spread(
                classify_fn(
                    *_aggregate_counts_and_flags(groups, *partial_aggregates)
                ).astype(np.uint8)
            )
        ]

    def apply_labels(block: Block, labels: np.ndarray) -> Sequence:
        occurrences = extract_fn(block)
        return map_fn(
            block, occurrences, group_by_bucketed_hash(occurrences).spread(labels)
        )

    return join_responses(
        blocks_df,
        compute_bucket_responses(
            map_blocks(blocks_df, aggregate_block, PACK_SCHEMA), classify_hashes
        ),
        apply_labels,
        schema,
    )
