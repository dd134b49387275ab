"""Convert documents to word shingle sets and compute their prefix signatures from corpus frequencies."""

import hashlib
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from gradehouse.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    splitmix64,
    is_run_start,
)
from gradehouse.llm.blocks import Block, bucket_count, write_blocks
from gradehouse.llm.census import HashOccurrences, map_with_global_counts
from gradehouse.llm.frames import materialise
from gradehouse.llm.prefix_signatures import frequency_levels, prefix_signatures
from gradehouse.llm.words import WORD_PARTS, hash_words, word_parts
from gradehouse.storage.scratch import transient_folder

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def _shingle_sets(width: int, block: Block) -> HashOccurrences:
    """Return each document's sorted, distinct 64-bit shingle hashes, concatenated, with the set offsets in `notes`."""
    lengths, codes = block["codes"]
    # Zero-pad each document so that one shorter than `width` still produces a single full shingle.
    word_hashes = np.zeros(len(codes) + width * (len(lengths) + 1), np.uint64)
    word_hashes[np.arange(len(codes)) + width * segment_ids(lengths)] = hash_words(
        *block["words"]
    )[codes]
    rolling_hashes = word_hashes[:-width].copy()
    for offset in range(1, width):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += word_hashes[offset : offset - width]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = splitmix64(
        rolling_hashes[
            np.repeat(lengths_to_offsets(lengths + width)[:-1], counts)
            + segment_positions(counts)
        ]
    )
    set_offsets = lengths_to_offsets(counts)
    for start, end in pairwise(set_offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = is_run_start(hashes)
    is_first_occurrence[set_offsets[:-1][counts > 0]] = True
    return HashOccurrences(
        hashes[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[set_offsets],
    )


def _compute_signatures(
    threshold: Fraction,
    classes: Sequence[int],
    block: Block,
    shingles: HashOccurrences,
    levels: np.ndarray,
) -> list:
    sizes = np.diff(shingles.notes)
    shared_counts = np.diff(lengths_to_offsets(levels > 0)[shingles.notes])
    is_candidate = (sizes > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    signature_rows = [(None,) * 4] * len(sizes)
    for doc_index in np.flatnonzero(is_candidate):
        doc_slice = slice(shingles.notes[doc_index], shingles.notes[doc_index + 1])
        packed = shingles.hashes[doc_slice].tobytes()
        signatures = prefix_signatures(
            shingles.hashes[doc_slice], levels[doc_slice], threshold, classes
        )
        signature_rows[doc_index] = (
            hashlib.sha256(packed).digest(),
            packed,
            *signatures,
        )
    return [block.row_keys(), block.doc_ids, sizes, *map(list, zip(*signature_rows))]


def build_set_signatures(
    docs_df: DataFrame,
    width: int,
    threshold: Fraction,
    classes: Sequence[int],
    block_bytes: int,
) -> DataFrame:
    """Materialise one row per input row, with a unique `row` key, `doc_id` and the `size` of its shingle set.

    Sets that share enough shingles with the rest of the corpus to reach `threshold` also get a `digest`, their
    sorted hashes as `shingles`, and the arrays `signatures` and `reaches`. These columns are null for other sets.
    """
    with transient_folder(docs_df.sparkSession, "words") as temp_folder:
        blocks = write_blocks(
            docs_df.select("doc_id", "text"),
            word_parts,
            WORD_PARTS,
            temp_folder,
            block_bytes,
        )
        return materialise(
            map_with_global_counts(
                blocks,
                bucket_count(blocks, 2 * block_bytes),
                partial(_shingle_sets, width),
                frequency_levels,
                partial(_compute_signatures, threshold, classes),
                "row long, doc_id long, size long, digest binary, shingles binary,"
                " signatures array<long>, reaches array<long>",
            )
        )
