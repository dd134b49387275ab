"""Find the few suffixes of a corpus that can start a maximal repeat, so that only those need sorting.

A window is a substring of the minimum repeat length. Two global counting passes filter the windows, both without false
negatives. The first counts minimisers, which identical windows share, and keeps the text segments whose minimisers
repeat. The second checks every window in the distinct segments: a maximal repeat starts with a left-diverse window
(its occurrences follow different bytes) and ends with a right-diverse one (its occurrences precede different bytes).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradehouse.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    splitmix64,
    is_run_start,
)
from gradehouse.llm.blocks import Block, Parts, bucket_count, write_blocks
from gradehouse.llm.census import HashOccurrences, map_with_global_counts
from gradehouse.storage.files import Location

SHORTEST_WINDOW = 16

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
# Windows are hashed in slices that fit in the CPU cache. An n-gram's slice offset is packed into its hash's low bits.
_SLICE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_OPENS, _CLOSES = 1, 2
_ANY_BYTE = 0xFFFF


def _hash_byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` bytes, indexed by start offset. `length` must be at least 8."""
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _minimisers(window: int, block: Block) -> HashOccurrences:
    """Return one occurrence per run of windows sharing a minimiser, with the run's text index, start and end."""
    data, offsets = flatten_to_bytes(*block["text"])
    ngram_length = window * 2 // 3
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[window_ends] = True

    run_starts = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window + 1, _SLICE):
        ngrams = _hash_byte_ngrams(
            data[start : start + _SLICE + window - 1], ngram_length
        )
        minima = _sliding_window_min(
            ngrams & ~_POSITION_MASK | np.arange(len(ngrams), dtype=np.uint64),
            window - ngram_length + 1,
        )
        local_starts = np.flatnonzero(
            is_run_start(minima) | is_boundary[start : start + len(minima)]
        )
        run_starts.append(start + local_starts)
        hashes.append(ngrams[(minima[local_starts] & _POSITION_MASK).view(np.int64)])
    run_starts = np.concatenate(run_starts)
    hashes = np.concatenate(hashes)

    run_ends = np.append(run_starts, len(data) - window + 1)[1:]
    text_idx = segment_ids(np.diff(np.searchsorted(run_starts, offsets)))
    has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    is_valid = (run_starts < window_ends[text_idx]) & has_id[text_idx]
    return HashOccurrences(
        splitmix64(hashes[is_valid]),
        (text_idx[is_valid], run_starts[is_valid], run_ends[is_valid]),
    )


def _build_segments(
    window: int,
    max_length: int | None,
    block: Block,
    occurrences: HashOccurrences,
    is_repeated: np.ndarray,
) -> list:
    """Merge adjacent runs with repeated minimisers, then split long segments with overlap so no window is lost."""
    data, offsets = flatten_to_bytes(*block["text"])
    text_idx, run_starts, run_ends = (
        column[is_repeated > 0] for column in occurrences.notes
    )
    is_first = run_starts != np.append(-1, run_ends)[:-1]
    text_idx = text_idx[is_first]
    run_starts = run_starts[is_first]
    run_ends = run_ends[np.roll(is_first, -1)]

    step = len(data) + 1 if max_length is None else max_length - window + 1
    chunk_counts = -((run_starts - run_ends) // step)
    segment_idx = segment_ids(chunk_counts)
    text_idx = text_idx[segment_idx]
    starts = run_starts[segment_idx] + step * segment_positions(chunk_counts)
    lengths = np.minimum(run_ends[segment_idx] - starts, step) + window - 1
    chunks = np.concatenate(
        [
            data[:0],
            *(data[start : start + length] for start, length in zip(starts, lengths)),
        ]
    )
    chunks = to_binary_array(chunks, lengths_to_offsets(lengths))
    return [
        block.row_keys()[text_idx],
        block.doc_ids.take(text_idx),
        starts - offsets[text_idx],
        chunks,
    ]


def find_candidate_segments(
    text_blocks: DataFrame, window: int, max_length: int | None, block_bytes: int
) -> DataFrame:
    """Return segments (`row`, `doc_id`, `start`, `text`) that together contain every repeated window.

    Segments are split into overlapping chunks of at most `max_length` bytes, unless `max_length` is None.
    """
    return map_with_global_counts(
        text_blocks,
        bucket_count(text_blocks, 2 * block_bytes),
        partial(_minimisers, window),
        lambda counts: counts > 1,
        partial(_build_segments, window, max_length),
        "row long, doc_id long, start long, text binary",
    )


def _hash_windows(window: int, block: Block) -> HashOccurrences:
    """Return one occurrence per window, with its segment index, offset and flags encoding the two adjacent bytes.

    Each byte is encoded alongside its complement, so OR-ing different bytes sets the same bit in both halves.
    """
    texts, _, copies = block["stretches"]
    data, offsets = flatten_to_bytes(texts)
    window_counts = np.diff(offsets) - window + 1
    segment_idx = segment_ids(window_counts)
    positions = segment_positions(window_counts)
    starts = offsets[segment_idx] + positions
    window_offsets = lengths_to_offsets(window_counts)
    byte_flags = data.astype(np.uint16) << 8 | ~data
    left_flags = byte_flags[starts - 1]
    right_flags = byte_flags.take(starts + window, mode="clip")
    left_flags[window_offsets[:-1]] = right_flags[window_offsets[1:] - 1] = _ANY_BYTE
    slice_starts = range(0, len(data) - window + 1, _SLICE)
    hashes = np.concatenate(
        [
            _hash_byte_ngrams(data[start : start + _SLICE + window - 1], window)
            for start in slice_starts
        ]
    )
    counts = np.minimum(copies, 2).astype(np.uint8)[segment_idx]
    return HashOccurrences(
        hashes[starts],
        (segment_idx, positions),
        counts,
        left_flags.astype(np.uint32) << 16 | right_flags,
    )


def _boundary_flags(counts: np.ndarray, flags: np.ndarray) -> np.ndarray:
    differing_bits = flags & flags >> 8
    return (counts > 1) * (
        _OPENS * (differing_bits & 0xFF0000 > 0) + _CLOSES * (differing_bits & 0xFF > 0)
    )


def _extract_seeds(
    window: int, block: Block, occurrences: HashOccurrences, boundary_flags: np.ndarray
) -> list:
    texts, digests, copies = block["stretches"]
    segment_idx, positions = occurrences.notes
    end_idx = np.flatnonzero(boundary_flags & _CLOSES)
    last_end_window = np.full(len(texts), -1)
    np.maximum.at(last_end_window, segment_idx[end_idx], positions[end_idx])

    seed_idx = np.flatnonzero(boundary_flags & _OPENS)
    seed_idx = seed_idx[positions[seed_idx] <= last_end_window[segment_idx[seed_idx]]]
    seed_idx = seed_idx[np.argsort(occurrences.hashes[seed_idx], kind="stable")]
    seed_idx = np.sort(
        seed_idx[
            is_run_start(occurrences.hashes[seed_idx])
            | is_run_start(segment_idx[seed_idx])
        ]
    )
    seeded_segments, seed_counts = np.unique(segment_idx[seed_idx], return_counts=True)
    seeds = pa.ListArray.from_arrays(
        lengths_to_offsets(seed_counts), positions[seed_idx].astype(np.int32)
    )
    return [
        *(
            column.take(seeded_segments)
            for column in (
                digests,
                texts,
                block.doc_ids,
                copies,
                last_end_window + window,
            )
        ),
        seeds,
    ]


def find_seeded_segments(
    distinct_segments: DataFrame, window: int, block_bytes: int, folder: Location
) -> DataFrame:
    """Filter distinct segments (`stretch`, `text`, first `doc_id`, `copies`) to those where a maximal repeat can start.

    `seeds` holds the first offset of each window that can start a maximal repeat. No repeat extends past `end`.
    """

    def build_parts(batch: pa.RecordBatch) -> Parts:
        return {
            "stretches": [batch["text"], batch["stretch"], batch["copies"].to_numpy()]
        }

    # Use smaller blocks: this pass emits one key per byte, versus one per nine bytes in the first pass.
    block_bytes = block_bytes // 8 + 1
    blocks = write_blocks(
        distinct_segments, build_parts, ["stretches"], folder, block_bytes
    )
    return map_with_global_counts(
        blocks,
        bucket_count(blocks, 2 * block_bytes),
        partial(_hash_windows, window),
        _boundary_flags,
        partial(_extract_seeds, window),
        "stretch binary, text binary, doc_id long, copies long, end int, seeds array<int>",
    )
