"""Exact substring deduplication: find the maximal repeats in a corpus and remove their later occurrences.

The suffix array is partitioned by seed (the first `min_length` bytes of a suffix), so each seed group is a complete
subtree of the interval tree. It holds only suffixes that can start a maximal repeat, truncated where no repeat can
extend further. Identical segments of repeated text are first deduplicated by partial aggregation: a passage in a
billion documents enters the array only once per distinct repeated context.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    explode,
    format_string,
    get,
    sha2,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from gradehouse.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets
from gradehouse.llm.batches import parse_arrow_schema
from gradehouse.llm.blocks import (
    BLOCK_BYTES,
    Block,
    get_block_id,
    join_blocks,
    write_blocks,
)
from gradehouse.llm.frames import materialise
from gradehouse.llm.interval_tree import (
    LEFT_DIVERSE,
    Excerpt,
    iter_maximal_repeats,
    covered_spans,
    find_longest_repeats,
)
from gradehouse.llm.repeat_seeds import (
    SHORTEST_WINDOW,
    find_candidate_segments,
    find_seeded_segments,
)
from gradehouse.storage.scratch import transient_folder

MIN_LENGTH = 50
MAX_LENGTH = 8192

_ROWS_PER_BATCH = 50_000


def _digest(text: Column | str) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _cores(seeded_segments: DataFrame) -> DataFrame:
    """Trim each seeded segment to its `core`, which runs from the first seed to the end of the last repeat.

    The context around a frequent passage varies between documents and would prevent deduplicating its segments.
    """
    shift = get("seeds", 0)
    text = substring("text", shift + 1, col("end") - shift)
    left_byte = _byte_before(shift, LEFT_DIVERSE)
    return seeded_segments.select(
        "stretch",
        "doc_id",
        "copies",
        _digest(concat(format_string("%d:", left_byte).cast("binary"), text)).alias(
            "core"
        ),
        shift.alias("shift"),
        left_byte.alias("left"),
        text.alias("text"),
        transform("seeds", lambda seed: seed - shift).alias("seeds"),
    )


def _byte_before(offset: Column, default: Column | int) -> Column:
    return when(
        offset > 0, conv(F.hex(substring("text", offset, 1)), 16, 10).cast("int")
    ).otherwise(default)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(np.asarray(column).tolist() for column in batch.columns))


def _remove_spans(block: Block, spans: pa.Table) -> list:
    """Merge overlapping or adjacent spans for each document in a block and remove them from its text."""
    data, offsets = flatten_to_bytes(*block["text"])
    spans = spans.sort_by([("row", "ascending"), ("start", "ascending")])
    text_idx = spans["row"].to_numpy() - block.number
    # Leave a one-position gap between texts so spans from adjacent documents are not merged.
    base_offsets = offsets[text_idx] + text_idx
    starts = base_offsets + spans["start"].to_numpy()
    max_ends = np.maximum.accumulate(base_offsets + spans["end"].to_numpy())
    is_first = starts > np.append(-1, max_ends)[:-1]
    text_idx = text_idx[is_first]
    base_offsets = base_offsets[is_first]
    starts = starts[is_first] - base_offsets
    ends = max_ends[np.roll(is_first, -1)] - base_offsets

    sizes = np.diff(offsets)
    removed_sizes = np.bincount(text_idx, ends - starts, len(sizes)).astype(np.int64)
    split_points = (np.stack([starts, ends], axis=1) + offsets[text_idx, None]).ravel()
    deduped_texts = to_binary_array(
        np.concatenate(np.split(data, split_points)[::2]),
        lengths_to_offsets(sizes - removed_sizes),
    )
    merged = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    spans_by_text = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_idx, minlength=len(sizes))), merged
    )
    return [block.doc_ids, sizes, removed_sizes, spans_by_text, deduped_texts]


class _SuffixArray:
    """Suffix array over a corpus's repeated segments, which are split into chunks unless `max_length` is None."""

    def __init__(
        self,
        blocks: DataFrame,
        block_bytes: int,
        min_length: int,
        max_length: int | None,
    ):
        self._min_length = min_length
        segments = find_candidate_segments(blocks, min_length, max_length, block_bytes)
        segments = materialise(segments.withColumn("stretch", _digest("text")))
        first_doc = F.min("doc_id").alias("doc_id")
        copies = count("*").alias("copies")
        distinct_segments = segments.groupBy("stretch", "text").agg(first_doc, copies)
        with transient_folder(blocks.sparkSession, "stretches") as temp_dir:
            self._cores = materialise(
                _cores(
                    find_seeded_segments(
                        distinct_segments, min_length, block_bytes, temp_dir
                    )
                )
            )
        core_offset = (col("start") + col("shift")).alias("origin")
        core_locations = segments.join(
            self._cores.select("stretch", "core", "shift"), "stretch"
        )
        self._places = core_locations.select("core", "row", "doc_id", core_offset)

    def _suffixes(self) -> DataFrame:
        """Return one row per distinct (`core`, `seed`) pair, with the fields of the `Excerpt` starting at that seed."""
        seed = col("seed")
        return (
            self._cores.groupBy("core", "left", "text", "seeds")
            .agg(
                F.sum("copies").alias("occurrences"), F.min("doc_id").alias("first_doc")
            )
            .withColumn("seed", explode("seeds"))
            .withColumns(
                {
                    "text": substr("text", seed + 1),
                    "left": _byte_before(seed, col("left")),
                }
            )
            .select("core", "seed", *Excerpt._fields)
        )

    def scanned(
        self,
        extract_spans: Callable[[Excerpt, list], Iterable[tuple]],
        extra_schema: str,
    ) -> DataFrame:
        """Run `extract_spans` per excerpt, returning `core`, core-relative `start`/`end` and `extra_schema` columns."""
        min_length = self._min_length
        schema = f"core binary, start long, end long, {extra_schema}"
        arrow_schema = parse_arrow_schema(schema)

        def iter_span_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            rows = chain.from_iterable(map(_iter_rows, batches))
            for seed, group in groupby(rows, lambda row: row[2][:min_length]):
                cores, offsets, *columns = zip(*group)
                excerpts = list(map(Excerpt, *columns))
                for core, offset, excerpt, longest_repeats in zip(
                    cores, offsets, excerpts, find_longest_repeats(excerpts, seed)
                ):
                    for start, end, *extra_values in extract_spans(
                        excerpt, longest_repeats
                    ):
                        yield core, offset + start, offset + end, *extra_values

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = iter_span_rows(batches)
            while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(
                    list(map(list, zip(*batch_rows))), schema=arrow_schema
                )

        seed = substring("text", 1, min_length)
        return (
            self._suffixes()
            .repartition(seed)
            .sortWithinPartitions(xxhash64(seed), "text")
            .mapInArrow(scan_partition, schema)
        )

    def in_documents(self, spans: DataFrame) -> DataFrame:
        """Join spans to every occurrence of their core and convert their bounds to document offsets."""
        joined = spans.join(self._places, "core")
        return joined.withColumns(
            {bound: col(bound) + col("origin") for bound in ("start", "end")}
        )


class RepeatIndex:
    """Index of repeated substrings of at least `min_length` UTF-8 bytes in a corpus. Repeats never span rows.

    `without_repeats` processes repeated text longer than `max_length` in overlapping chunks, which is cheaper and
    removes the same bytes. `maximal_repeats` does not chunk, since that would split repeats at chunk boundaries.
    Each builds its suffix array lazily.

    Null text is treated as empty. Rows with a null id match nothing, and rows sharing an id count as one document.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_length: int = MIN_LENGTH,
        max_length: int = MAX_LENGTH,
        block_bytes: int = BLOCK_BYTES,
    ):
        if not SHORTEST_WINDOW <= min_length <= max_length:
            raise ValueError(
                f"min_length must lie between {SHORTEST_WINDOW} and max_length"
            )
        self._max_length = max_length
        self._blocks = write_blocks(
            docs.select("doc_id", "text"),
            lambda batch: {"text": [batch["text"]]},
            ["text"],
            block_bytes=block_bytes,
        )
        self._suffix_array = cache(
            partial(_SuffixArray, self._blocks, block_bytes, min_length)
        )

    def maximal_repeats(self) -> DataFrame:
        """Return one row per occurrence of each maximal repeat, however long, including repeats within a document.

        Columns: `repeat` (the SHA-256 of its bytes), its number of `occurrences` and `first_doc`, and this
        occurrence's `doc_id`, `start` and exclusive `end` in bytes.
        """

        def extract_spans(excerpt: Excerpt, longest_repeats: list) -> Iterator[tuple]:
            hash_repeat = cache(
                lambda repeat: hashlib.sha256(
                    repeat.suffix[: repeat.length]
                ).hexdigest()
            )
            for offset, repeat in iter_maximal_repeats(longest_repeats):
                yield offset, offset + repeat.length, hash_repeat(
                    repeat
                ), repeat.occurrences, repeat.first_doc

        suffix_array = self._suffix_array(max_length=None)
        spans = suffix_array.scanned(
            extract_spans, "repeat string, occurrences long, first_doc long"
        )
        return suffix_array.in_documents(spans).select(
            "repeat", "occurrences", "first_doc", "doc_id", "start", "end"
        )

    def without_repeats(self) -> DataFrame:
        """Remove from each document every repeat that also occurs in a document with a smaller id.

        Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (`start`, `end`),
        and the `kept` bytes, which may end mid-character. Repeats are detected in the original input, not in the text
        that remains after removal.
        """
        suffix_array = self._suffix_array(max_length=self._max_length)
        core_spans = materialise(suffix_array.scanned(covered_spans, "first_doc long"))
        longest_spans = core_spans.groupBy("core", "first_doc", "end").agg(
            F.min("start").alias("start")
        )
        spans = suffix_array.in_documents(longest_spans).filter(
            col("first_doc") < col("doc_id")
        )
        return join_blocks(
            self._blocks,
            materialise(spans.select(get_block_id("row"), "row", "start", "end")),
            _remove_spans,
            "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary",
        )
