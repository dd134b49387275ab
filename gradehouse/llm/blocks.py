"""Joins between blocks of documents and corpus-wide tables of their keys.

Exploding a corpus into one row per word or hash costs far more than the text itself. Instead, documents are stored in
blocks of a few megabytes, and each block's distinct keys are packed by hash bucket and shuffled to that bucket's task.
The responses are shuffled back and aligned by position. A key is shuffled once per block regardless of its frequency,
so hot keys do not cause skew, and both blocks and buckets have bounded size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gradehouse.llm.arrays import downcast_integers, is_run_start
from gradehouse.llm.batches import (
    BATCH_ROWS,
    parse_arrow_schema,
    rebatch_by_size,
    rebatch_for_transfer,
    release_memory,
)
from gradehouse.llm.frames import materialise_bucketed, collect_sum
from gradehouse.llm.packing import ColumnValues, concat_columns, pack, unpack
from gradehouse.storage.files import Location

BLOCK_BYTES = 8 << 20
PACK_SCHEMA = "block long, bucket long, cell binary"

Parts = Mapping[str, Sequence[ColumnValues]]

_BLOCKS_PER_TASK = 1 << 20
_EXPANSION_FACTOR = 16


class Block:
    """A stored block of documents: their IDs, plus named parts that each hold packed columns."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self._row = row
        self.number: int = row["block"][0].as_py()
        self.size: int = row["size"][0].as_py()
        self.doc_ids: pa.Array = row["doc_ids"][0].values

    def __getitem__(self, part: str) -> list[ColumnValues]:
        return unpack(self._row[part][0].as_py())

    def row_keys(self) -> np.ndarray:
        """Return a surrogate key for each document that is unique across the corpus, regardless of its ID."""
        return self.number + np.arange(len(self.doc_ids))

    def rewritten(self, parts: Parts) -> list[list]:
        """Return the columns of this block's row with its parts replaced by `parts`."""
        return _build_block_row(self.number, self.size, self.doc_ids, parts)


def get_block_id(row_key_col: str) -> Column:
    """Derive a document's block ID from its row key."""
    return (col(row_key_col) - col(row_key_col) % BATCH_ROWS).alias("block")


def block_schema(parts: Iterable[str]) -> str:
    return ", ".join(
        [
            "block long, size long, doc_ids array<long>",
            *(f"{part} binary" for part in parts),
        ]
    )


def _build_block_row(
    block_id: int, size: int, doc_ids: pa.Array, parts: Parts
) -> list[list]:
    return [
        [block_id],
        [size],
        [doc_ids.to_pylist()],
        *([pack(columns)] for columns in parts.values()),
    ]


def _build_result_table(columns: Iterable, arrow_schema: pa.Schema) -> pa.Table:
    """Build the output table for one block or bucket and release its working memory."""
    table = pa.table(list(columns), schema=arrow_schema)
    release_memory()
    return rebatch_for_transfer(table)


def write_blocks(
    docs_df: DataFrame,
    encode_fn: Callable[[pa.RecordBatch], Parts],
    parts: Sequence[str],
    folder: Location | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Write rows with `doc_id` and `text` as blocks, using `encode_fn` to build each block's `parts`.

    Blocks are materialised, so they stay the same when tasks that read them are retried. They are never shuffled.
    """
    schema = block_schema(parts)
    arrow_schema = parse_arrow_schema(schema)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_index = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        for block_index, batch in enumerate(
            rebatch_by_size(batches, block_bytes), start_index
        ):
            row = _build_block_row(
                block_index * BATCH_ROWS,
                batch["text"].nbytes,
                batch["doc_id"],
                encode_fn(batch),
            )
            yield pa.record_batch(row, schema=arrow_schema)

    # Spark estimates the compressed size. The estimate only affects downstream parallelism.
    estimated_bytes = int(
        str(docs_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return materialise_bucketed(
        docs_df.mapInArrow(encode_partition, schema),
        "block",
        _EXPANSION_FACTOR * estimated_bytes // block_bytes + 1,
        folder,
    )


def bucket_count(blocks_df: DataFrame, text_bytes_per_bucket: int) -> int:
    """Return the number of buckets needed for each to cover at most `text_bytes_per_bucket` bytes of text."""
    return collect_sum(blocks_df, "size") // text_bytes_per_bucket + 1


def map_blocks(
    blocks_df: DataFrame, map_fn: Callable[[Block], Sequence], schema: str
) -> DataFrame:
    """Apply `map_fn` to each block and return its output columns as a DataFrame."""
    arrow_schema = parse_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield from _build_result_table(
                    map_fn(Block(batch.slice(index, 1))), arrow_schema
                ).to_batches()

    return blocks_df.mapInArrow(process_batches, schema)


def join_blocks(
    blocks_df: DataFrame,
    other_df: DataFrame,
    join_fn: Callable[[Block, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Cogroup blocks with `other_df` on `block`. `join_fn` maps each block and its matching rows to output columns."""
    arrow_schema = parse_arrow_schema(schema)

    def process_cogroup(block_row: pa.Table, matched_rows: pa.Table) -> pa.Table:
        return _build_result_table(
            join_fn(Block(block_row), matched_rows), arrow_schema
        )

    return (
        blocks_df.groupBy("block")
        .cogroup(other_df.groupBy("block"))
        .applyInArrow(process_cogroup, schema)
    )


def partition_into_buckets(
    block: Block, bucket_ids: np.ndarray, *columns: ColumnValues
) -> list[list]:
    """Partition the columns' entries by bucket into PACK_SCHEMA rows. A block without entries emits one empty pack."""
    order = np.argsort(downcast_integers(bucket_ids), kind="stable")
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    payloads = [
        pack(
            [
                downcast_integers(np.diff(indices, prepend=0)),
                *(column.take(indices) for column in columns),
            ]
        )
        for indices in np.split(order, starts[1:])
    ]
    return [
        [block.number] * len(payloads),
        bucket_ids[order[starts]].tolist() or [0],
        payloads,
    ]


def reduce_buckets(
    packs_df: DataFrame,
    buckets_df: DataFrame,
    reduce_fn: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Compute one row per `id` in `buckets_df` with `reduce_fn(bucket_id, *columns)`. Empty buckets get no columns."""
    arrow_schema = parse_arrow_schema(schema)

    def reduce_bucket(bucket_row: pa.Table, bucket_packs: pa.Table) -> pa.Table:
        columns = concat_columns(
            [unpack(payload.as_py())[1:] for payload in bucket_packs["cell"]]
        )
        return _build_result_table(
            [[value] for value in reduce_fn(bucket_row["id"][0].as_py(), *columns)],
            arrow_schema,
        )

    return (
        buckets_df.groupBy("id")
        .cogroup(packs_df.groupBy("bucket"))
        .applyInArrow(reduce_bucket, schema)
    )


def compute_bucket_responses(
    packs_df: DataFrame, response_fn: Callable[..., Sequence[ColumnValues]]
) -> DataFrame:
    """Build response packs. `response_fn(bucket_id, *columns)` receives a whole bucket and returns a result per entry."""
    arrow_schema = parse_arrow_schema(PACK_SCHEMA)

    def process_bucket(bucket_packs: pa.Table) -> pa.Table:
        requests = [unpack(payload.as_py()) for payload in bucket_packs["cell"]]
        index_deltas = [columns.pop(0) for columns in requests]
        requests = concat_columns(requests)
        responses = response_fn(bucket_packs["bucket"][0].as_py(), *requests)
        ends = np.cumsum([len(deltas) for deltas in index_deltas]).tolist()
        pack_slices = (
            slice(end - len(deltas), end) for deltas, end in zip(index_deltas, ends)
        )
        payloads = [
            pack([deltas, *(column[pack_slice] for column in responses)])
            for deltas, pack_slice in zip(index_deltas, pack_slices)
        ]
        return _build_result_table(
            [bucket_packs["block"], bucket_packs["bucket"], payloads], arrow_schema
        )

    return packs_df.groupBy("bucket").applyInArrow(process_bucket, PACK_SCHEMA)


def join_responses(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    join_fn: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Apply `join_fn(block, *columns)` to each block and its response columns, restored to the original entry order."""

    def process_block(block: Block, block_packs: pa.Table) -> Sequence:
        responses = [unpack(payload.as_py()) for payload in block_packs["cell"]]
        indices = np.concatenate(
            [np.cumsum(columns.pop(0), dtype=np.int64) for columns in responses]
        )
        inverse_indices = np.empty_like(indices)
        inverse_indices[indices] = np.arange(len(indices))
        responses = [
            column.take(inverse_indices) for column in concat_columns(responses)
        ]
        return join_fn(block, *responses)

    return join_blocks(blocks_df, responses_df, process_block, schema)
