"""Run vectorised functions over Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradehouse.llm.arrays import lengths_to_offsets, is_run_start

BATCH_BYTES = 4 << 20
BATCH_ROWS = 1 << 16
# Arrow batches of this size fit the JVM's pooled buffers. Larger ones each need a new off-heap allocation.
TRANSFER_BYTES = 1 << 20


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_for_transfer(table: pa.Table) -> pa.Table:
    """Split a table, without copying, into batches that average at most about TRANSFER_BYTES or hold one row."""
    rows_per_batch = len(table) * TRANSFER_BYTES // (table.nbytes + 1) + 1
    return (
        pa.Table.from_batches(table.to_batches(rows_per_batch), table.schema)
        if len(table)
        else table
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is less than `max_size`."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // max_size))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_size: int = BATCH_BYTES, source: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of at most BATCH_ROWS rows and about `max_size` bytes or list items in `source`.

    Rows are never split.
    """
    buffer, buffered_size, buffered_rows = [], 0, 0
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[source].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[source]).fill_null(0).to_numpy()
        while len(sizes):
            rows_to_take = min(
                int(np.searchsorted(np.cumsum(sizes), max_size - buffered_size)) + 1,
                BATCH_ROWS - buffered_rows,
            )
            buffer.append(batch[:rows_to_take])
            buffered_size = buffered_size + int(sizes[:rows_to_take].sum())
            buffered_rows = buffered_rows + len(buffer[-1])
            batch = batch[rows_to_take:]
            sizes = sizes[rows_to_take:]
            if buffered_size >= max_size or buffered_rows == BATCH_ROWS:
                yield _flush_batches(buffer)
                buffered_size, buffered_rows = 0, 0
    if buffer:
        yield _flush_batches(buffer)
    release_memory()


def _flush_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches and clear the buffer."""
    batch = buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
    buffer.clear()
    release_memory()
    return batch


def with_computed_columns(
    df: DataFrame,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
    keep_cols: Sequence[str],
    source: str = "text",
) -> DataFrame:
    """Select `keep_cols` and append the `schema` columns that `compute_fn` derives from `source`, without a shuffle.

    A computed column replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in computed_schema.names
    ]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, source=source):
            computed = pa.record_batch(
                list(compute_fn(batch[source])), schema=arrow_schema
            )
            yield pa.record_batch(
                batch.select(passthrough_cols).columns + computed.columns,
                names=passthrough_cols + computed_schema.names,
            )

    pruned_df = df.drop(
        *(name for name in df.columns if name not in (*passthrough_cols, source))
    )
    return pruned_df.mapInArrow(
        process_batches,
        StructType(
            [df.schema[name] for name in passthrough_cols] + computed_schema.fields
        ),
    )
