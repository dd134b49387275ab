"""Shared streaming infrastructure: a merge-on-read upsert table and a base class for file-source jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from gradehouse.operators.dedup import keep_last
from gradehouse.operators.joins import filter_by_keys
from gradehouse.operators.sizing import bounded_tasks
from gradehouse.session import default_settings
from gradehouse.sources.bundle import Sources
from gradehouse.sources.schemas import DELIVERED
from gradehouse.storage.scratch import scratch_scope
from gradehouse.storage.table import Table

BATCH = "batch_id"
STATE_BUCKETS = 8

# Use RocksDB because state never expires and would outgrow Spark's default on-heap state store.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed. Writers must record `batch_id` in the commit metadata."""
    return table.notes().get(BATCH, -1) >= batch_id


class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost depends only on the incoming rows.

    Upserts are appended, and reads deduplicate to the latest row per key by `order` (the batch id by default),
    so replaying a batch is idempotent. The table is compacted every `compact_after` upserts to remove
    superseded rows. A key whose latest row fails the SQL predicate `listed` is treated as deleted.
    If `buckets` is set, rows are hash-bucketed by the first key column, so key lookups can prune buckets.
    A callable `buckets` is evaluated lazily, when the bucket count is chosen. For `clustered`, see `Table`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (BATCH,),
        listed: str = "true",
        compact_after: int = 24,
        buckets: int | Callable[[], int] | None = None,
        clustered: bool = False,
    ):
        get_bucket_count = buckets if callable(buckets) else lambda: buckets
        bucket_options = (
            {"bucket_by": keys[0], "buckets": get_bucket_count, "clustered": clustered}
            if buckets
            else {}
        )
        self.table = Table(spark, path, f"{schema}, {BATCH} bigint", **bucket_options)
        self.keys = keys
        self.order = order
        self.listed = listed
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self.table.append(df.withColumn(BATCH, lit(batch_id)), batch_id=batch_id)
        if len(self.table.folders()) > self.compact_after:
            self.table.replace(self._latest(self.table.read()), batch_id=batch_id)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `only`.

        `only` holds values of the first key column and should come from `materialise_join_side`.
        """
        df = (
            self.table.read()
            if only is None
            else filter_by_keys(self.table.read_buckets_of(only), only)
        )
        return self._latest(df.to(self.table.schema)).drop(BATCH)

    def _latest(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self.keys, self.order).filter(self.listed)


class StreamJob(ABC):
    """Base class for a resumable streaming job that stores its checkpoint and tables under one path.

    `inputs` names the source tables to stream; all other tables are looked up in `registrar`.
    Jobs don't set a watermark, because grades and corrections can arrive months late and must still be processed.
    """

    inputs: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registrar: Sources,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.registrar = registrar
        self.buckets = buckets or STATE_BUCKETS
        self.chosen_buckets = buckets
        self.open_tables(spark, path)

    @abstractmethod
    def open_tables(self, spark: SparkSession, path: str) -> None:
        """Initialise the job's tables. Tables looked up by student use `self.buckets` buckets."""

    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `store`. Override to add a stateful aggregation."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent, as the batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark, "batch"):
            self.store(batch_df, batch_id)

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a query that processes the available Parquet files in `<input_dir>/<table>` and then stops.

        With a `trigger_interval` such as '5 minutes', the query keeps running instead. The task count scales with
        the input row count; Spark fixes the number of state partitions on the first start.
        """
        read_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        streams = [
            self.spark.readStream.schema(DELIVERED[table])
            .options(**read_options)
            .parquet(f"{input_dir}/{table}")
            for table in self.inputs
        ]
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_batch)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        row_count = sum(
            self.spark.read.schema(DELIVERED[name])
            .parquet(f"{input_dir}/{name}")
            .count()
            for name in self.inputs
        )
        with default_settings(self.spark, ROCKSDB_STATE_CONFIG), bounded_tasks(
            self.spark, row_count
        ):
            return (
                writer.option("checkpointLocation", f"{self.path}/checkpoint")
                .trigger(**trigger)
                .start()
            )
