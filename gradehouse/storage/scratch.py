"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gradehouse.storage.clusters import BucketSpec
from gradehouse.storage.files import PARQUET_OPTIONS, Location

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory shared by all executors, deleted when the application or `scratch_scope` exits."""
    return (
        (_scope.get() or Location(spark, _shared_root(spark)))
        .temporary_child(f"gradehouse-{label}")
        .path
    )


def transient_folder(
    spark: SparkSession, label: str
) -> AbstractContextManager[Location]:
    """Create an empty directory shared by all executors, deleted when the `with` block exits."""
    return Location(spark, _shared_root(spark)).transient_child(f"gradehouse-{label}")


@contextmanager
def scratch_scope(spark: SparkSession, label: str) -> Iterator[None]:
    """On exit, delete scratch directories this thread created in the block, so long-running jobs do not leak them."""
    with transient_folder(spark, label) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame so that multiple consumers can reuse it without recomputation.

    The result is written as Parquet, so it survives executor loss and supports column pruning.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_in_buckets(
    df: DataFrame, label: str, bucket_spec: BucketSpec
) -> DataFrame:
    """Materialise a DataFrame already partitioned by bucket, preserving the bucketing to avoid downstream shuffles."""
    folder = Location(df.sparkSession, scratch_folder(df.sparkSession, label)) / "rows"
    bucket_spec.write(df.write.options(**PARQUET_OPTIONS), folder)
    return bucket_spec.read(df.schema.toNullable().toDDL(), folder)
