"""Partition sizing that keeps task size bounded as the data grows.

Academic records take about six bytes each in Parquet and twenty times that in memory. Spark sizes tasks by compressed
bytes and uses a fixed number of shuffle partitions, so by default it would sort tens of millions of rows in one task.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gradehouse.storage.scratch import materialise

ROWS_PER_TASK = 1_000_000

_PARTITIONS = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 6 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Temporarily configure Spark to process `row_count` rows in small tasks, keeping any stricter session settings.

    Without a row count, only scan partitions and the coalescing of shuffle partitions are limited.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        name: limit
        for name, limit in _PARTITION_SIZE_LIMITS.items()
        if parse_bytes(spark.conf.get(name)) > limit
    }
    if (num_partitions := row_count // ROWS_PER_TASK + 1) > int(
        spark.conf.get(_PARTITIONS)
    ):
        overrides[_PARTITIONS] = num_partitions
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialise_with_sized_partitions(
    df: DataFrame, largest_input_df: DataFrame, label: str
) -> DataFrame:
    """Materialise `df` with a partition count based on the row count of its largest input."""
    with bounded_tasks(df.sparkSession, largest_input_df.count()):
        return materialise(df, label)
