"""Read and write bucketed Parquet files so that operations on the bucket key avoid a shuffle.

Spark gets bucketing metadata only from its catalog, so each read or write registers a table and drops it immediately
afterwards. The table is external, so dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from gradehouse.session import default_settings
from gradehouse.storage.files import Location


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"clustered_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class BucketSpec(NamedTuple):
    """Bucket key and bucket count. Rows are hash-partitioned exactly as by `repartition(buckets, key)`."""

    key: str
    buckets: int

    def write(self, writer: DataFrameWriter, folder: Location) -> None:
        """Write bucketed Parquet to a new directory. Each task writes one file per bucket it has rows for."""
        with _temporary_table(folder.spark) as table_name:
            writer.bucketBy(self.buckets, self.key).saveAsTable(
                table_name, format="parquet", path=folder.qualified()
            )

    def read(
        self, schema: str, base: Location, subdirs: Sequence[str] = ()
    ) -> DataFrame:
        """Read the bucketed data under `base`, optionally restricted to `subdirs`."""
        base_path = base.qualified()
        path_glob = f"{base_path}/{{{','.join(subdirs)}}}" if subdirs else base_path
        with _temporary_table(base.spark) as table_name:
            base.spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (basePath {_quote_literal(base_path)}) "
                f"CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION {_quote_literal(path_glob)}"
            )
            return base.spark.table(table_name)


def enable_bucketed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which joins on the bucket key plus additional columns also avoid a shuffle."""
    return default_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
