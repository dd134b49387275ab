"""A Parquet table with atomic writes."""

from collections.abc import Callable, Iterable
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from gradehouse.operators.tally import RowCounters
from gradehouse.storage.clusters import BucketSpec
from gradehouse.storage.files import (
    PARQUET_OPTIONS,
    Location,
    Manifest,
    unique_folder_name,
)

BUCKET = "bucket"


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can eliminate from joins and unions."""
    return spark.read.schema(schema).parquet().limit(0)


def write_and_count(
    df: DataFrame,
    folder: Location,
    *partition_by: str,
    clustering: BucketSpec | None = None,
) -> int:
    """Write `df` as Parquet to a new folder and return the row count.

    Callers don't publish empty output, so an observed count of 0 is verified against the written files.
    """
    counters = RowCounters()
    writer = (
        counters.watch(df, rows=True)
        .write.options(**PARQUET_OPTIONS)
        .partitionBy(*partition_by)
    )
    if clustering:
        clustering.write(writer, folder)
    else:
        writer.parquet(folder.path)
    return (
        counters["rows"]
        or df.sparkSession.read.schema(df.schema).parquet(folder.path).count()
    )


class Table:
    """A Parquet table with a declared schema, stored in independently replaceable folders.

    Data is partitioned by the integer column `partition_by`, then hash-bucketed by the column `bucket_by`; both are
    optional. The `buckets` and `clustered` settings take effect on each full overwrite. Spark joins and groups a
    clustered table on `bucket_by` with one task per bucket and no shuffle.

    `read` returns a snapshot, so its result can safely be used to overwrite the same table.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        bucket_by: str | None = None,
        buckets: Callable[[], int] = lambda: 1,
        clustered: bool = False,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.bucket_by = bucket_by
        self.folder_columns = [
            name for name in (partition_by, bucket_by and BUCKET) if name
        ]
        self._ddl = schema
        self._wanted_buckets = buckets
        self._wanted_clustered = clustered
        self._data = Location(spark, path) / "data"
        self._manifest = Manifest(Location(spark, path))
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._ddl)

    def _stated(self, key: str, default: Any) -> Any:
        return (self._manifest.current() or {}).get(key, default)

    def exists(self) -> bool:
        return self._manifest.current() is not None

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot, or an empty list if the table is empty."""
        return self._stated("folders", [])

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata stored with the latest commit."""
        return self._stated("notes", {})

    def rows_last_written(self) -> int:
        """Return the number of rows written by the latest commit. After `replace`, this is the total row count."""
        return self._stated("rows_written", 0)

    def buckets(self) -> int:
        """Return the bucket count of the stored data, or the configured count if the table is empty."""
        return self._stated("buckets", 1) if self.folders() else self._wanted_buckets()

    def is_clustered(self) -> bool:
        """Return whether the table uses Spark-compatible bucketing."""
        return (
            self._stated("clustered", False)
            if self.folders()
            else self._wanted_clustered
        )

    def bucket(self) -> Column:
        """Return an expression for each row's bucket id."""
        return self._bucket(self.buckets(), self.is_clustered())

    def _bucket(self, buckets: int, clustered: bool) -> Column:
        key_hash = F.hash(self.bucket_by) if clustered else xxhash64(self.bucket_by)
        return pmod(key_hash, lit(buckets)).cast("int")

    def folder(self) -> Column:
        """Return an expression for each row's folder name. Filtering on it enables partition pruning.

        Rows of a bucketed table must include the `bucket` column.
        """
        return concat_ws(
            "/", *(concat(lit(f"{name}="), name) for name in self.folder_columns)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table has never been written."""
        return self.read_with_bucket().to(self.schema)

    def read_with_bucket(self) -> DataFrame:
        """Read the current snapshot, including the `bucket` column if the table is bucketed."""
        folders = tuple(self.folders())
        ddl = f"{self._ddl}, {BUCKET} int" if self.bucket_by else self._ddl
        if not folders:
            return empty_frame(self.spark, ddl)
        if folders not in self._opened:
            if self.is_clustered():
                df = BucketSpec(self.bucket_by, self.buckets()).read(
                    ddl, self._data, folders
                )
            else:
                reader = self.spark.read.schema(ddl).option("basePath", self._data.path)
                df = reader.parquet(*((self._data / folder).path for folder in folders))
            self._opened = {folders: df.to(StructType.fromDDL(ddl))}
        return self._opened[folders]

    def read_buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Like `read_with_bucket`, but read only the buckets that the keys in `keys_df` hash to."""
        if not self.bucket_by or not self.folders():
            return self.read_with_bucket()
        [bucket_ids] = keys_df.agg(collect_set(self.bucket())).first()
        return self.read_with_bucket().filter(col(BUCKET).isin(bucket_ids))

    def replace(self, df: DataFrame, **notes: Any) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        return self._write(
            df, [], notes, self._wanted_buckets(), self._wanted_clustered
        )

    def replace_partitions(self, df: DataFrame, values: Iterable[int]) -> int:
        """Overwrite the given partitions with `df`, leaving all other partitions unchanged."""
        return self.replace_folders(
            df, (f"{self.partition_by}={value}" for value in values)
        )

    def replace_folders(self, df: DataFrame, names: Iterable[str]) -> int:
        """Overwrite the named folders (see `folder`) with `df`, without rewriting any other files."""
        replaced_names = set(names)
        parent_names = {"", *(name.rpartition("/")[0] for name in replaced_names)}

        def find_retained_folders(folder: str) -> list[str]:
            name = folder.partition("/")[2]
            if name in replaced_names or name not in parent_names:
                return [] if name in replaced_names else [folder]
            subfolders = [
                subfolder
                for subfolder in (self._data / folder).names()
                if "=" in subfolder
            ]
            return [
                path
                for subfolder in subfolders
                for path in find_retained_folders(f"{folder}/{subfolder}")
            ]

        retained_folders = [
            path for folder in self.folders() for path in find_retained_folders(folder)
        ]
        return self._write(
            df, retained_folders, {}, self.buckets(), self.is_clustered()
        )

    def append(self, df: DataFrame, **notes: Any) -> int:
        """Append `df` without rewriting existing files and return the number of rows written."""
        return self._write(
            df, self.folders(), notes, self.buckets(), self.is_clustered()
        )

    def superseded(self) -> list[str]:
        """Return the unreferenced paths left by earlier or aborted writes, for a retention policy to expire."""
        referenced = {folder.split("/")[0] for folder in self.folders()}
        return [
            (self._data / name).path
            for name in self._data.names()
            if name not in referenced
        ]

    def _write(
        self,
        df: DataFrame,
        retained_folders: list[str],
        notes: dict[str, Any],
        buckets: int,
        clustered: bool,
    ) -> int:
        new_folder = unique_folder_name()
        df = df.to(self.schema)
        self._manifest.current()
        if self.bucket_by:
            df = df.withColumn(BUCKET, self._bucket(buckets, clustered))
        bucket_spec = BucketSpec(self.bucket_by, buckets) if clustered else None
        row_count = write_and_count(
            df, self._data / new_folder, *self.folder_columns, clustering=bucket_spec
        )
        self._manifest.commit(
            {
                "schema": " ".join(self._ddl.split()),
                "folders": (
                    [*retained_folders, new_folder] if row_count else retained_folders
                ),
                "buckets": buckets,
                "clustered": clustered,
                "rows_written": row_count,
                "notes": notes,
            }
        )
        return row_count
