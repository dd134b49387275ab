"""DataFrame helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from gradehouse.llm.batches import TRANSFER_BYTES
from gradehouse.operators.joins import broadcast_if_few_rows
from gradehouse.session import default_settings
from gradehouse.storage.files import Location
from gradehouse.storage.scratch import scratch_folder

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(TRANSFER_BYTES),
}

# A single row can be megabytes long, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _generate_unique_path(spark: SparkSession, folder: Location | None) -> str:
    return f"{folder.path if folder else scratch_folder(spark, 'corpus')}/{uuid.uuid4().hex}"


def materialise(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, releasing its upstream shuffle files.

    The data survives executor loss. It lasts as long as `folder` if given, or otherwise until the application ends.
    """
    spark = df.sparkSession
    path = _generate_unique_path(df.sparkSession, folder)
    with default_settings(spark, _WRITE_SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_bucketed(
    df: DataFrame, key: str, num_buckets: int, folder: Location | None = None
) -> DataFrame:
    """Like `materialise`, but bucketed, so that joins on `key` shuffle only the other side.

    Spark reads bucketing metadata only from its catalog. The catalog entry is needed just to load the table, and is
    dropped immediately afterwards.
    """
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    num_buckets = min(num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    writer = df.write.format("parquet").options(
        **_PARQUET_OPTIONS, path=_generate_unique_path(spark, folder)
    )
    with default_settings(spark, _WRITE_SETTINGS):
        writer.bucketBy(num_buckets, key).saveAsTable(table_name)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key(*extra_columns: str) -> Column:
    """Build a key for joining results back to their document, even if ids are null or shared by different texts."""
    return struct("doc_id", xxhash64("text", *extra_columns).alias("content"))


def prevent_inlining(expr: Column) -> Column:
    """Prevent the optimiser from inlining an expensive expression into downstream filters and per-element lambdas."""
    return explode(array(expr))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def collect_sum(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def deterministic_uniform(*columns: str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1), so that task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def balanced_sample(docs: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Sample about `sample_size` rows, stratified equally across non-null labels, adding their random `draw`.

    Labels with too few rows contribute all of their rows.
    """
    label_counts = materialise(
        docs.dropna(subset=label_col)
        .groupBy(label_col)
        .agg(count("*").alias("label_rows"))
    )
    target_per_label = sample_size / max(label_counts.count(), 1)
    return (
        docs.withColumn("draw", deterministic_uniform("doc_id"))
        .join(broadcast_if_few_rows(label_counts), label_col)
        .filter(col("draw") * col("label_rows") < target_per_label)
        .drop("label_rows")
    )
