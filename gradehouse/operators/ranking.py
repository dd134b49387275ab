"""Exact ranking within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from gradehouse.storage.scratch import materialise


def rank_large_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add `place` (the 1-based rank within the group) and `group_size`. `order_by` must not produce ties.

    A window would sort each group in a single task. Range partitioning instead spreads a large group over many
    partitions, and a row's rank is its position within its group and partition plus the group's row count in earlier
    partitions. The sorted rows are materialised so that both sides of the join see the same sampled range bounds.
    """
    sorted_df = materialise(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "ranking",
    ).withColumn("_group", struct(*group_cols))

    group_window = Window.partitionBy("_group")
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets_df = (
        sorted_df.groupBy("_group", "_slice")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            "_group",
            "_slice",
            (preceding_rows - col("_first") + 1).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return sorted_df.join(offsets_df, ["_group", "_slice"]).select(
        *df.columns, (col("_serial") + col("_shift")).alias("place"), "group_size"
    )
