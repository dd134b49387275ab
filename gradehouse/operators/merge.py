"""Upserts and surrogate keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, pmod, xxhash64

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"


def join_stored_and_incoming(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two DataFrames that are unique on `keys`, prefixing their non-key columns with `old_` and `new_`.

    `is_stored` and `is_incoming` are true where that side has the key, and null otherwise.
    """

    def prefix_and_flag(df: DataFrame, prefix: str, flag_col: str) -> DataFrame:
        renamed_df = df.toDF(
            *[name if name in keys else prefix + name for name in df.columns]
        )
        return renamed_df.withColumn(flag_col, lit(True))

    return prefix_and_flag(stored_df, "old_", "is_stored").join(
        prefix_and_flag(incoming_df, "new_", "is_incoming"), list(keys), how
    )


def upsert(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    update: Collection[str],
    ignore_changes: Collection[str] = (),
) -> DataFrame:
    """Upsert the incoming rows into the stored rows, recording each row's outcome in an `action` column.

    Matched rows have only their `update` columns overwritten, including with nulls, and are 'unchanged' if no
    column outside `ignore_changes` is modified. Inserted rows use all incoming values, with null for missing
    columns. Both DataFrames must be unique on `keys`.
    """
    incoming_cols = set(incoming_df.columns)
    update_cols = incoming_cols.intersection(update).difference(keys)

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return name
        if name not in incoming_cols:
            return f"old_{name} AS {name}"
        if name in update_cols:
            return f"IF(is_incoming, new_{name}, old_{name}) AS {name}"
        return f"IF(is_stored, old_{name}, new_{name}) AS {name}"

    compare_cols = update_cols.difference(ignore_changes)
    unchanged_expr = " AND ".join(
        [
            "true",
            *[
                f"old_{name} <=> new_{name}"
                for name in stored_df.columns
                if name in compare_cols
            ],
        ]
    )
    action_expr = f"""
        CASE WHEN is_stored IS NULL THEN '{INSERTED}' WHEN is_incoming IS NULL THEN '{KEPT}'
             WHEN {unchanged_expr} THEN '{UNCHANGED}' ELSE '{UPDATED}' END"""
    return join_stored_and_incoming(stored_df, incoming_df, keys).selectExpr(
        *map(build_merge_expr, stored_df.columns), f"{action_expr} AS {ACTION}"
    )


def assign_interleaved_keys(
    df: DataFrame,
    stored_df: DataFrame,
    key_col: str,
    bucket_id: Column,
    lanes: Column | int,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls in `key_col` with surrogate keys greater than any key in `stored_df`.

    Rows are split into `lanes` buckets, each processed by one task. Bucket i assigns keys in `order_by` order with
    offset i and stride `lanes`, so assignment is parallel, deterministic on retry and limited only by the long range.
    `within` lists columns that are constant per bucket; rows already partitioned by them aren't shuffled again.
    """
    max_key = coalesce(stored_df.agg(F.max(key_col)).scalar(), lit(0))
    row_number = (
        F.row_number()
        .over(
            Window.partitionBy(*within, "_lane").orderBy(isnotnull(key_col), *order_by)
        )
        .cast("bigint")
    )
    new_key = max_key + (row_number - 1) * lanes + col("_lane") + 1
    return (
        df.withColumn("_lane", bucket_id)
        .withColumn(key_col, coalesce(key_col, new_key))
        .drop("_lane")
    )


def fill_surrogate_keys(
    df: DataFrame, stored_df: DataFrame, key_col: str, natural_key: str, lanes: int
) -> DataFrame:
    """Assign surrogate keys to new dimension members, hashing `natural_key` into `lanes` buckets.

    With one bucket the keys are gapless and in natural key order, which is only suitable for small dimensions.
    """
    return assign_interleaved_keys(
        df,
        stored_df,
        key_col,
        pmod(xxhash64(natural_key), lit(lanes)),
        lanes,
        [natural_key],
    )
