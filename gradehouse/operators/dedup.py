"""Deduplicate rows by key using an explicit ordering.

Each map task deduplicates before the shuffle, so a key with millions of duplicates shuffles only one row per
task and cannot overload a reducer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, row_number


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the non-null `order_by` columns. Null keys compare equal."""
    return _deduplicate(df, keys, order_by, last=False)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key, ordered by the non-null `order_by` columns. Null keys compare equal."""
    return _deduplicate(df, keys, order_by, last=True)


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool
) -> DataFrame:
    """Deduplicate with an aggregate if there is one ordering column, otherwise with a top-1 window.

    The aggregate needs no sort when only numeric and boolean columns are read downstream. When Spark does sort, it
    first compares an eight-byte prefix, which thousands of ids share; a leading hash avoids these prefix ties.
    """
    group_cols = [F.hash(keys[0]), *keys]
    if len(order_by) == 1:
        agg_func = "max_by" if last else "min_by"
        agg_exprs = [
            expr(f"{agg_func}({name}, {order_by[0]}) AS {name}")
            for name in df.columns
            if name not in keys
        ]
        return df.groupBy(*group_cols).agg(*agg_exprs).selectExpr(*df.columns)
    window = Window.partitionBy(*group_cols).orderBy(
        *map(desc if last else asc, order_by)
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )
