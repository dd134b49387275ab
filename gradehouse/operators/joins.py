"""Join, union and repartitioning helpers that scale to large datasets."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, struct

from gradehouse.storage.files import Location
from gradehouse.storage.scratch import materialise

# Thresholds on a DataFrame's compressed input size. The uncompressed data is 20x that or more.
CATALOGUE_BYTES = 8 * 1024 * 1024
SMALL_FACT_BYTES = 1024 * 1024
BYTES_PER_CORE = 1024 * 1024

# Maximum row count for broadcasting a narrow DataFrame (a few short columns).
FEW_ROWS = 300_000

_MAX_FILES_TO_MEASURE = 16
_SKEW_TOLERANCE_ROWS = 10_000
_MAX_ID_RANGES = 250_000


def _input_size_bytes(rows: DataFrame) -> float:
    """Return the total size of the input files: 0 if there are none, infinity if there are too many to check."""
    files = rows.inputFiles()
    if len(files) > _MAX_FILES_TO_MEASURE:
        return math.inf
    return sum(Location(rows.sparkSession, unquote(file)).size() for file in files)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its input files are small; otherwise let Spark plan the join.

    Intended for terms, courses, majors and faculties, and for DataFrames with no more rows than those. Their
    join keys have such low cardinality that shuffling a fact table by them would leave most of a cluster idle.
    """
    return (
        lookup_df.hint("broadcast")
        if 0 < _input_size_bytes(lookup_df) <= CATALOGUE_BYTES
        else lookup_df
    )


def hint_sort_merge_if_large(fact_df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a join between two fact-sized tables, unless that side is small.

    Spark estimates table size from compressed bytes, and would broadcast millions of enrolments that compress
    to a few megabytes. A sort-merge join spills to disk instead, and adaptive execution splits skewed partitions.
    """
    return (
        fact_df.hint("merge")
        if _input_size_bytes(fact_df) > SMALL_FACT_BYTES
        else fact_df
    )


def broadcast_if_few_rows(materialised_df: DataFrame) -> DataFrame:
    """Count a narrow, materialised DataFrame and add a broadcast hint if it has at most `FEW_ROWS` rows."""
    return (
        materialised_df.hint("broadcast")
        if materialised_df.count() <= FEW_ROWS
        else materialised_df
    )


def materialise_join_side(rows: DataFrame, label: str) -> DataFrame:
    """Materialise the typically small side of a join, and add a broadcast hint if its row count is low.

    Adaptive execution would only detect that it is small after starting to shuffle the large side.
    """
    return broadcast_if_few_rows(materialise(rows, label))


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in `keys_df`, a single-column result of `materialise_join_side`.

    The key range filter is pushed down to the scan. With few keys, the semi join needs no shuffle.
    """
    [key] = keys_df.columns
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    return rows.filter(col(key).between(min_key, max_key)).join(
        keys_df, key, "left_semi"
    )


def filter_by_ids(rows: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer `key` is in `ids_df`, which may be far too large to broadcast.

    The ids are bucketed into a bounded number of ranges, and the non-empty ranges are broadcast as a prefilter.
    Only rows in those ranges are shuffled for the exact semi join.
    """
    min_id, max_id = (
        bound or 0 for bound in ids_df.agg(F.min(key), F.max(key)).first()
    )
    range_index = shiftright(key, ((max_id - min_id) // _MAX_ID_RANGES).bit_length())
    ranges_df = (
        ids_df.select(range_index.alias("_stretch")).distinct().hint("broadcast")
    )
    candidates_df = rows.filter(col(key).between(min_id, max_id)).join(
        ranges_df, range_index == col("_stretch"), "left_semi"
    )
    return candidates_df.join(hint_sort_merge_if_large(ids_df), key, "left_semi")


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores for expensive processing if the input is too small for Spark to parallelise."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key)
        if 0 < _input_size_bytes(rows) <= num_cores * BYTES_PER_CORE
        else rows
    )


def is_evenly_distributed(rows: DataFrame, key: str, buckets: int) -> bool:
    """Return whether hashing by `key` keeps every bucket within twice the mean row count, plus a skew tolerance."""
    bucket_counts_df = rows.groupBy(pmod(F.hash(key), lit(buckets))).count()
    max_count, total_count = bucket_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    return (
        not total_count or max_count <= 2 * total_count / buckets + _SKEW_TOLERANCE_ROWS
    )


def anti_join(rows: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in `right_df`. Either side may be skewed, and null keys never match.

    The keys of `right_df` are deduplicated first. The join key is a single struct of the key columns,
    which forces dedicated shuffles: only then can adaptive execution split a skewed partition of `rows`.
    """
    key_struct = struct(*keys)
    distinct_keys_df = (
        right_df.select(*keys).dropna().distinct().select(key_struct.alias("_keys"))
    )
    return (
        rows.withColumn("_keys", key_struct)
        .join(distinct_keys_df, "_keys", "left_anti")
        .drop("_keys")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
