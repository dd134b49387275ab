"""Queries that read and export the feeds in a source data directory. All writes go to a scratch directory."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    bool_or,
    concat_ws,
    count,
    count_distinct,
    isnull,
    length,
    lit,
    size,
)

from gradehouse.functions.columns import or_zero
from gradehouse.functions.statuses import ON_LEAVE
from gradehouse.names import FEED_TERM, STATUS, STUDENT
from gradehouse.operators.dedup import keep_last
from gradehouse.operators.tally import RowCounters
from gradehouse.session import literal_frame
from gradehouse.sources import exports, finance, schemas
from gradehouse.sources.bundle import Sources, deduplicate_feed
from gradehouse.sources.conduct import get_latest_conduct, read_conduct_folder
from gradehouse.sources.finance_files import FILE_SET, FinanceFolder
from gradehouse.storage.scratch import materialise, scratch_folder
from gradehouse.warehouse.star import SourceStar

log = logging.getLogger(__name__)

# The last two summer terms, as unnormalised user input.
REQUESTED_TERMS = (" hk3_2024_25", "HK3-2025-26")


def read_conduct_files(
    spark: SparkSession, folder: str, term: str | None = None
) -> DataFrame:
    """Return the latest record for each student and term from a directory of student office CSV files."""
    counters = RowCounters()
    records_df = counters.watch(read_conduct_folder(spark, folder, term), read=True)
    latest_df = materialise(
        counters.watch(get_latest_conduct(records_df), kept=True), "conduct"
    )
    log.info(
        "conduct: %d records kept, %d repeats dropped",
        counters["kept"],
        counters["read"] - counters["kept"],
    )
    return latest_df.select(*schemas.CONDUCT_CELLS, "file_name")


def read_finance_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each student and term from fee portal responses, with or without an envelope."""
    counters = RowCounters()
    responses_df = finance.parse_responses(
        Sources.from_folder(spark, data_dir)[schemas.FINANCE_RESPONSES]
    )
    records_df = finance.explode_records(
        counters.watch(responses_df, unusable=isnull("elements"))
    )
    latest_df = materialise(
        counters.watch(
            finance.get_latest_finance(counters.watch(records_df, read=True)), kept=True
        ),
        "finance",
    )
    log.info(
        "finance: %d records kept, %d repeats dropped",
        counters["kept"],
        counters["read"] - counters["kept"],
    )
    if counters["unusable"]:
        log.warning("finance: %d responses were unusable", counters["unusable"])
    return latest_df.select(*schemas.FINANCE_FIELDS, "payload_id")


def read_finance_files(
    spark: SparkSession, folder: str, terms: Iterable[str]
) -> DataFrame:
    """Return the latest record per student and term in the all-terms file set, falling back to each per-term set."""
    counters = RowCounters()
    records_df = counters.watch(
        FinanceFolder(spark, folder).read_sets(terms), read=True
    )
    latest_df = keep_last(
        records_df, [STUDENT, FEED_TERM, FILE_SET], schemas.FINANCE_ORDER
    )
    latest_df = materialise(counters.watch(latest_df, kept=True), "finance")
    log.info(
        "finance: %d records kept, %d repeats dropped",
        counters["kept"],
        counters["read"] - counters["kept"],
    )
    return latest_df.select(FILE_SET, *schemas.FINANCE_FIELDS)


def finance_lookup_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms and payload IDs of the finance records for each normalised student ID."""
    return finance.index_by_student(
        deduplicate_feed(Sources.from_folder(spark, data_dir)[schemas.FINANCE])
    )


def finance_term_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct normalised term codes in the fee portal's records, in ascending order."""
    return finance.get_distinct_terms(
        Sources.from_folder(spark, data_dir)[schemas.FINANCE]
    )


def export_conduct_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export conduct records as CSV, per term and for all terms, then read back and summarise each export."""
    sources = Sources.from_folder(spark, data_dir)
    path = scratch_folder(spark, "conduct-export")
    exports.export_conduct(
        deduplicate_feed(sources[schemas.CONDUCT]), sources[schemas.TERMS], path
    )
    return (
        exports.read_conduct_export(spark, path)
        .groupBy(exports.EXPORT)
        .agg(
            count("*").alias("records"),
            count_distinct(STUDENT).alias("students"),
            sum(count(column) for column in schemas.CONDUCT_CELLS).alias(
                "filled_cells"
            ),
            F.sum(length(concat_ws("", *schemas.CONDUCT_CELLS))).alias(
                "cell_characters"
            ),
        )
    )


def export_finance_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export finance facts as JSON envelopes, per term and for all terms, then read back and summarise each export."""
    path = scratch_folder(spark, "finance-export")
    exports.export_finance(
        materialise(SourceStar.from_folder(spark, data_dir).finance, "finance"), path
    )
    total_debt = aggregate(
        "data.con_no",
        lit(0).cast("bigint"),
        lambda total, amount: total + or_zero(amount),
    )
    return (
        exports.read_finance_export(spark, path)
        .groupBy(exports.EXPORT)
        .agg(
            F.sum(size("data")).alias("records"),
            F.sum("metadata.record_count").alias("declared_records"),
            bool_or("metadata.includes_hk3").alias("includes_hk3"),
            F.sum(total_debt).alias("con_no"),
            F.sum(size(array_compact("data.ngay_dong_cuoi"))).alias("dated_records"),
        )
    )
