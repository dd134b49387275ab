"""Data quality checks over a folder of source tables. Any data they write goes to a scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gradehouse.quality import consistency, integrity
from gradehouse.quality.rules import evaluate, load_suite
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources, deduplicate_feed
from gradehouse.sources.conduct import get_latest_conduct
from gradehouse.sources.finance import get_latest_finance
from gradehouse.storage.scratch import scratch_folder
from gradehouse.storage.table import Table
from gradehouse.warehouse.queries import student_summary_rebuild

# Default as-of date for validating a folder of tables.
DELIVERY_DAY = date(2026, 3, 16)


def _evaluate_suite(df: DataFrame, suite_name: str) -> DataFrame:
    return evaluate(df, load_suite(suite_name)).select(
        "rule", "checked", "unexpected", "success"
    )


def validate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the student table against its quality rules."""
    return _evaluate_suite(
        Sources.from_folder(spark, data_dir)[schemas.STUDENTS], "students"
    )


def validate_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw grade table against its quality rules."""
    return _evaluate_suite(
        Sources.from_folder(spark, data_dir)[schemas.GRADES], "grades"
    )


def validate_conduct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the conduct feed, in its raw zone format, against its quality rules."""
    return _evaluate_suite(
        get_latest_conduct(Sources.from_folder(spark, data_dir)[schemas.CONDUCT]),
        "conduct",
    )


def validate_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the finance feed, in its raw zone format, against its quality rules."""
    return _evaluate_suite(
        get_latest_finance(Sources.from_folder(spark, data_dir)[schemas.FINANCE]),
        "finance",
    )


def validate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the student summary and validate it against the warehouse's quality rules."""
    return _evaluate_suite(student_summary_rebuild(spark, data_dir), "summary")


def _feed_keys(sources: Sources) -> DataFrame:
    return consistency.feed_keys(
        deduplicate_feed(sources[schemas.CONDUCT]),
        deduplicate_feed(sources[schemas.FINANCE]),
    )


def unmatched_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conduct and finance records for students who are unknown or not enrolled in that term."""
    sources = Sources.from_folder(spark, data_dir)
    return consistency.find_unmatched_records(
        _feed_keys(sources), sources[schemas.ENROLMENTS], sources[schemas.STUDENTS]
    )


def records_after_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conduct and finance records for terms after a student dropped out."""
    sources = Sources.from_folder(spark, data_dir)
    return consistency.count_records_after_dropout(
        _feed_keys(sources),
        sources[schemas.ENROLMENTS],
        sources[schemas.STUDENTS],
        sources[schemas.TERMS],
    )


def feed_counts_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two feeds by term: record counts, their difference and duplicate students."""
    return consistency.reconcile_counts_by_term(
        _feed_keys(Sources.from_folder(spark, data_dir))
    )


def finance_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finance records whose amounts don't balance or have the wrong sign."""
    return consistency.finance_violations(
        deduplicate_feed(Sources.from_folder(spark, data_dir)[schemas.FINANCE])
    )


def conduct_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conduct records with inconsistent fields."""
    return consistency.conduct_violations(
        deduplicate_feed(Sources.from_folder(spark, data_dir)[schemas.CONDUCT])
    )


def grade_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range scores and invalid letter grades, with the instructor who can correct them."""
    sources = Sources.from_folder(spark, data_dir)
    return consistency.grade_violations(
        sources[schemas.GRADES], sources[schemas.ENROLMENTS]
    )


def registrar_integrity(
    spark: SparkSession, data_dir: str, as_of_date: date = DELIVERY_DAY
) -> DataFrame:
    """Count violations of each unique, foreign key and value constraint in the registrar's tables on `as_of_date`."""
    return integrity.check_registrar(Sources.from_folder(spark, data_dir), as_of_date)
