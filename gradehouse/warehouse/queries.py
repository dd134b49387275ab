"""Standalone warehouse steps that run on a folder of source tables. Any writes go to a scratch folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from gradehouse.functions.statuses import (
    canonical_enrolment_status,
    canonical_study_status,
)
from gradehouse.names import COHORT, ENROLMENT, GPA, MAJOR, STATUS, STUDENT
from gradehouse.operators.joins import union_all
from gradehouse.operators.tally import RowCounters
from gradehouse.session import run_concurrently
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources, deduplicate_feed
from gradehouse.storage.scratch import scratch_folder
from gradehouse.storage.table import Table
from gradehouse.warehouse import conform, dimensions, model, summary
from gradehouse.warehouse.facts import upsert_fact
from gradehouse.warehouse.model import Warehouse
from gradehouse.warehouse.star import KeyedSourceStar, SourceStar, rebuild_summary

log = logging.getLogger(__name__)


def conform_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students denormalised with their major, faculty, class and adviser."""
    students = conform.students(Sources.from_folder(spark, data_dir))
    return students.to(StructType.fromDDL(model.STUDENT_DIMENSION.staged_schema))


def replay_student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write each student's version history from the archived extracts."""
    sources = Sources.from_folder(spark, data_dir)
    table = Table(
        spark, scratch_folder(spark, "history"), dimensions.STUDENT_HISTORY_SCHEMA
    )
    table.replace(
        dimensions.student_history(
            sources[schemas.STUDENT_EXTRACTS], sources[schemas.MAJORS]
        )
    )
    return table.read()


def canonical_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write students and enrolments with both raw and canonical statuses, and return row counts per raw value."""
    sources = Sources.from_folder(spark, data_dir)
    folder = scratch_folder(spark, "statuses")
    mappings = {
        "student": (schemas.STUDENTS, STATUS, canonical_study_status),
        "enrolment": (schemas.ENROLMENTS, "trang_thai", canonical_enrolment_status),
    }

    def write_and_count(source: str) -> DataFrame:
        name, status_col, canonicalise = mappings[source]
        table = Table(
            spark, f"{folder}/{name}", f"{schemas.REGISTRAR[name]}, canonical string"
        )
        table.replace(sources[name].withColumn("canonical", canonicalise(status_col)))
        grouped = table.read().groupBy(
            lit(source).alias("source"), col(status_col).alias("raw_value"), "canonical"
        )
        return grouped.agg(count("*").alias("row_count"))

    return union_all(run_concurrently(spark, write_and_count, mappings).values())


def _load_fact(
    spark: SparkSession, data_dir: str, fact: model.Fact, dataset: str
) -> DataFrame:
    """Load one fact table and its dimensions into an empty warehouse and return the fact's business columns."""
    sources = Sources.from_folder(spark, data_dir)
    counters = RowCounters()
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    dimensions.merge_dimensions(warehouse, sources, fact.dimensions)

    observed_sources = sources.replacing(
        {dataset: counters.watch(sources[dataset], read=True)}
    )
    counts = upsert_fact(
        warehouse, fact, conform.conform_table(observed_sources, fact.name)
    )
    log.info(
        "%s: %d repeated or orphaned rows dropped",
        fact.name,
        counters["read"] - sum(counts.values()),
    )

    df = warehouse.read(fact.name)
    return df.drop(
        "nguon_du_lieu",
        "ngay_load",
        *[name for name in df.columns if name.endswith("_key")],
    )


def load_grade_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one grade per student, course and term, filling in missing totals and deriving letter grades."""
    return _load_fact(spark, data_dir, model.GRADE_FACT, schemas.GRADES).drop(ENROLMENT)


def load_enrolment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first enrolment per student, course and term, using cleaned student ids."""
    return _load_fact(spark, data_dir, model.ENROLMENT_FACT, schemas.ENROLMENTS)


def load_conduct_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load conduct score, scholarship and disciplinary action from the latest record per student and term."""
    return _load_fact(spark, data_dir, model.CONDUCT_FACT, schemas.CONDUCT)


def load_finance_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tuition, payments, debt and waiver from the latest record per student and term."""
    return _load_fact(spark, data_dir, model.FINANCE_FACT, schemas.FINANCE)


def student_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's cumulative GPA and credit totals, using the best attempt at each course."""
    star = SourceStar.from_folder(spark, data_dir)
    return star.with_summary(star.students).select(
        STUDENT,
        GPA,
        "gpa_he_10",
        "tong_tin_chi_dang_ky",
        "tin_chi_dat",
        "tin_chi_khong_dat",
        "ty_le_dat",
        "tong_mon_dang_ky",
        "so_mon_dat",
        "so_mon_khong_dat",
        "so_mon_hoc_lai",
        "hoc_ky_gan_nhat",
    )


def student_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's academic classification, warning flag and risk level, with conduct and debt metrics."""
    star = SourceStar.from_folder(spark, data_dir)
    return star.with_summary(star.students, conduct=True, debt=True).select(
        STUDENT,
        "xep_loai_hoc_luc",
        "canh_bao_hoc_vu",
        "diem_rl_trung_binh",
        "xep_loai_rl_gan_nhat",
        "tong_no_hoc_phi",
        "co_no_hoc_phi",
        "duoc_mien_giam",
        "muc_do_rui_ro",
    )


def degree_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's degree class before and after the downgrade for credits failed at the first attempt."""
    star = SourceStar.from_folder(spark, data_dir)
    results = star.with_summary(star.students).select(
        STUDENT,
        MAJOR,
        COHORT,
        STATUS,
        GPA,
        "tong_mon_dang_ky",
        "tong_tin_chi_dang_ky",
        "tc_rot_lan_dau",
    )
    return summary.with_degree_classes(results).select(
        STUDENT,
        "tc_rot_lan_dau",
        "tong_tc_ct",
        "ty_le_tc_rot",
        "xep_loai_bang_goc",
        "xep_loai_bang_chinh_thuc",
        "bi_ha_bac_bang",
    )


def student_summary_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the summary: one row per student with grades, conduct, debt, risk and degree class."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    dimensions.merge_dimensions(
        warehouse, sources, [model.TERM_DIMENSION, model.STUDENT_DIMENSION]
    )
    rebuild_summary(warehouse, KeyedSourceStar(sources, warehouse))
    return warehouse.read(model.SUMMARY).drop(
        model.STUDENT_KEY, "hoc_ky_key_gan_nhat", "ngay_cap_nhat"
    )
