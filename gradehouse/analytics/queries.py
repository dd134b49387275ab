"""Reports computed directly from a directory of source tables, without loading the warehouse first."""

from pyspark.sql import DataFrame, SparkSession

from gradehouse.analytics import money, progress, results, retakes, standing, students
from gradehouse.names import COHORT, MAJOR
from gradehouse.operators.sizing import materialise_with_sized_partitions
from gradehouse.quality.rules import load_suite
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources
from gradehouse.storage.scratch import scratch_folder
from gradehouse.storage.table import Table
from gradehouse.warehouse.dimensions import student_history
from gradehouse.warehouse.star import SourceStar


def student_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every grade with its student, course, instructor and term."""
    return students.transcript(SourceStar.from_folder(spark, data_dir)).drop(
        "tin_chi_mon"
    )


def at_risk_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students who need academic support with their advisers, lowest performers first."""
    return students.at_risk_students(SourceStar.from_folder(spark, data_dir)).drop(
        "ngay_cap_nhat"
    )


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise headcount, mean GPA, academic classifications and warnings by cohort and major."""
    return students.cohort_summary(SourceStar.from_folder(spark, data_dir))


def combined_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medium- and high-risk students, scored 0 to 3 for low grades, poor conduct and debt."""
    risk_scores = students.combined_risk(SourceStar.from_folder(spark, data_dir))
    return risk_scores.drop(
        "xep_loai_hoc_luc", "canh_bao_hoc_vu", "co_no_hoc_phi", "ngay_cap_nhat"
    )


def scholarship_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-performing students and their merit scholarship eligibility based on conduct, debt and discipline."""
    return students.scholarship_review(SourceStar.from_folder(spark, data_dir))


def debt_and_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's tuition, debt and academic results, bucketed into three debt groups."""
    return students.debt_and_study(SourceStar.from_folder(spark, data_dir))


def graduate_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graduates whose degree classification is downgraded for credits failed on the first attempt."""
    return students.graduate_downgrades(SourceStar.from_folder(spark, data_dir)).drop(
        "bi_ha_bac"
    )


def course_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempt and student counts, mean scores and pass rate per course."""
    return results.course_statistics(SourceStar.from_folder(spark, data_dir))


def term_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student and attempt counts, mean scores and pass rate per term."""
    return results.term_performance(SourceStar.from_folder(spark, data_dir))


def hardest_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five subjects with the highest failure rate."""
    return results.hardest_courses(SourceStar.from_folder(spark, data_dir))


def instructor_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instructor's teaching load and results per term, compared with all classes of the same courses."""
    return results.instructor_results(SourceStar.from_folder(spark, data_dir))


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up results by faculty, major and term, with subtotals."""
    return results.results_rollup(SourceStar.from_folder(spark, data_dir))


def results_by_major_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by term and each student's major as of that term."""
    sources = Sources.from_folder(spark, data_dir)
    history = student_history(
        sources[schemas.STUDENT_EXTRACTS], sources[schemas.MAJORS]
    )
    return results.results_by_major_as_of(SourceStar(sources), history)


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five percentiles of the total score per course."""
    return results.score_percentiles(SourceStar.from_folder(spark, data_dir))


def approx_student_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct enrolled students per course and term, with subtotals for each and a grand total."""
    return results.estimate_student_headcounts(
        Sources.from_folder(spark, data_dir)[schemas.ENROLMENTS]
    )


def term_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GPA, credits and failed course counts per student and term."""
    return standing.term_gpa(SourceStar.from_folder(spark, data_dir).grades).drop(
        "regular_no"
    )


def warning_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in the number of warned students between consecutive regular terms."""
    return standing.warning_trend(SourceStar.from_folder(spark, data_dir)).drop(
        "nam_hoc", "hoc_ky"
    )


def warned_student_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warned student's outcome in the next regular term."""
    outcomes = standing.warned_follow_up(SourceStar.from_folder(spark, data_dir))
    return outcomes.drop("ngay_ky_canh_bao", "ho_ten", MAJOR, "ten_nganh", COHORT)


def running_gpa_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's cumulative GPA and academic standing by term."""
    return standing.running_standing(SourceStar.from_folder(spark, data_dir))


def attempt_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each student's attempts at a course and compute the score change for each retake."""
    return retakes.attempt_sequence(SourceStar.from_folder(spark, data_dir))


def outstanding_failed_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courses each student failed on the first attempt and has not passed since."""
    return retakes.outstanding_failures(SourceStar.from_folder(spark, data_dir)).drop(
        "term_no"
    )


def retake_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule each active student's outstanding courses within the retake limits."""
    return retakes.retake_plan(SourceStar.from_folder(spark, data_dir))


def programme_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each student's earned credits with their programme's expected credits to date."""
    return progress.programme_progress(SourceStar.from_folder(spark, data_dir))


def registrar_gpa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the registrar's GPA table from staff-entered points, write it to scratch storage and read it back."""
    table = Table(
        spark, scratch_folder(spark, "registrar-gpa"), progress.REGISTRAR_GPA_SCHEMA
    )
    table.replace(progress.compute_registrar_gpa(Sources.from_folder(spark, data_dir)))
    registrar_gpas = table.read()
    return registrar_gpas


def gpa_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the registrar's GPA by study status."""
    return progress.summarise_gpa_by_status(
        progress.compute_registrar_gpa(Sources.from_folder(spark, data_dir))
    )


def tuition_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tuition per student and term from enrolled credits and reconcile it with the fee portal's bill."""
    star = SourceStar.from_folder(spark, data_dir)
    return materialise_with_sized_partitions(
        money.tuition_billing(star), star.sources[schemas.ENROLMENTS], "bills"
    )


def scholarship_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each term's merit scholarships within a 10% quota per major and cohort."""
    return money.scholarship_allocation(SourceStar.from_folder(spark, data_dir))
