"""Curriculum progress and the registrar's GPA table."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from gradehouse.functions import scales
from gradehouse.functions.columns import null_to_false, translate_value
from gradehouse.functions.numbers import rounded_mean, rounded_ratio, sum_where
from gradehouse.names import (
    COURSE,
    CREDITS,
    ENROLMENT,
    FACULTY,
    GPA,
    MAJOR,
    PASSED,
    POINTS,
    STATUS,
    STUDENT,
    TERM,
)
from gradehouse.operators.joins import broadcast_if_small, hint_sort_merge_if_large
from gradehouse.operators.sizing import materialise_with_sized_partitions
from gradehouse.sources import schemas
from gradehouse.warehouse.conform import Datasets
from gradehouse.warehouse.star import Star
from gradehouse.warehouse.summary import partition_by_student, credit_weighted_sum

# The faculty that teaches the general courses shared by all majors.
GENERAL_FACULTY = "KDC"

# Registrar defaults: the value recorded in place of a zero GPA, and the total credits for an unlisted programme.
REGISTRAR_MIN_GPA = Decimal("0.10")
DEFAULT_PROGRAMME_CREDITS = 151

REGISTRAR_GPA_SCHEMA = """
    ma_sinh_vien string, tong_tin_chi bigint, tin_chi_tich_luy bigint, gpa_he_4 decimal(3,2),
    gpa_he_10 decimal(4,2), canh_bao_hoc_vu boolean"""


def build_curricula(courses: DataFrame, electives: int) -> DataFrame:
    """Build a `plan` array of expected credits per suggested term for each faculty that offers courses.

    A curriculum combines the faculty's own courses with the general courses. It includes all mandatory
    courses and the first `electives` optional courses in each term.
    """
    faculty = col(FACULTY)
    is_mandatory = null_to_false("bat_buoc")
    target_faculties = when(faculty == GENERAL_FACULTY, col("faculties")).otherwise(
        array(faculty)
    )
    course_rank = row_number().over(
        Window.partitionBy(FACULTY, "hoc_ky_de_xuat", is_mandatory).orderBy(COURSE)
    )
    return (
        courses.filter(faculty.isNotNull() & (col("hoc_ky_de_xuat") >= 1))
        .withColumn("faculties", courses.agg(collect_set(FACULTY)).scalar())
        .withColumn(FACULTY, explode(target_faculties))
        .repartition(FACULTY)
        .withColumn("expected", is_mandatory | (course_rank <= electives))
        .groupBy(FACULTY, "hoc_ky_de_xuat")
        .agg(sum_where(col("expected"), CREDITS).alias("credits"))
        .groupBy(FACULTY)
        .agg(collect_list(struct("hoc_ky_de_xuat", "credits")).alias("plan"))
    )


def programme_progress(star: Star, electives: int = 1) -> DataFrame:
    """Compare each student's earned credits with those expected for the number of regular terms enrolled."""
    curricula = build_curricula(star.courses, electives)
    general_plan = (
        curricula.filter(col(FACULTY) == GENERAL_FACULTY).select("plan").scalar()
    )
    enrolled_terms = (
        partition_by_student(
            star.enrolments.filter(isnotnull("regular_no")).select(
                STUDENT, "regular_no", TERM
            )
        )
        .distinct()
        .groupBy(STUDENT)
        .agg(sort_array(collect_list(struct("regular_no", TERM)))[TERM].alias("terms"))
    )
    plan_to_date = F.filter(
        "plan", lambda term: term["hoc_ky_de_xuat"] <= size("terms")
    )
    expected = aggregate(
        plan_to_date, lit(0).cast("bigint"), lambda acc, term: acc + term["credits"]
    )
    return (
        star.with_summary(star.students_with_major)
        .join(enrolled_terms, STUDENT, "left")
        .join(broadcast_if_small(curricula), FACULTY, "left")
        .withColumns(
            {
                "terms": coalesce("terms", array()),
                "plan": coalesce("plan", general_plan, array()),
            }
        )
        .select(
            STUDENT,
            "terms",
            expected.alias("expected_credits"),
            col("tin_chi_dat").alias("earned_credits"),
        )
        .withColumn(
            "credits_behind",
            greatest(col("expected_credits") - col("earned_credits"), lit(0)),
        )
    )


def compute_registrar_gpa(
    sources: Datasets, enrolled_grades: DataFrame | None = None
) -> DataFrame:
    """Compute the registrar's GPA table, including each student's status.

    Grade points and pass flags are used as entered by staff, so results can differ from the warehouse summary.
    Uses `enrolled_grades` (grades with student and course columns) if provided, otherwise all source grades.
    """
    if enrolled_grades is None:
        enrolled_grades = hint_sort_merge_if_large(sources[schemas.GRADES]).join(
            sources[schemas.ENROLMENTS], ENROLMENT
        )
    best_attempts = (
        enrolled_grades.filter(isnotnull(POINTS))
        .groupBy(STUDENT, COURSE)
        .agg(F.max(POINTS).alias(POINTS), bool_or(PASSED).alias(PASSED))
        .join(
            broadcast_if_small(sources[schemas.COURSES].select(COURSE, CREDITS)), COURSE
        )
    )
    student_totals = best_attempts.groupBy(STUDENT).agg(
        F.sum(CREDITS).alias("credits"),
        sum_where(col(PASSED), CREDITS).alias("tin_chi_tich_luy"),
        rounded_ratio(credit_weighted_sum(POINTS), F.sum(CREDITS), 3, 2).alias("mean"),
    )
    gpa = when(col("mean") > 0, col("mean")).otherwise(REGISTRAR_MIN_GPA)
    programme_credits = coalesce(
        translate_value(MAJOR, scales.PROGRAMME_CREDITS), lit(DEFAULT_PROGRAMME_CREDITS)
    )
    registrar_gpas = (
        student_totals.filter("credits > 0")
        .join(sources[schemas.STUDENTS], STUDENT)
        .select(
            STUDENT,
            programme_credits.cast("bigint").alias("tong_tin_chi"),
            "tin_chi_tich_luy",
            gpa.alias(GPA),
            least(gpa * Decimal("2.5"), lit(scales.MAX_SCORE))
            .cast("decimal(4,2)")
            .alias("gpa_he_10"),
            scales.is_below_warning_gpa(gpa).alias("canh_bao_hoc_vu"),
            STATUS,
        )
    )
    return materialise_with_sized_partitions(
        registrar_gpas, sources[schemas.GRADES], "registrar-gpa"
    )


def summarise_gpa_by_status(registrar_gpas: DataFrame) -> DataFrame:
    """Summarise the registrar's GPA by raw status value, which reveals graduates below the warning threshold."""
    return (
        registrar_gpas.filter(isnotnull(STATUS))
        .groupBy(STATUS)
        .agg(
            count("*").alias("students"),
            rounded_mean(GPA, 3).alias("mean_gpa"),
            F.min(GPA).alias("min_gpa"),
            F.max(GPA).alias("max_gpa"),
            count_if("canh_bao_hoc_vu").alias("below_two"),
        )
    )
