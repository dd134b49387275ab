"""Student summary metrics, split into transformations that reports can apply individually.

Each `with_` function adds columns to a DataFrame with one row per student and preserves all rows. All of them
group and join by student, so they share the same partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    max_by,
    min_by,
    when,
)

from gradehouse.functions import scales
from gradehouse.functions.columns import null_to_false, or_zero
from gradehouse.functions.numbers import (
    percentage,
    rounded_ratio,
    sum_where,
    weighted_score_sum,
)
from gradehouse.functions.statuses import GRADUATED
from gradehouse.names import (
    COHORT,
    COURSE,
    CREDITS,
    GPA,
    MAJOR,
    PASSED,
    POINTS,
    RETAKE,
    STATUS,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.storage.scratch import materialise
from gradehouse.warehouse.model import TERM_KEY

# Failing more than this percentage of the programme's credits at the first attempt lowers a degree class.
DOWNGRADE_PERCENT = 5

_COUNTS = (
    "tong_tin_chi_dang_ky",
    "tin_chi_dat",
    "tin_chi_khong_dat",
    "tong_mon_dang_ky",
    "so_mon_dat",
    "so_mon_khong_dat",
    "so_mon_hoc_lai",
    "tc_rot_lan_dau",
)


def partition_by_student(df: DataFrame) -> DataFrame:
    """Repartition fact rows by student so that later steps keyed on student (plus course or term) need no shuffle.

    Facts are unique on their grain, so the number of courses and terms bounds each student's rows and limits skew.
    """
    return df.repartition(STUDENT)


def credit_weighted_sum(score_col: str) -> Column:
    """Return an aggregate expression for the credit-weighted sum of a score column."""
    return weighted_score_sum(score_col, CREDITS)


def best_attempt_totals(grades: DataFrame) -> DataFrame:
    """Aggregate GPAs, credits and course counts per student in `grades`, using the best attempt at each course.

    No shuffle is needed if `grades` is already partitioned by student.
    """
    is_graded = isnotnull(TOTAL)
    is_passed = col(PASSED)
    is_retake = col(RETAKE)
    is_failed = is_graded & ~is_passed
    best_attempts = grades.groupBy(STUDENT, COURSE).agg(
        *[
            F.max(name).alias(name)
            for name in (POINTS, TOTAL, PASSED, CREDITS, "code_no")
        ],
        bool_or(is_graded & is_retake).alias(RETAKE),
        F.sum(when(is_failed & ~is_retake, col(CREDITS))).alias("tc_rot_lan_dau"),
    )
    graded_credits = sum_where(is_graded, CREDITS)
    passed_credits = sum_where(is_passed, CREDITS)
    return best_attempts.groupBy(STUDENT).agg(
        rounded_ratio(credit_weighted_sum(POINTS), graded_credits, 3, 2).alias(GPA),
        rounded_ratio(credit_weighted_sum(TOTAL), graded_credits, 4, 2).alias(
            "gpa_he_10"
        ),
        graded_credits.alias("graded_credits"),
        F.sum(CREDITS).alias("tong_tin_chi_dang_ky"),
        passed_credits.alias("tin_chi_dat"),
        sum_where(is_failed, CREDITS).alias("tin_chi_khong_dat"),
        percentage(passed_credits, graded_credits).alias("ty_le_dat"),
        count("*").alias("tong_mon_dang_ky"),
        count_if(is_passed).alias("so_mon_dat"),
        count_if(is_failed).alias("so_mon_khong_dat"),
        count_if(is_retake).alias("so_mon_hoc_lai"),
        F.sum("tc_rot_lan_dau").alias("tc_rot_lan_dau"),
        F.max("code_no").alias("code_no"),
    )


def with_results(
    students: DataFrame, grades: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add GPAs, credits, academic classification and warning flag. Students without grades get GPA 0 and a warning.

    `hoc_ky_gan_nhat` is the maximum term code, as warehouse users expect, not the chronologically latest term.
    """
    term_lookup = calendar.selectExpr(
        "code_no", f"{TERM} AS hoc_ky_gan_nhat", f"{TERM_KEY} AS hoc_ky_key_gan_nhat"
    )
    return (
        students.join(best_attempt_totals(grades), STUDENT, "left")
        .join(term_lookup, "code_no", "left")
        .drop("code_no")
        .fillna(0, [GPA, "gpa_he_10", *_COUNTS])
        .withColumns(
            {
                "xep_loai_hoc_luc": scales.academic_class(GPA),
                "canh_bao_hoc_vu": scales.is_below_warning_gpa(GPA),
                "ngay_cap_nhat": current_timestamp(),
            }
        )
    )


def with_conduct(students: DataFrame, conduct: DataFrame) -> DataFrame:
    """Add the mean conduct score and the conduct rating for the maximum term code.

    The mean is rounded to two decimal places and then to one, so 79.945 meets the scholarship threshold of 80.
    """
    mean_score = rounded_ratio(F.sum("diem_rl"), count("diem_rl"), 15, 2).cast(
        "decimal(14,1)"
    )
    metrics = conduct.groupBy(STUDENT).agg(
        mean_score.alias("diem_rl_trung_binh"),
        max_by("xep_loai_rl", TERM).alias("xep_loai_rl_gan_nhat"),
    )
    return students.join(metrics, STUDENT, "left")


def with_debt_and_risk(
    students_with_results: DataFrame, finance: DataFrame
) -> DataFrame:
    """Add outstanding tuition, whether a waiver was ever granted, and the risk level derived from GPA and debt."""
    metrics = finance.groupBy(STUDENT).agg(
        F.sum("con_no").alias("owed"), bool_or("duoc_mien_giam").alias("waived")
    )
    total_debt = or_zero("owed")
    return (
        students_with_results.join(metrics, STUDENT, "left")
        .withColumns(
            {
                "tong_no_hoc_phi": total_debt,
                "co_no_hoc_phi": total_debt > 0,
                "duoc_mien_giam": null_to_false("waived"),
                "muc_do_rui_ro": scales.risk_level(GPA, total_debt > 0),
            }
        )
        .drop("owed", "waived")
    )


def estimate_programme_credits(students_with_results: DataFrame) -> DataFrame:
    """Estimate each major's total programme credits as the maximum credits registered by one of its students.

    Uses graduates where available, falling back to the oldest cohort with non-graduates, then to all students.
    """
    registered_credits = when(col("tong_mon_dang_ky") > 0, col("tong_tin_chi_dang_ky"))
    cohorts = students_with_results.groupBy(MAJOR, COHORT).agg(
        F.max(when(col(STATUS) == GRADUATED, registered_credits)).alias("of_graduates"),
        F.max(registered_credits).alias("of_cohort"),
        bool_or(col(STATUS) != GRADUATED).alias("still_there"),
    )
    oldest_cohort_credits = min_by("of_cohort", when(col("still_there"), col(COHORT)))
    return cohorts.groupBy(MAJOR).agg(
        coalesce(
            F.max("of_graduates"), oldest_cohort_credits, F.max("of_cohort")
        ).alias("tong_tc_ct")
    )


def failed_credits_exceed(percent: int) -> Column:
    """Return whether credits failed at the first attempt exceed `percent` of programme credits; null if undefined."""
    return when(
        col("tong_tc_ct") != 0,
        col("tc_rot_lan_dau") * 100 > col("tong_tc_ct") * percent,
    )


def with_degree_classes(students_with_results: DataFrame) -> DataFrame:
    """Add the degree class before and after the downgrade, which here applies only to the top two classes.

    The input is used twice, so it is materialised. Programme credits are materialised too, so that Spark knows
    their size and broadcasts them instead of shuffling all students by major.
    """
    students = materialise(students_with_results, "students")
    programme_credits = materialise(estimate_programme_credits(students), "programmes")
    base_class = scales.degree_class(GPA)
    is_downgraded = (col(GPA) >= scales.MERIT_GPA) & failed_credits_exceed(
        DOWNGRADE_PERCENT
    )
    return (
        students.join(programme_credits, MAJOR, "left")
        .withColumns(
            {
                "ty_le_tc_rot": percentage("tc_rot_lan_dau", "tong_tc_ct", 9, 2),
                "xep_loai_bang_goc": base_class,
                "xep_loai_bang_chinh_thuc": when(
                    is_downgraded, scales.downgrade_degree_class(base_class)
                ).otherwise(base_class),
                "bi_ha_bac_bang": is_downgraded,
            }
        )
        .fillna(0, ["ty_le_tc_rot"])
    )
