"""Term GPAs and the academic warnings and standing derived from them."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from gradehouse.functions.columns import or_zero, translate_value
from gradehouse.functions.numbers import (
    percentage,
    rounded_mean,
    rounded_ratio,
    sum_where,
)
from gradehouse.functions.scales import is_below_warning_gpa
from gradehouse.functions.statuses import (
    DROPPED_OUT,
    GRADUATED,
    ON_LEAVE,
    STUDY_STATUSES,
)
from gradehouse.names import (
    COHORT,
    CREDITS,
    MAJOR,
    PASSED,
    POINTS,
    STATUS,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.warehouse.star import Star
from gradehouse.warehouse.summary import partition_by_student, credit_weighted_sum

TERM_GPA = "gpa_hoc_ky"

# Term GPA thresholds below which a student is at the danger or critical warning level.
DANGER_GPA = Decimal("1.5")
CRITICAL_GPA = Decimal("1.0")

# Lower bound for the running GPA, and the thresholds for dismissal, review and graduation.
LOWEST_GPA, DISMISSAL_GPA, REVIEW_GPA, GRADUATION_GPA = map(
    Decimal, ("0.1", "0.5", "1.5", "2.2")
)

# Trend labels for the warning count: first term, decreased, increased, unchanged.
NO_TREND = "N/A (kỳ đầu)"
IMPROVING = "Cải thiện"
WORSENING = "Xấu hơn"
UNCHANGED = "Không đổi"

# Outcome labels for warned students. A student with no grades in the next term is labelled by current status.
NO_NEXT_TERM = "N/A (chưa có kỳ sau)"
NO_NEXT_GRADES = "Không có điểm kỳ sau"
CLEARED = "Thoát cảnh báo"
BETTER = "Có tiến bộ (vẫn CB)"
WORSE = "Tệ đi"
ABSENCE_LABELS = {
    DROPPED_OUT: "Đã thôi học",
    ON_LEAVE: "Bảo lưu",
    GRADUATED: "Đã tốt nghiệp",
}


def term_gpa(grades: DataFrame) -> DataFrame:
    """Compute GPA, credits and course counts per student and term from marked, credit-bearing attempts."""
    return (
        partition_by_student(grades.filter(isnotnull(TOTAL) & (col(CREDITS) > 0)))
        .groupBy(STUDENT, TERM)
        .agg(
            rounded_ratio(credit_weighted_sum(POINTS), F.sum(CREDITS), 3, 2).alias(
                TERM_GPA
            ),
            F.sum(CREDITS).alias("tin_chi"),
            count("*").alias("so_mon"),
            count_if(PASSED).alias("so_mon_dat"),
            count_if(~col(PASSED)).alias("so_mon_rot"),
            F.max("regular_no").alias("regular_no"),
        )
    )


def compute_regular_term_gpa(star: Star) -> DataFrame:
    """Apply `term_gpa` to regular terms and add `next_gpa` for the calendar's next regular term, if any.

    Using `lead` over each student's few terms avoids a self-join and its shuffle.
    """
    window = Window.partitionBy(STUDENT).orderBy("regular_no")
    is_consecutive = lead("regular_no").over(window) == col("regular_no") + 1
    term_gpas = term_gpa(star.grades.filter(isnotnull("regular_no")))
    return term_gpas.withColumn(
        "next_gpa", when(is_consecutive, lead(TERM_GPA).over(window))
    )


def warning_trend(star: Star) -> DataFrame:
    """Count students below the warning thresholds in each regular term and compare with the previous term.

    Only students with a valid status value are counted. The unpartitioned window runs over just one row per term.
    """
    gpa = col(TERM_GPA)
    warned_count = count_if(is_below_warning_gpa(TERM_GPA))
    valid_students = star.students.filter(col(STATUS).isin(*STUDY_STATUSES)).select(
        STUDENT
    )
    term_stats = (
        compute_regular_term_gpa(star)
        .join(valid_students, STUDENT)
        .groupBy(TERM)
        .agg(
            count("*").alias("tong_sv_co_diem"),
            warned_count.alias("sv_canh_bao_hk"),
            count_if(gpa < DANGER_GPA).alias("sv_nguy_hiem_hk"),
            count_if(gpa < CRITICAL_GPA).alias("sv_boc_thoi_hoc_hk"),
            rounded_mean(gpa, 3).alias("gpa_trung_binh_hk"),
            percentage(warned_count, count("*"), 4, 1).alias("pct_canh_bao"),
        )
    )
    window = Window.orderBy(asc_nulls_last("ngay_bat_dau"), TERM)
    previous_warned_count = lag("sv_canh_bao_hk").over(window)
    change = col("sv_canh_bao_hk") - previous_warned_count
    trend = (
        when(change < 0, IMPROVING)
        .when(change > 0, WORSENING)
        .when(change == 0, UNCHANGED)
    )
    return (
        star.calendar.select(TERM, "nam_hoc", "hoc_ky", "ngay_bat_dau")
        .join(term_stats, TERM)
        .withColumns(
            {
                "sv_canh_bao_ky_truoc": previous_warned_count,
                "pct_canh_bao_ky_truoc": lag("pct_canh_bao").over(window),
                "thay_doi_so_sv": change,
                "xu_huong": trend.otherwise(NO_TREND),
            }
        )
    )


def warned_follow_up(star: Star) -> DataFrame:
    """Return each regular-term warning with the student's outcome in the next regular term."""
    gpa, next_gpa = col(TERM_GPA), col("next_gpa")
    outcome = (
        when(isnull("next_regular"), NO_NEXT_TERM)
        .when(
            next_gpa.isNull(),
            coalesce(translate_value(STATUS, ABSENCE_LABELS), lit(NO_NEXT_GRADES)),
        )
        .when(~is_below_warning_gpa(next_gpa), CLEARED)
        .when(next_gpa > gpa, BETTER)
        .when(next_gpa < gpa, WORSE)
        .otherwise(UNCHANGED)
    )
    student_cols = ["ho_ten", MAJOR, "ten_nganh", COHORT, STATUS]
    return (
        compute_regular_term_gpa(star)
        .filter(is_below_warning_gpa(gpa))
        .join(star.students_with_major.select(STUDENT, *student_cols), STUDENT)
        .join(star.calendar.select(TERM, "ngay_bat_dau", "next_regular"), TERM)
        .select(
            STUDENT,
            col(TERM).alias("ky_canh_bao"),
            col("ngay_bat_dau").alias("ngay_ky_canh_bao"),
            *student_cols,
            gpa.alias("gpa_ky_canh_bao"),
            col("tin_chi").alias("tc_ky_canh_bao"),
            col("so_mon_rot").alias("mon_rot_ky_canh_bao"),
            col("next_regular").alias("ky_sau"),
            next_gpa.alias("gpa_ky_sau"),
            (next_gpa - gpa).cast("decimal(3,2)").alias("delta_gpa"),
            outcome.alias("ket_qua_ca_nhan"),
        )
    )


def running_standing(star: Star) -> DataFrame:
    """Compute each student's cumulative GPA and academic standing after every regular term.

    Unlike the warehouse summary, this counts every attempt, so retakes do not retroactively change a standing.
    Students are never dismissed or placed under review based on their first term alone.
    """
    window = Window.partitionBy(STUDENT).orderBy("regular_no")

    def cumulative_sum(col_name: str) -> Column:
        return F.sum(col_name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def compute_clamped_gpa(points: Column | str, credits: Column | str) -> Column:
        return greatest(rounded_ratio(points, credits, 5, 4), lit(LOWEST_GPA))

    cumulative_gpa = col("cumulative_gpa")
    standing = (
        when((col("term_no") == 1) | (cumulative_gpa >= REVIEW_GPA), "good")
        .when(cumulative_gpa < DISMISSAL_GPA, "dismissed")
        .otherwise("review")
    )
    return (
        partition_by_student(star.grades.filter(isnotnull("regular_no")))
        .groupBy(STUDENT, TERM, "regular_no")
        .agg(
            or_zero(credit_weighted_sum(POINTS)).alias("points"),
            sum_where(isnotnull(TOTAL), CREDITS).alias("graded"),
            sum_where(col(PASSED), CREDITS).alias("passed"),
        )
        .select(
            STUDENT,
            TERM,
            row_number().over(window).alias("term_no"),
            compute_clamped_gpa("points", "graded").alias("gpa_in_term"),
            compute_clamped_gpa(
                cumulative_sum("points"), cumulative_sum("graded")
            ).alias("cumulative_gpa"),
            cumulative_sum("passed").alias("passed_credits"),
        )
        .withColumns(
            {"standing": standing, "may_graduate": cumulative_gpa >= GRADUATION_GPA}
        )
    )
