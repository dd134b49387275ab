"""Results by course, term, instructor and major. All marked attempts are counted, including retakes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    equal_null,
    get,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from gradehouse.functions.columns import null_to_false
from gradehouse.functions.numbers import percentage, rounded_ratio, score_sum, sum_where
from gradehouse.functions.text import clean_id
from gradehouse.names import (
    COURSE,
    CREDITS,
    FACULTY,
    INSTRUCTOR,
    MAJOR,
    PASSED,
    POINTS,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.operators.joins import broadcast_if_small
from gradehouse.operators.versions import VERSION
from gradehouse.storage.scratch import materialise
from gradehouse.warehouse.star import Star
from gradehouse.warehouse.summary import partition_by_student

# 2^14 HyperLogLog registers give a standard error of 0.8% at 8 KiB per sketch.
SKETCH_PRECISION = 14


def _partial_aggregates() -> list[Column]:
    """Return additive aggregates that can be rolled up to a coarser grain."""
    return [
        count("*").alias("attempts"),
        score_sum(TOTAL).alias("score"),
        count_if(PASSED).alias("passes"),
    ]


def _aggregate_results(marked_grades: DataFrame, group_col: str) -> DataFrame:
    """Compute attempt and student counts, mean scores and pass rate per group.

    Pre-aggregating by student replaces a distinct count with a plain count and avoids skew from courses
    that every student takes.
    """
    attempts = F.sum("attempts")
    passes = F.sum("passes")
    return (
        partition_by_student(marked_grades)
        .groupBy(STUDENT, group_col)
        .agg(*_partial_aggregates(), score_sum(POINTS).alias("points"))
        .groupBy(group_col)
        .agg(
            attempts.alias("tong_luot_hoc"),
            count("*").alias("tong_sinh_vien"),
            rounded_ratio(F.sum("score"), attempts, 4, 2).alias("diem_trung_binh"),
            rounded_ratio(F.sum("points"), attempts, 3, 2).alias("gpa_trung_binh"),
            passes.alias("so_dat"),
            (attempts - passes).alias("so_khong_dat"),
            percentage(passes, attempts).alias("ty_le_dat_pct"),
        )
    )


def course_statistics(star: Star) -> DataFrame:
    """Compute attempt and student counts, mean scores and pass rate for each course with marks."""
    courses = star.courses.select(
        COURSE, "ten_mon", CREDITS, "bat_buoc", "ten_khoa", "loai_hoc_phan"
    )
    return broadcast_if_small(courses).join(
        _aggregate_results(star.marked_grades, COURSE), COURSE
    )


def term_performance(star: Star) -> DataFrame:
    """Compute student and attempt counts, mean scores and pass rate for each term with marks, ordered by start date."""
    return (
        _aggregate_results(star.marked_grades, TERM)
        .withColumnsRenamed({"so_dat": "tong_dat", "so_khong_dat": "tong_khong_dat"})
        .join(star.calendar, TERM)
        .select(
            TERM,
            "nam_hoc",
            "hoc_ky",
            "ngay_bat_dau",
            "tong_sinh_vien",
            "tong_luot_hoc",
            "diem_trung_binh",
            "gpa_trung_binh",
            "tong_dat",
            "tong_khong_dat",
            "ty_le_dat_pct",
        )
        .orderBy(asc_nulls_last("ngay_bat_dau"), TERM)
    )


def count_subject_failures(star: Star) -> DataFrame:
    """Count attempts and failures per subject name, grouping courses with the same name together."""
    return (
        star.marked_grades.join(
            broadcast_if_small(star.courses.select(COURSE, "ten_mon")), COURSE
        )
        .groupBy("ten_mon")
        .agg(count("*").alias("attempts"), count_if(~col(PASSED)).alias("failures"))
    )


def hardest_courses(star: Star, top_n: int = 5, min_attempts: int = 20) -> DataFrame:
    """Return the `top_n` subjects by failure rate, excluding those with too few attempts for a reliable rate."""
    sort_keys = (desc("ty_le_rot"), asc("ten_mon"))
    return (
        count_subject_failures(star)
        .filter(col("attempts") >= min_attempts)
        .withColumn("ty_le_rot", percentage("failures", "attempts", 4, 1))
        .orderBy(*sort_keys)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("place"),
            "ten_mon",
            "attempts",
            "ty_le_rot",
        )
    )


def _mean_and_pass_rate() -> list[Column]:
    attempts = F.sum("attempts")
    return [
        rounded_ratio(F.sum("score"), attempts, 4, 2).alias("mean_score"),
        percentage(F.sum("passes"), attempts).alias("pass_pct"),
    ]


def instructor_results(star: Star) -> DataFrame:
    """Compute each instructor's load and results per term, with the mean across all classes of the same courses.

    Grades are aggregated to one row per class in a single pass. Flagging each student's first course with an
    instructor lets the distinct student count be computed as a sum over those classes.
    """
    is_first_course = (
        row_number().over(Window.partitionBy(STUDENT, TERM, INSTRUCTOR).orderBy(COURSE))
        == 1
    )
    class_stats = materialise(
        star.marked_grades.withColumn("is_first", is_first_course)
        .groupBy(INSTRUCTOR, COURSE, TERM)
        .agg(*_partial_aggregates(), count_if("is_first").alias("students")),
        "classes",
    )
    course_mean = (F.sum("score").cast("double") / F.sum("attempts")).alias(
        "course_mean"
    )
    course_means = materialise(
        class_stats.groupBy(COURSE, TERM).agg(course_mean), "course-means"
    )
    return (
        class_stats.join(course_means, [COURSE, TERM])
        .join(star.instructors.select(INSTRUCTOR), INSTRUCTOR)
        .groupBy(INSTRUCTOR, TERM)
        .agg(
            F.sum("attempts").alias("attempts"),
            count("*").alias("courses"),
            F.sum("students").alias("students"),
            *_mean_and_pass_rate(),
            (F.sum(col("course_mean") * col("attempts")) / F.sum("attempts")).alias(
                "expected_score"
            ),
        )
    )


def results_rollup(star: Star) -> DataFrame:
    """Roll up results by faculty, major and term, with major and faculty subtotals and a grand total.

    Each student has one major, so counting them only in their first term makes distinct counts additive.
    The rollup then runs over a few hundred pre-aggregated rows instead of expanding every grade into four.
    """
    additive_cols = ("attempts", "score", "passes", "failed_credits")
    term_stats = (
        partition_by_student(star.marked_grades)
        .groupBy(STUDENT, TERM)
        .agg(
            *_partial_aggregates(),
            sum_where(~col(PASSED), CREDITS).alias("failed_credits"),
        )
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy(STUDENT).orderBy(TERM)) == 1,
        )
        .join(star.students_with_major.select(STUDENT, FACULTY, MAJOR), STUDENT)
        .groupBy(FACULTY, MAJOR, TERM)
        .agg(
            *[F.sum(col_name).alias(col_name) for col_name in additive_cols],
            count("*").alias("present"),
            count_if("is_first").alias("first_seen"),
        )
    )
    level = (
        when(grouping(FACULTY) == 1, "all")
        .when(grouping(MAJOR) == 1, "faculty")
        .when(grouping(TERM) == 1, "major")
        .otherwise("term")
    )
    rollup = term_stats.rollup(FACULTY, MAJOR, TERM).agg(
        F.sum("attempts").alias("attempts"),
        when(grouping(TERM) == 0, F.sum("present"))
        .otherwise(F.sum("first_seen"))
        .alias("students"),
        F.sum("failed_credits").alias("failed_credits"),
        *_mean_and_pass_rate(),
        level.alias("level"),
    )
    return rollup.select("level", *rollup.columns[:-1])


def results_by_major_as_of(star: Star, history: DataFrame) -> DataFrame:
    """Aggregate results by term and each student's major at term end, using a point-in-time join to `history`.

    Terms before a student's first version use that version. Students with no history use their current major.
    """
    term_end = col("ngay_ket_thuc").cast("string")
    versions = history.select(
        col(STUDENT).alias("versioned"), VERSION, "from_run", "to_run", MAJOR
    )
    as_of_condition = (
        (col(STUDENT) == col("versioned"))
        & ((col(VERSION) == 1) | (col("from_run") < term_end))
        & ~null_to_false(col("to_run") < term_end)
    )
    return (
        partition_by_student(star.marked_grades)
        .groupBy(STUDENT, TERM)
        .agg(*_partial_aggregates())
        .join(star.calendar.select(TERM, "ngay_ket_thuc"), TERM)
        .join(star.students.select(STUDENT, col(MAJOR).alias("major_today")), STUDENT)
        .join(versions, as_of_condition, "left")
        .withColumn(
            MAJOR, when(isnull(VERSION), col("major_today")).otherwise(col(MAJOR))
        )
        .groupBy(TERM, MAJOR)
        .agg(
            F.sum("attempts").alias("attempts"),
            count("*").alias("students"),
            F.sum("passes").alias("passes"),
            count_if(~equal_null(MAJOR, "major_today")).alias("moved_since"),
        )
    )


def score_percentiles(
    star: Star, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute total score percentiles per course to detect harsh or lenient marking.

    Totals have two decimal places, so each course's histogram has at most about 1,000 bins regardless of
    enrolment. It is as compact and mergeable as a quantile sketch, but exact.
    """
    window = Window.partitionBy(COURSE)
    conditions = {
        pct: col("so_far") * 100 >= col("attempts") * pct for pct in percentiles
    }
    return (
        star.marked_grades.groupBy(COURSE, TOTAL)
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(window.orderBy(TOTAL)),
                "attempts": F.sum("count").over(window),
            }
        )
        .groupBy(COURSE, "attempts")
        .agg(
            *[
                F.min(when(condition, col(TOTAL))).alias(f"p{pct}")
                for pct, condition in conditions.items()
            ]
        )
    )


def estimate_student_headcounts(enrolments: DataFrame) -> DataFrame:
    """Estimate distinct students per course and term from raw enrolments, with subtotals for each and a grand total.

    Only one HyperLogLog sketch per course and term is shuffled; coarser levels are unions of those sketches.
    """
    sketches = (
        enrolments.select(clean_id(STUDENT).alias(STUDENT), COURSE, TERM)
        .filter((col(STUDENT) != "") & isnotnull(COURSE) & isnotnull(TERM))
        .groupBy(COURSE, TERM)
        .agg(
            count("*").alias("enrolments"),
            hll_sketch_agg(STUDENT, SKETCH_PRECISION).alias("sketch"),
        )
    )
    level = get(
        lit(["course_term", "course", "term", "all"]), grouping_id().cast("int")
    )
    return (
        sketches.cube(COURSE, TERM)
        .agg(
            level.alias("level"),
            F.sum("enrolments").alias("enrolments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("students"),
        )
        .select("level", COURSE, TERM, "enrolments", "students")
    )
