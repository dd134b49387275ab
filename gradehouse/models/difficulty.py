"""Course difficulty estimates, adjusted for student ability."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    row_number,
    size,
    struct,
)

from gradehouse.functions.scales import MAX_SCORE
from gradehouse.names import COURSE, STUDENT, TOTAL
from gradehouse.operators.joins import broadcast_if_small
from gradehouse.storage.scratch import materialise
from gradehouse.warehouse.star import Star
from gradehouse.warehouse.summary import partition_by_student


def _estimate_course_levels(
    transcripts_df: DataFrame, previous_levels: Mapping[int, float]
) -> DataFrame:
    """Estimate course levels using student abilities derived from `previous_levels` (0 on the first pass)."""
    ability = lit(0.0)
    if previous_levels:
        levels = expr(
            f"array({', '.join(f'{previous_levels.get(index, 0.0)!r}D' for index in range(max(previous_levels) + 1))})"
        )
        expected = aggregate(
            "attempts.course_no", lit(0.0), lambda acc, index: acc + levels[index]
        )
        ability = (col("achieved") - expected) / size("attempts")
    return (
        transcripts_df.select(ability.alias("strength"), "attempts")
        .select("strength", inline("attempts"))
        .groupBy("course_no")
        .agg(
            count("*").alias("attempts"),
            avg("total").alias("raw_mean"),
            avg(col("total") - col("strength")).alias("adjusted_mean"),
        )
    )


def course_difficulty(star: Star, iterations: int = 10) -> DataFrame:
    """Fit total = course level + student ability by alternating means. A lower level means a harder course.

    Grades are aggregated once into one row per student. Each iteration is then a single scan that shuffles only
    partial sums per course. Abilities are computed within each row, and only the levels (one number per course
    in the catalogue) are collected to the driver and sent back to the executors.
    """
    course_no = (row_number().over(Window.orderBy(COURSE)) - 1).alias("course_no")
    courses_df = broadcast_if_small(star.courses.select(COURSE, course_no))
    transcripts_df = materialise(
        partition_by_student(star.grades.filter(col(TOTAL).between(0, MAX_SCORE)))
        .join(courses_df, COURSE)
        .withColumn("total", col(TOTAL).cast("double"))
        .groupBy(STUDENT)
        .agg(
            collect_list(struct("course_no", "total")).alias("attempts"),
            F.sum("total").alias("achieved"),
        )
        .drop(STUDENT),
        "transcripts",
    )
    levels_df = _estimate_course_levels(transcripts_df, {})
    for _ in range(iterations):
        levels_df = _estimate_course_levels(
            transcripts_df,
            dict(levels_df.select("course_no", "adjusted_mean").collect()),
        )
    return courses_df.join(levels_df, "course_no").drop("course_no")
