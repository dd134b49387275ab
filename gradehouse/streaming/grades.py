"""Streaming jobs that update marking metrics, overdue grades and academic warnings as grades are entered."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    to_date,
    trunc,
    when,
)

from gradehouse.functions.numbers import rounded_ratio, score_sum
from gradehouse.functions.scales import PASS_MARK, is_below_warning_gpa
from gradehouse.functions.statuses import WITHDRAWN
from gradehouse.names import COURSE, ENROLMENT, GPA, INSTRUCTOR, STUDENT, TERM, TOTAL
from gradehouse.operators.joins import (
    broadcast_if_small,
    materialise_join_side,
    filter_by_keys,
)
from gradehouse.operators.sizing import materialise_with_sized_partitions
from gradehouse.sources import schemas
from gradehouse.storage.scratch import materialise
from gradehouse.storage.table import Table
from gradehouse.streaming.runtime import KeyedTable, StreamJob, has_batch
from gradehouse.warehouse.model import GRADE_FACT, compute_bucket_count
from gradehouse.warehouse.star import SourceStar
from gradehouse.warehouse.summary import best_attempt_totals

# Grades are due this many days after the end of a term.
MARKING_DAYS = 21


def _filter_enrolments_for_grades(
    grades: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Filter enrolments to those referenced by a batch of grades, to avoid shuffling the rest."""
    return filter_by_keys(
        enrolments,
        materialise_join_side(grades.select(ENROLMENT).distinct(), "enrolments"),
    )


class WeeklyMarkingStream(StreamJob):
    """Aggregate the grade count, failure count and mean total score per course and marking week.

    The running totals are the only state. Each update is committed atomically with its batch id, giving
    exactly-once semantics. Grades are pre-aggregated per enrolment before the join to mitigate hot-key skew.
    """

    inputs = (schemas.GRADES,)

    def open_tables(self, spark: SparkSession, path: str) -> None:
        schema = """
            ma_hoc_phan string, week_start date, marks bigint, failures bigint, scored bigint, score decimal(18,2)"""
        self.sums = Table(spark, f"{path}/weekly_marking", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self.sums, batch_id):
            return
        enrolments = _filter_enrolments_for_grades(
            batch_df, self.registrar[schemas.ENROLMENTS]
        )
        batch_totals = (
            batch_df.filter(isnotnull("ngay_cham"))
            .groupBy(ENROLMENT, trunc(to_date("ngay_cham"), "week").alias("week_start"))
            .agg(
                count("*").alias("marks"),
                count_if(col(TOTAL) < PASS_MARK).alias("failures"),
                count(TOTAL).alias("scored"),
                score_sum(TOTAL).alias("score"),
            )
            .join(enrolments.select(ENROLMENT, COURSE).dropna(), ENROLMENT)
            .drop(ENROLMENT)
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("marks", "failures", "scored", "score")
        ]
        by_course_week = batch_totals.unionByName(self.sums.read()).groupBy(
            COURSE, "week_start"
        )
        self.sums.replace(by_course_week.agg(*sum_exprs), batch_id=batch_id)

    def result(self) -> DataFrame:
        return (
            self.sums.read()
            .withColumn("mean_score", rounded_ratio("score", "scored", 4, 2))
            .drop("scored", "score")
        )


class OverdueGradesStream(StreamJob):
    """Track enrolments with late or missing grades, using the enrolment and grade streams.

    A stream-stream outer join would require a watermark and drop late-arriving grades. Instead, the streams
    are unioned and aggregated per enrolment, so either side may arrive first. The state is one small row per
    enrolment, stored on disk.
    """

    inputs = (schemas.ENROLMENTS, schemas.GRADES)

    def open_tables(self, spark: SparkSession, path: str) -> None:
        self.term_ends = broadcast_if_small(
            self.registrar[schemas.TERMS].select(TERM, "ngay_ket_thuc").dropna()
        )
        self.watched = KeyedTable(
            spark,
            f"{path}/unmarked_or_late",
            "ma_dang_ky bigint, ma_hoc_ky string, ma_giang_vien string, ngay_ket_thuc date, marked_on date",
            [ENROLMENT],
            listed=f"marked_on IS NULL OR datediff(marked_on, ngay_ket_thuc) > {MARKING_DAYS}",
        )

    def changes(self, *streams: DataFrame) -> DataFrame:
        enrolments, grades = streams
        active_enrolments = (
            enrolments.filter(~col("trang_thai").eqNullSafe(WITHDRAWN))
            .join(self.term_ends, TERM)
            .select(ENROLMENT, TERM, INSTRUCTOR, "ngay_ket_thuc")
        )
        marking_dates = grades.select(
            ENROLMENT, to_date("ngay_cham").alias("marked_on")
        ).dropna()
        attribute_exprs = [
            F.max(name).alias(name) for name in (TERM, INSTRUCTOR, "ngay_ket_thuc")
        ]
        events = active_enrolments.unionByName(marking_dates, allowMissingColumns=True)
        return events.groupBy(ENROLMENT).agg(
            *attribute_exprs, F.min("marked_on").alias("marked_on")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.watched.upsert(batch_df.filter(isnotnull(TERM)), batch_id)

    def result(self, today: date | None = None) -> DataFrame:
        """Return overdue enrolments as of `today`. An unmarked enrolment can become overdue without new input."""
        end_date = coalesce("marked_on", lit(today or date.today()))
        overdue = (
            self.watched.read()
            .select(
                ENROLMENT,
                TERM,
                INSTRUCTOR,
                "marked_on",
                datediff(end_date, "ngay_ket_thuc").alias("days_waited"),
                when(isnull("marked_on"), "missing").otherwise("late").alias("state"),
            )
            .filter(col("days_waited") > MARKING_DAYS)
        )
        return materialise_with_sized_partitions(
            overdue, self.watched.table.read(), "overdue"
        )


class WarningStream(StreamJob):
    """Recompute cumulative GPA and academic warning status for the students affected by each batch.

    All attempts are stored, not just the best per course, because a correction may lower or null an earlier grade.
    Attempts are bucketed by student, so only those in the incoming batch are shuffled.
    """

    inputs = (schemas.GRADES,)

    def open_tables(self, spark: SparkSession, path: str) -> None:
        attempts_schema = """
            ma_sinh_vien string, ma_hoc_phan string, ma_hoc_ky string, code_no int, ma_diem bigint, so_tin_chi int,
            diem_tong_ket decimal(4,2), diem_he_4 decimal(3,2), dat_mon boolean, hoc_lai boolean"""
        standings_schema = """
            ma_sinh_vien string, graded_credits bigint, gpa_he_4 decimal(3,2), canh_bao_hoc_vu boolean,
            graded boolean"""
        get_bucket_count = cache(
            lambda: self.chosen_buckets
            or compute_bucket_count(self.registrar[schemas.STUDENTS].count())
        )
        self.attempts = KeyedTable(
            spark,
            f"{path}/attempts",
            attempts_schema,
            GRADE_FACT.grain,
            ["ma_diem"],
            buckets=get_bucket_count,
            clustered=True,
        )
        self.standings = KeyedTable(
            spark, f"{path}/standings", standings_schema, [STUDENT], listed="graded"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        enrolments = self.registrar[schemas.ENROLMENTS].select(
            ENROLMENT, *GRADE_FACT.grain
        )
        enrolments = materialise(
            _filter_enrolments_for_grades(batch_df, enrolments), "enrolments"
        )
        enrolments = enrolments.withColumn(INSTRUCTOR, lit(None).cast("string"))
        student_ids = materialise_join_side(
            enrolments.select(STUDENT).distinct(), "students"
        )
        students = filter_by_keys(self.registrar[schemas.STUDENTS], student_ids)
        batch_sources = {
            schemas.GRADES: batch_df,
            schemas.ENROLMENTS: enrolments,
            schemas.STUDENTS: students,
        }
        star = SourceStar(
            self.registrar.replacing(batch_sources), self.attempts.table.buckets()
        )
        self.attempts.upsert(star.grades, batch_id)
        totals = best_attempt_totals(self.attempts.read(only=student_ids)).fillna(
            0, [GPA]
        )
        has_grades = col("so_mon_dat") + col("so_mon_khong_dat") > 0
        self.standings.upsert(
            totals.withColumns(
                {"canh_bao_hoc_vu": is_below_warning_gpa(GPA), "graded": has_grades}
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.standings.read().drop("graded")
