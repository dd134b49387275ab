"""Star schema views for reports, read from the warehouse or derived on the fly from the sources."""

import logging
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    isnotnull,
    lead,
    row_number,
    when,
)

from gradehouse.functions.terms import is_summer
from gradehouse.names import (
    COHORT,
    COURSE,
    CREDITS,
    MAJOR,
    STATUS,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.operators.joins import broadcast_if_small
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources
from gradehouse.warehouse import conform, model, summary
from gradehouse.warehouse.model import Dimension, Fact, Warehouse

log = logging.getLogger(__name__)

TERM_NUMBERS = ("term_no", "regular_no", "code_no")


def term_calendar(terms: DataFrame) -> DataFrame:
    """Return the terms with sequence numbers, ready to broadcast.

    There are only three terms a year, so they are sorted in a single partition.
    `term_no` is chronological, with undated terms last. `code_no` follows the term code, which sorts differently.
    `regular_no` and `next_regular` skip summer terms and are null for them.
    """
    chronological_order = (asc_nulls_last("ngay_bat_dau"), asc(TERM))
    is_regular = ~is_summer()
    regular_window = Window.partitionBy(is_regular).orderBy(*chronological_order)
    numbered = terms.coalesce(1).withColumns(
        {
            "term_no": row_number().over(Window.orderBy(*chronological_order)),
            "code_no": row_number().over(Window.orderBy(TERM)),
            "regular_no": when(is_regular, row_number().over(regular_window)),
            "next_regular": when(is_regular, lead(TERM).over(regular_window)),
        }
    )
    return broadcast_if_small(numbered)


class Star(ABC):
    """Dimensions and facts identified by business key. Every fact row includes its term's `TERM_NUMBERS` columns."""

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return one row per current member of the dimension."""

    @abstractmethod
    def fact(self, fact: Fact) -> DataFrame:
        """Return the fact rows. Their student, course and term exist in the dimensions; their instructor may not."""

    @abstractmethod
    def with_summary(
        self, students: DataFrame, conduct: bool = False, debt: bool = False
    ) -> DataFrame:
        """Add the academic summary metrics. Conduct and debt metrics are guaranteed only when requested."""

    @cached_property
    def students(self) -> DataFrame:
        """Students with at least the registrar's source columns."""
        return self.students_with_major

    @cached_property
    def students_with_major(self) -> DataFrame:
        """Students with at least the registrar's columns, full name, major and faculty."""
        return self.students_in_full

    @cached_property
    def students_in_full(self) -> DataFrame:
        """Students with all dimension attributes, including class and adviser."""
        return self.members(model.STUDENT_DIMENSION)

    @cached_property
    def calendar(self) -> DataFrame:
        return term_calendar(self.members(model.TERM_DIMENSION))

    @cached_property
    def courses(self) -> DataFrame:
        return self.members(model.COURSE_DIMENSION)

    @cached_property
    def instructors(self) -> DataFrame:
        return self.members(model.INSTRUCTOR_DIMENSION)

    @cached_property
    def grades(self) -> DataFrame:
        return self.fact(model.GRADE_FACT)

    @cached_property
    def grades_by_student(self) -> DataFrame:
        """The grade facts, partitioned by student."""
        return summary.partition_by_student(self.grades)

    @cached_property
    def marked_grades(self) -> DataFrame:
        """The grade facts with a non-null total score."""
        return self.grades.filter(isnotnull(TOTAL))

    @cached_property
    def enrolments(self) -> DataFrame:
        return self.fact(model.ENROLMENT_FACT)

    @cached_property
    def conduct(self) -> DataFrame:
        return self.fact(model.CONDUCT_FACT)

    @cached_property
    def finance(self) -> DataFrame:
        return self.fact(model.FINANCE_FACT)

    def summarise(
        self, students: DataFrame, conduct: bool = True, debt: bool = True
    ) -> DataFrame:
        """Compute the summary metrics from the facts, excluding degree classes."""
        df = summary.with_results(students, self.grades_by_student, self.calendar)
        df = summary.with_conduct(df, self.conduct) if conduct else df
        return summary.with_debt_and_risk(df, self.finance) if debt else df

    def _in_known_terms(self, df: DataFrame) -> DataFrame:
        return df.join(self.calendar.select(TERM, *TERM_NUMBERS), TERM)


class SourceStar(Star):
    """An unmaterialised view of what a full load would write. Only the tables a report uses are computed.

    If `buckets` is set, facts are partitioned by student into that many buckets.
    """

    def __init__(self, sources: conform.Datasets, buckets: int | None = None):
        self.sources, self.buckets = sources, buckets

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "SourceStar":
        return cls(Sources.from_folder(spark, folder))

    @cached_property
    def students(self) -> DataFrame:
        return self.sources[schemas.STUDENTS]

    @cached_property
    def students_with_major(self) -> DataFrame:
        return conform.students_with_major(self.sources)

    @cached_property
    def calendar(self) -> DataFrame:
        """The term calendar with the surrogate keys an initial load would assign, in term code order."""
        return term_calendar(self.members(model.TERM_DIMENSION)).withColumn(
            model.TERM_KEY, col("code_no")
        )

    def members(self, dimension: Dimension) -> DataFrame:
        return conform.conform_table(self.sources, dimension.name)

    def fact(self, fact: Fact) -> DataFrame:
        df = self._in_known_terms(
            conform.conform_table(self.sources, fact.name, self.buckets)
        )
        if COURSE in fact.grain:
            df = df.join(
                broadcast_if_small(
                    self.sources[schemas.COURSES].select(COURSE, CREDITS)
                ),
                COURSE,
            )
        if fact == model.GRADE_FACT:
            df = conform.with_quality_points(df)
        # Join students last: rows with skewed student ids are deduplicated by now, and reports reuse this shuffle.
        return df.join(self.students.select(STUDENT), STUDENT)

    def with_summary(
        self, students: DataFrame, conduct: bool = False, debt: bool = False
    ) -> DataFrame:
        return self.summarise(students, conduct, debt)


class KeyedSourceStar(SourceStar):
    """Facts derived from the sources, restricted to the terms and current student versions in a warehouse."""

    def __init__(self, sources: conform.Datasets, warehouse: Warehouse):
        super().__init__(sources)
        self.students = self.students_with_major = self.students_in_full = (
            warehouse.members(model.STUDENT_DIMENSION)
        )
        self.calendar = term_calendar(warehouse.members(model.TERM_DIMENSION))


class StoredStar(Star):
    """A view of the stored warehouse tables, with the summary as of its last rebuild."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def members(self, dimension: Dimension) -> DataFrame:
        return self.warehouse.members(dimension)

    def fact(self, fact: Fact) -> DataFrame:
        return self._in_known_terms(self.warehouse.read(fact.name))

    def with_summary(
        self, students: DataFrame, conduct: bool = False, debt: bool = False
    ) -> DataFrame:
        return students.join(self._summary, STUDENT)

    @cached_property
    def grades_by_student(self) -> DataFrame:
        """The grade facts, which are already bucketed by student and need no repartitioning."""
        return self.grades

    @cached_property
    def _summary(self) -> DataFrame:
        return self.warehouse.read(model.SUMMARY).drop(model.STUDENT_KEY)


def rebuild_summary(warehouse: Warehouse, star: Star | None = None) -> int:
    """Overwrite the summary table with one row per current student and return the row count.

    The summary is computed from the warehouse's fact tables unless another `star` is given.
    """
    star = star or StoredStar(warehouse)
    students = star.students.select(model.STUDENT_KEY, STUDENT, MAJOR, COHORT, STATUS)
    df = summary.with_degree_classes(star.summarise(students))
    row_count = warehouse.tables[model.SUMMARY].replace(df)
    log.info("%s: %d rows", model.SUMMARY, row_count)
    return row_count
