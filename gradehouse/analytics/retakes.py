"""Course attempts, outstanding failures and retake scheduling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gradehouse.functions.columns import null_to_false
from gradehouse.functions.statuses import STUDYING
from gradehouse.functions.terms import SUMMER
from gradehouse.names import (
    COURSE,
    CREDITS,
    PASSED,
    RETAKE,
    STATUS,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.warehouse.star import Star
from gradehouse.warehouse.summary import partition_by_student

# The repeating cycle of upcoming term types, and the maximum number of queued courses considered per term.
UPCOMING_TERMS = ("HK2", SUMMER, "HK1")
SUMMER_RETAKES, REGULAR_RETAKES = 3, 2


def attempt_sequence(star: Star) -> DataFrame:
    """Number each course attempt, check the staff-entered retake flag and compute the score change."""
    window = Window.partitionBy(STUDENT, COURSE).orderBy("term_no")
    attempt_no = row_number().over(window)
    previous_total = lag(TOTAL).over(window)
    return star.grades.select(
        STUDENT,
        COURSE,
        TERM,
        attempt_no.alias("attempt_no"),
        (attempt_no > 1).alias("is_retake"),
        ((attempt_no > 1) != null_to_false(RETAKE)).alias("flag_disagrees"),
        previous_total.alias("previous_total"),
        (col(TOTAL) - previous_total).alias("gain"),
    )


def outstanding_failures(star: Star) -> DataFrame:
    """Return the courses each student failed on a first attempt and has not passed in any later term.

    A running window in descending term order determines whether each attempt is followed by a pass.
    """
    desc_window = Window.partitionBy(STUDENT, COURSE).orderBy(desc("term_no"))
    window = desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earliest_failure = F.min(
        struct("term_no", col(TERM).alias("failed_term"), CREDITS, "later_attempts")
    )
    return (
        partition_by_student(star.grades)
        .withColumns(
            {
                "cleared": bool_or(PASSED).over(window),
                "later_attempts": count("*").over(window) - 1,
            }
        )
        .filter(isnotnull(TOTAL) & ~null_to_false(RETAKE) & ~col("cleared"))
        .groupBy(STUDENT, COURSE)
        .agg(earliest_failure.alias("failure"))
        .select(STUDENT, COURSE, "failure.*")
    )


def _get_term_type(plan_term: Column) -> Column:
    return get(lit(list(UPCOMING_TERMS)), (plan_term - 1) % len(UPCOMING_TERMS))


def _plan_one_term(queue: Column, plan_term: Column) -> Column:
    """Return the queue with `plan_term` set on the courses scheduled for this term."""
    term_type = _get_term_type(plan_term)
    pending = F.filter(queue, lambda course: course["plan_term"].isNull())
    selected = when(term_type == SUMMER, F.slice(pending, 1, SUMMER_RETAKES)).otherwise(
        F.filter(
            F.slice(pending, 1, REGULAR_RETAKES),
            lambda course: course["failed_term"].startswith(term_type),
        )
    )
    scheduled = transform(
        selected, lambda course: course.withField("plan_term", plan_term)
    )
    return concat(scheduled, array_except(queue, selected))


def retake_plan(star: Star) -> DataFrame:
    """Schedule each active student's outstanding courses in upcoming terms.

    The oldest failures have priority. Summer terms offer any course; regular terms only offer courses failed
    in a term of the same type. Each course is queued once, so the queue is bounded by the catalogue size, and
    the planning horizon is long enough for the summer terms alone to drain it.
    """
    queue_entry = struct(
        "term_no", COURSE, "failed_term", lit(None).cast("int").alias("plan_term")
    )
    horizon_years = ceil(size("queue") / SUMMER_RETAKES).cast("int")
    plan_terms = sequence(lit(1), horizon_years * len(UPCOMING_TERMS))
    return (
        outstanding_failures(star)
        .join(star.students.filter(col(STATUS) == STUDYING).select(STUDENT), STUDENT)
        .groupBy(STUDENT)
        .agg(sort_array(collect_list(queue_entry)).alias("queue"))
        .select(STUDENT, inline(aggregate(plan_terms, "queue", _plan_one_term)))
        .select(
            STUDENT,
            COURSE,
            "plan_term",
            _get_term_type(col("plan_term")).alias("term_kind"),
        )
    )
