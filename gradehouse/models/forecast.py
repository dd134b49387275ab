"""Markov chain forecast of how many current students will be under academic warning in future terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    bool_or,
    coalesce,
    col,
    element_at,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    try_divide,
)

from gradehouse.analytics.standing import (
    CRITICAL_GPA,
    TERM_GPA,
    compute_regular_term_gpa,
)
from gradehouse.functions.numbers import sum_where
from gradehouse.functions.scales import WARNING_GPA, assign_band
from gradehouse.names import MAJOR, STUDENT
from gradehouse.storage.scratch import materialise
from gradehouse.warehouse.star import Star

CRITICAL, WARNED, CLEAR, GONE = STATES = ("critical", "warned", "clear", "gone")


def _warning_state(gpa_col: str) -> Column:
    return coalesce(
        assign_band(gpa_col, [(WARNING_GPA, CLEAR), (CRITICAL_GPA, WARNED)], CRITICAL),
        lit(GONE),
    )


def _forecast_next_term(steps: Column, _: Column) -> Column:
    """Apply the major's transition matrix to the last state vector and append the result to `steps`."""
    current_counts = element_at(steps, -1)
    origins = range(len(STATES))
    next_counts = transform(
        "rates_into",
        lambda rates: sum(current_counts[origin] * rates[origin] for origin in origins),
    )
    return array_append(steps, next_counts)


def warning_forecast(star: Star, terms_ahead: int = 4) -> DataFrame:
    """Forecast student counts per major and state, starting from the latest graded regular term.

    Transition probabilities are estimated from consecutive regular terms. A state with no observed outgoing
    transitions is absorbing. Grades are aggregated into transition counts in one pass; later steps use only those.
    """
    transitions_df = materialise(
        compute_regular_term_gpa(star)
        .join(star.students.select(STUDENT, MAJOR), STUDENT)
        .groupBy(
            MAJOR,
            "regular_no",
            _warning_state(TERM_GPA).alias("origin"),
            _warning_state("next_gpa").alias("target"),
        )
        .count(),
        "moves",
    )
    is_latest = col("is_latest")

    def transition_probability(origin: str, target: str) -> Column:
        is_from_origin = ~is_latest & (col("origin") == origin)
        probability = try_divide(
            sum_where(is_from_origin & (col("target") == target), "count"),
            sum_where(is_from_origin, "count"),
        )
        return coalesce(probability, lit(float(origin == target)))

    majors_df = (
        transitions_df.withColumn(
            "is_latest",
            col("regular_no") == transitions_df.agg(F.max("regular_no")).scalar(),
        )
        .groupBy(MAJOR)
        .agg(
            bool_or(is_latest).alias("has_students"),
            array(
                *[
                    sum_where(is_latest & (col("origin") == state), "count")
                    for state in STATES
                ]
            ).alias("today"),
            array(
                *[
                    array(
                        *[transition_probability(origin, target) for origin in STATES]
                    )
                    for target in STATES
                ]
            ).alias("rates_into"),
        )
        .filter("has_students")
    )
    initial_steps = array("today").cast("array<array<double>>")
    steps = aggregate(
        array_repeat(lit(0), terms_ahead), initial_steps, _forecast_next_term
    )
    return majors_df.select(
        MAJOR, posexplode(steps).alias("terms_ahead", "step")
    ).select(
        MAJOR,
        "terms_ahead",
        explode(map_from_arrays(lit(list(STATES)), "step")).alias("state", "students"),
    )
