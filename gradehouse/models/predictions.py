"""Early-warning predictions for advisers: next-term academic warnings, dropout and upcoming exam scores.

To avoid data leakage, no feature uses data from after the prediction term or the student's current study status.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from gradehouse.analytics.standing import TERM_GPA, compute_regular_term_gpa
from gradehouse.functions.columns import null_to_false, or_zero
from gradehouse.functions.scales import (
    MAX_CONDUCT_SCORE,
    MAX_SCORE,
    is_below_warning_gpa,
)
from gradehouse.functions.statuses import DROPPED_OUT
from gradehouse.models.learning import (
    FEATURES,
    feature_array,
    fit_mean,
    fit_probability,
)
from gradehouse.names import (
    COHORT,
    COMPONENTS,
    COURSE,
    EXAM,
    RETAKE,
    STATUS,
    STUDENT,
    TERM,
)
from gradehouse.storage.scratch import materialise
from gradehouse.warehouse.star import Star

# Shrink each course's exam effect towards zero by adding this many pseudo-observations with no effect.
COURSE_PRIOR_ATTEMPTS = 20


def _null_if_out_of_range(col_name: str, max_value: int) -> Column:
    return when(col(col_name).between(0, max_value), col(col_name).cast("double"))


def _term_no(star: Star, term: str) -> Column:
    """Return the term's chronological sequence number, or null if it is not in the calendar."""
    return lit(star.calendar.filter(col(TERM) == term).agg(F.max("term_no")).first()[0])


def _with_conduct_and_finance(term_results_df: DataFrame, star: Star) -> DataFrame:
    conduct_df = star.conduct.select(
        STUDENT,
        TERM,
        _null_if_out_of_range("diem_rl", MAX_CONDUCT_SCORE).alias("conduct"),
    )
    finance_df = star.finance.select(STUDENT, TERM, "con_no_flag")
    return term_results_df.join(conduct_df, [STUDENT, TERM], "left").join(
        finance_df, [STUDENT, TERM], "left"
    )


def _term_features() -> dict[str, Column]:
    return {
        "term GPA": col(TERM_GPA),
        "share of courses failed": col("so_mon_rot") / col("so_mon"),
        "conduct above the middle of the usual range": col("conduct") - 75,
        "in debt": col("con_no_flag"),
    }


def predict_next_warning(star: Star, term: str) -> DataFrame:
    """Predict the probability of a next-term academic warning for each student in a regular term.

    The model is trained on earlier terms. `actual` holds the observed outcome, where available.
    """
    cumulative_window = Window.partitionBy(STUDENT).orderBy("regular_no")
    running_gpa = F.sum(col(TERM_GPA).cast("double") * col("tin_chi")).over(
        cumulative_window
    ) / F.sum("tin_chi").over(cumulative_window)
    term_no = _term_no(star, term)
    term_results_df = compute_regular_term_gpa(star).withColumn(
        "running_gpa", running_gpa
    )
    examples_df = materialise(
        _with_conduct_and_finance(term_results_df, star)
        .join(star.calendar.filter(col("term_no") <= term_no).select(TERM), TERM)
        .select(
            STUDENT,
            (col(TERM) == term).alias("is_asked"),
            is_below_warning_gpa("next_gpa").alias("actual"),
            feature_array({**_term_features(), "GPA so far": col("running_gpa")}),
        ),
        "examples",
    )
    probability = fit_probability(examples_df.filter(~col("is_asked")), col("actual"))
    return examples_df.filter("is_asked").select(
        STUDENT, "actual", probability.alias("probability")
    )


def predict_dropout(star: Star, training_cohorts: Sequence[str]) -> DataFrame:
    """Predict dropout probability for students outside `training_cohorts`, based on their first regular term."""
    is_first = row_number().over(Window.partitionBy(STUDENT).orderBy("regular_no")) == 1
    first_terms_df = (
        compute_regular_term_gpa(star)
        .withColumn("is_first", is_first)
        .filter("is_first")
    )
    students_df = star.students.select(STUDENT, COHORT, STATUS)
    examples_df = materialise(
        _with_conduct_and_finance(
            first_terms_df.join(students_df, STUDENT), star
        ).select(
            STUDENT,
            col(COHORT).isin(*training_cohorts).alias("is_older"),
            null_to_false(col(STATUS) == DROPPED_OUT).alias("actual"),
            feature_array(_term_features()),
        ),
        "examples",
    )
    probability = fit_probability(examples_df.filter("is_older"), col("actual"))
    return examples_df.filter(~col("is_older")).select(
        STUDENT, "actual", probability.alias("probability")
    )


def predict_exams(star: Star, term: str) -> DataFrame:
    """Predict the exam score for each grade record in a term, training on earlier terms.

    Features include the other three components, the student's earlier exams and the course's historical gap between
    exam and coursework scores. Missing or out-of-range scores are imputed with the mean of the available ones.
    """
    scores = {name: _null_if_out_of_range(name, MAX_SCORE) for name in COMPONENTS}
    exam = scores.pop(EXAM)
    prior_terms_window = (
        Window.partitionBy(STUDENT)
        .orderBy("term_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    valid_score_count = sum(score.isNotNull().cast("int") for score in scores.values())
    baseline = coalesce(
        try_divide(sum(map(or_zero, scores.values())), valid_score_count),
        "earlier_exams",
        lit(MAX_SCORE / 2),
    )
    features = {
        **{name: coalesce(score, "level") for name, score in scores.items()},
        "earlier exams": coalesce("earlier_exams", "level"),
        "has earlier exams": isnotnull("earlier_exams"),
        "retake": col(RETAKE),
    }
    examples_df = materialise(
        star.grades.filter(col("term_no") <= _term_no(star, term))
        .withColumn("earlier_exams", avg(exam).over(prior_terms_window))
        .withColumns({"level": baseline, "exam": exam, "is_asked": col(TERM) == term})
        .select(
            STUDENT, COURSE, EXAM, "level", "exam", "is_asked", feature_array(features)
        ),
        "examples",
    )
    residual = col("exam") - col("level")
    course_effect = (F.sum(residual) / (count(residual) + COURSE_PRIOR_ATTEMPTS)).alias(
        "course_effect"
    )
    course_effects_df = materialise(
        examples_df.filter(~col("is_asked")).groupBy(COURSE).agg(course_effect),
        "course-effects",
    )
    examples_df = examples_df.join(course_effects_df, COURSE, "left").withColumn(
        FEATURES, array_append(FEATURES, or_zero("course_effect"))
    )
    raw_prediction = fit_mean(
        examples_df.filter(~col("is_asked")), col("exam"), default=MAX_SCORE / 2
    )
    predicted = least(greatest(raw_prediction, lit(0.0)), lit(float(MAX_SCORE)))
    return examples_df.filter("is_asked").select(
        STUDENT, COURSE, col(EXAM).alias("actual"), predicted.alias("predicted")
    )
