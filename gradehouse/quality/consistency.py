"""Consistency checks within and across the raw sources. Each check returns the violating rows."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from gradehouse.functions import scales
from gradehouse.functions.columns import first_match, or_zero
from gradehouse.functions.numbers import number
from gradehouse.functions.statuses import DROPPED_OUT
from gradehouse.functions.text import is_blank, trim
from gradehouse.names import (
    COMPONENTS,
    COURSE,
    ENROLMENT,
    FEED_TERM,
    INSTRUCTOR,
    LETTER,
    STATUS,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.operators.joins import materialise_join_side, union_all, anti_join
from gradehouse.sources import schemas
from gradehouse.warehouse.star import term_calendar

FEEDS = ("conduct", "finance")

# Maximum allowed difference, in VND, between the amount owed and the amount due minus the amount paid.
BALANCE_TOLERANCE = 100

_SCORES = (*COMPONENTS, TOTAL)


def feed_keys(conduct: DataFrame, finance: DataFrame) -> DataFrame:
    """Return the student and term of every record in both feeds, with `source`, `origin` and `position` for lineage."""
    return union_all(
        records.select(
            lit(feed).alias("source"),
            col(origin_col).cast("string").alias("origin"),
            col(position_col).alias("position"),
            STUDENT,
            FEED_TERM,
        )
        for feed, records, (origin_col, position_col) in zip(
            FEEDS, (conduct, finance), (schemas.CONDUCT_ORDER, schemas.FINANCE_ORDER)
        )
    )


def find_unmatched_records(
    keys: DataFrame, enrolments: DataFrame, students: DataFrame
) -> DataFrame:
    """Return the `feed_keys` rows with no enrolment for that student and term, flagging unknown students."""
    enrolled = enrolments.withColumnRenamed(TERM, FEED_TERM)
    return (
        anti_join(keys, enrolled, [STUDENT, FEED_TERM])
        .join(students.select(STUDENT, lit(True).alias("known")), STUDENT, "left")
        .select(*keys.columns, isnull("known").alias("unknown_student"))
    )


def count_records_after_dropout(
    keys: DataFrame, enrolments: DataFrame, students: DataFrame, terms: DataFrame
) -> DataFrame:
    """Count the `feed_keys` rows in regular terms after a dropped-out student's last enrolled regular term."""
    regular_terms = (
        term_calendar(terms).filter(isnotnull("regular_no")).select(TERM, "regular_no")
    )
    last_enrolled = (
        enrolments.join(regular_terms, TERM)
        .groupBy(STUDENT)
        .agg(F.max("regular_no").alias("last_no"))
    )
    dropouts = (
        students.filter(col(STATUS) == DROPPED_OUT)
        .join(last_enrolled, STUDENT, "left")
        .join(regular_terms.toDF("last_term", "last_no"), "last_no", "left")
    )
    return (
        keys.groupBy("source", STUDENT, col(FEED_TERM).alias(TERM))
        .agg(count("*").alias("records"))
        .join(regular_terms, TERM)
        .join(dropouts, STUDENT)
        .filter(col("regular_no") > or_zero("last_no"))
        .select("source", STUDENT, TERM, "last_term", "records")
    )


def reconcile_counts_by_term(keys: DataFrame) -> DataFrame:
    """Return both feeds' record counts, their difference and the duplicate student counts for each raw term code."""
    record_counts = {feed: F.sum(feed) for feed in FEEDS}
    return (
        keys.groupBy(FEED_TERM, STUDENT)
        .agg(*[count_if(col("source") == feed).alias(feed) for feed in FEEDS])
        .groupBy(FEED_TERM)
        .agg(
            *[record_counts[feed].alias(f"{feed}_records") for feed in FEEDS],
            (record_counts["conduct"] - record_counts["finance"]).alias("difference"),
            *[
                (record_counts[feed] - count_if(col(feed) > 0)).alias(f"{feed}_repeats")
                for feed in FEEDS
            ],
        )
    )


def _explode_violations(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in `rule`."""
    rule_names = [
        when(condition, rule) for rule, condition in violation_conditions.items()
    ]
    invalid_df = df.filter(coalesce(*rule_names).isNotNull())
    return invalid_df.withColumn("rule", explode(array(*rule_names))).filter(
        isnotnull("rule")
    )


def _value_for_rule(column_by_rule: Mapping[str, str]) -> Column:
    return first_match(
        (col("rule") == rule, col(column)) for rule, column in column_by_rule.items()
    )


def finance_violations(records: DataFrame) -> DataFrame:
    """Return finance records whose amounts don't balance or have the wrong sign. Unparseable amounts count as 0."""
    # Cast to decimal so floating-point error can't fail a balance that is off by exactly the tolerance.
    due, paid, owed = (
        col(name).cast("decimal(30,15)")
        for name in ("hoc_phi_phai_dong", "da_dong", "con_no")
    )
    rules = {
        "balance": (F.abs(owed - (due - paid)) > BALANCE_TOLERANCE, "con_no"),
        "negative_due": (due < 0, "hoc_phi_phai_dong"),
        "negative_paid": (paid < 0, "da_dong"),
        "empty_waiver": (
            col("duoc_mien_giam") & (col("so_tien_mien_giam") <= 0),
            "so_tien_mien_giam",
        ),
    }
    amount = _value_for_rule({rule: column for rule, (_, column) in rules.items()})
    violations = _explode_violations(
        records.fillna(0, schemas.FINANCE_AMOUNTS),
        {rule: condition for rule, (condition, _) in rules.items()},
    )
    return violations.select(
        *schemas.FINANCE_ORDER, "rule", STUDENT, FEED_TERM, amount.alias("amount")
    )


def conduct_violations(records: DataFrame) -> DataFrame:
    """Return conduct records with inconsistent score, label, scholarship or discipline fields."""
    score = col("score")
    rules = {
        "score_range": ~score.between(0, scales.MAX_CONDUCT_SCORE),
        "wrong_label": score.isNotNull()
        & ~trim("xep_loai_rl").eqNullSafe(col("expected_label")),
        "empty_scholarship": ~is_blank("loai_hoc_bong")
        & (or_zero(number("muc_tien_hb")) <= 0),
        "missing_reason": ~is_blank("hinh_thuc_ky_luat") & is_blank("ly_do_ky_luat"),
    }
    # Use explode so the score is parsed once; a plain column would be inlined into the filter and parsed on every use.
    scored = records.withColumn("score", explode(array(number("diem_ren_luyen"))))
    violations = _explode_violations(
        scored.withColumn("expected_label", scales.office_conduct_label(score)), rules
    )
    return violations.select(
        *schemas.CONDUCT_ORDER, "rule", STUDENT, FEED_TERM, "expected_label"
    )


def _grade_rules() -> dict[str, Column]:
    rules = {name: ~col(name).between(0, scales.MAX_SCORE) for name in _SCORES}
    return rules | {LETTER: ~col(LETTER).isin(*scales.LETTER_GRADES)}


def violates_grade_rule() -> Column:
    """Return a predicate matching grades with an out-of-range score or an invalid letter grade."""
    return reduce(or_, _grade_rules().values())


def explode_grade_violations(grades: DataFrame) -> DataFrame:
    """Return one row per raw grade and violated `rule`. Each rule is named after the column it checks."""
    return _explode_violations(grades, _grade_rules())


def grade_violations(grades: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Return out-of-range scores and invalid letter grades as entered, with the instructor who can correct them."""
    bad_score = _value_for_rule({name: name for name in _SCORES})
    bad_letter = _value_for_rule({LETTER: LETTER})
    violations = explode_grade_violations(grades).withColumns(
        {"bad_score": bad_score, "bad_letter": bad_letter}
    )
    violation_cols = ["ma_diem", "rule", "bad_score", "bad_letter"]
    invalid_grades = materialise_join_side(
        violations.select(ENROLMENT, *violation_cols), "offenders"
    )
    return enrolments.join(invalid_grades, ENROLMENT).select(
        *violation_cols, STUDENT, COURSE, TERM, INSTRUCTOR
    )
