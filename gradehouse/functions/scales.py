"""The university's grading, conduct and risk scales."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, col, lit, when

from gradehouse.functions.columns import as_column, first_match, translate_value
from gradehouse.names import COMPONENTS

# The weights of attendance, coursework, midterm and exam in a course's total.
COMPONENT_WEIGHTS = ("0.1", "0.1", "0.2", "0.6")

MAX_SCORE = 10
PASS_MARK = 4

# (minimum total, letter grade, grade points). Any other total is an F with 0 points.
GRADE_SCALE = (
    ("9.5", "A+", "4.0"),
    ("8.5", "A", "3.7"),
    ("8.0", "B+", "3.5"),
    ("7.0", "B", "3.0"),
    ("6.5", "C+", "2.5"),
    ("5.5", "C", "2.0"),
    ("5.0", "D+", "1.5"),
    ("4.0", "D", "1.0"),
)
LETTER_GRADES = (*(letter for _, letter, _ in GRADE_SCALE), "F")

# Minimum GPA for each academic or degree class.
ACADEMIC_CLASSES = (
    ("3.6", "Xuất sắc"),
    ("3.2", "Giỏi"),
    ("2.5", "Khá"),
    ("2.0", "Trung bình"),
)
WEAK = "Yếu"
WARNING_GPA = Decimal("2.0")
MERIT_GPA = Decimal("3.2")

# Minimum conduct score for each label. The student office's scale has one extra band at the bottom.
MAX_CONDUCT_SCORE = 100
MERIT_CONDUCT = 80
CONDUCT_LABELS = ((90, "Xuất sắc"), (80, "Tốt"), (65, "Khá"), (50, "Trung bình"))
OFFICE_CONDUCT_LABELS = (*CONDUCT_LABELS, (35, WEAK))
POOR_CONDUCT = "Kém"

# Credits required by each major's programme.
PROGRAMME_CREDITS = {"CNTT": 151, "DTVT": 153, "KETOAN": 130}

# Risk levels in ascending order.
LOW_RISK = "Thấp"
MEDIUM_RISK = "Trung bình"
HIGH_RISK = "Cao"
VERY_HIGH_RISK = "Rất cao"


def assign_band(
    value: Column | str,
    bands: Sequence[tuple[Any, Any]],
    default: Any = None,
    max_value: Any = None,
) -> Column:
    """Return the label of the first (lower bound, label) band whose bound the value meets.

    Values below every band or above `max_value` get `default`; null stays null. String bounds are exact decimals.
    """
    value = as_column(value)
    above_max_cases = [] if max_value is None else [(value > max_value, default)]
    band_cases = [
        (value >= (Decimal(bound) if isinstance(bound, str) else bound), label)
        for bound, label in bands
    ]
    return first_match([*above_max_cases, *band_cases, (value.isNotNull(), default)])


def weighted_total() -> Column:
    """Compute the weighted total of the four grade components, rounded half to even; null if any is missing."""
    weighted_scores = [
        col(name) * Decimal(weight)
        for name, weight in zip(COMPONENTS, COMPONENT_WEIGHTS)
    ]
    return bround(reduce(add, weighted_scores), 2).cast("decimal(4,2)")


def to_letter_grade(total: Column | str) -> Column:
    """Map a total to its letter grade; null for an unmarked grade."""
    return assign_band(
        total, [(bound, letter) for bound, letter, _ in GRADE_SCALE], "F", MAX_SCORE
    )


def grade_points(total: Column | str) -> Column:
    """Map a total to grade points from 0 to 4; null for an unmarked grade."""
    bands = [(bound, Decimal(points)) for bound, _, points in GRADE_SCALE]
    return assign_band(total, bands, Decimal("0.0"), MAX_SCORE).cast("decimal(3,2)")


def has_passed(total: Column | str) -> Column:
    """Check whether the total meets the pass mark; false for an unmarked grade."""
    return coalesce(as_column(total) >= PASS_MARK, lit(False))


def academic_class(gpa: Column | str) -> Column:
    """Map a GPA to its academic class, or to `WEAK` if it is below every band."""
    return assign_band(gpa, ACADEMIC_CLASSES, WEAK)


def degree_class(gpa: Column | str) -> Column:
    """Classify like `academic_class`, but return null if the GPA is too low for a degree."""
    return assign_band(gpa, ACADEMIC_CLASSES)


def downgrade_degree_class(class_label: Column | str) -> Column:
    """Return the next lower degree class. The lowest class is unchanged."""
    labels = [label for _, label in ACADEMIC_CLASSES]
    return translate_value(class_label, dict(zip(labels, [*labels[1:], labels[-1]])))


def is_below_warning_gpa(gpa: Column | str) -> Column:
    """Check whether the GPA is below the academic warning threshold."""
    return as_column(gpa) < WARNING_GPA


def risk_level(gpa: Column | str, in_debt: Column | str) -> Column:
    """Classify how urgently a student needs support. Debt raises the level only below the warning GPA."""
    gpa = as_column(gpa)
    return (
        when(gpa < 1, VERY_HIGH_RISK)
        .when(
            (gpa < Decimal("1.5")) | (is_below_warning_gpa(gpa) & as_column(in_debt)),
            HIGH_RISK,
        )
        .when(is_below_warning_gpa(gpa), MEDIUM_RISK)
        .otherwise(LOW_RISK)
    )


def conduct_label(score: Column | str) -> Column:
    """Map a conduct score to the five-band scale the warehouse uses to fill in missing labels."""
    return assign_band(score, CONDUCT_LABELS, WEAK, MAX_CONDUCT_SCORE)


def office_conduct_label(score: Column | str) -> Column:
    """Map a conduct score to its expected label on the student office's six-band scale."""
    return assign_band(score, OFFICE_CONDUCT_LABELS, POOR_CONDUCT)
