"""Tests for column functions on boundary values and synthetic malformed input."""

import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit, struct

from gradehouse.functions import dates, numbers, scales, statuses, terms, text
from gradehouse.names import COMPONENTS
from tests.support import apply_column_function, create_df, settings


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"\t a b\xa0　\n": "a b", "​a": "​a", " ": "", None: None}
    assert apply_column_function(spark, text.trim, expected) == expected


def test_blank_text_becomes_null_and_other_text_keeps_its_padding(spark):
    expected = {"": None, "\xa0\t": None, None: None, " a ": " a "}
    assert apply_column_function(spark, text.blank_to_null, expected) == expected
    assert apply_column_function(spark, text.is_blank, expected) == {
        raw: result is None for raw, result in expected.items()
    }


def test_placeholder_strings_become_null(spark):
    expected = {" NaN ": None, "None": None, "": None, " nanny ": "nanny"}
    assert apply_column_function(spark, text.stated, expected) == expected


def test_ids_are_trimmed_and_upper_cased(spark):
    expected = {
        "B21X": "B21X",
        " b21x\t": "B21X",
        "B21X\n": "B21X",
        "đ1": "Đ1",
        "": "",
        None: None,
    }
    assert apply_column_function(spark, text.clean_id, expected) == expected


def test_full_name_is_null_if_any_part_is_null(spark):
    people_df = create_df(
        spark, "ho string, ten string", (" Lê  Thị ", "Hoa\xa0"), ("Lê", None)
    )
    assert [name for (name,) in people_df.select(text.full_name()).collect()] == [
        "Lê  Thị Hoa",
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_plain_decimals_are_parsed_as_numbers(spark, ansi):
    valid = {
        " 7.5\t": 7.5,
        "+8": 8.0,
        "-0.9": -0.9,
        "0000000000000012": 12.0,
        "999999999999.5": 999999999999.5,
    }
    invalid = dict.fromkeys(
        ["7,5", "1.500.000", "1e3", ".5", "5.", "NaN", "٣", "", "1000000000000", None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply_column_function(spark, numbers.number, valid | invalid)
            == valid | invalid
        )
        expected_integers = {
            raw: int(number) for raw, number in valid.items()
        } | invalid
        assert (
            apply_column_function(spark, numbers.whole_number, expected_integers)
            == expected_integers
        )


def test_ratios_round_half_up_exactly(spark):
    pairs = [
        (1, 8),
        (-1, 8),
        (201, 200),
        (2, 3),
        (1_004_999_999_999_999, 10**15),
        (5, 0),
    ]
    ratios = (
        create_df(spark, "a bigint, b bigint", *pairs)
        .select(numbers.rounded_ratio("a", "b", 5, 2))
        .collect()
    )
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) if b else None
        for a, b in pairs
    ]
    assert [ratio for (ratio,) in ratios] == expected


def test_weighted_sum_is_exact_for_every_two_decimal_score(spark):
    scores = spark.range(-9999, 10000).selectExpr(
        "CAST(id * 0.01 AS decimal(4,2)) AS score", "2147483647 AS weight"
    )
    sums = scores.groupBy("score").agg(
        numbers.weighted_score_sum("score", "weight").alias("total")
    )
    assert sums.filter("total != score * 2147483647").isEmpty()


def test_date_must_be_valid_and_match_format_exactly(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00:00",
        "0000-01-01",
        "09/02/2024",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert apply_column_function(spark, dates.day_in_form, expected) == expected


def test_slash_separated_dates_are_parsed_day_first_if_possible(spark):
    expected = {
        "2024.03.04": (date(2024, 3, 4), False),
        "04-03-2024": (date(2024, 3, 4), False),
        "04/03/2024": (date(2024, 3, 4), True),
        "03/25/2024": (date(2024, 3, 25), False),
        "03/03/2024": (date(2024, 3, 3), False),
        "2024x03x04": (None, False),
    }
    actual = apply_column_function(
        spark,
        lambda col: struct(
            dates.parse_date_any_format(col), dates.is_ambiguous_date(col)
        ),
        expected,
    )
    assert actual == expected


def test_term_codes_are_cleaned_and_repaired(spark):
    codes = [" hk1_2024_25 ", "Ky1-2024-25", "HK1/2024/25"]
    assert list(apply_column_function(spark, terms.clean_term, codes).values()) == [
        "HK1-2024-25",
        "KY1-2024-25",
        "HK1/2024/25",
    ]
    assert set(apply_column_function(spark, terms.repaired_term, codes).values()) == {
        "HK1-2024-25"
    }


def test_letter_grade_points_and_pass_flag_are_derived_from_total(spark):
    expected = {
        10.01: ("F", 0, True),
        10: ("A+", 4, True),
        9.5: ("A+", 4, True),
        9.49: ("A", Decimal("3.7"), True),
        8.49: ("B+", 3.5, True),
        7: ("B", 3, True),
        6.5: ("C+", 2.5, True),
        5.5: ("C", 2, True),
        5.49: ("D+", 1.5, True),
        4: ("D", 1, True),
        3.99: ("F", 0, False),
        -1: ("F", 0, False),
        None: (None, None, False),
    }

    def derive_grade(total):
        return struct(
            scales.to_letter_grade(total),
            scales.grade_points(total),
            scales.has_passed(total),
        )

    assert (
        apply_column_function(spark, derive_grade, expected, "decimal(4,2)") == expected
    )


def test_weighted_total_rounds_half_to_even(spark):
    schema = ", ".join(f"{name} decimal(4,2)" for name in COMPONENTS)
    grades_df = create_df(
        spark, schema, (5.05, 5, 5, 5), (5.15, 5, 5, 5), (10, 8, 6, 4), (5, 5, None, 5)
    )
    totals = [
        str(total) for (total,) in grades_df.select(scales.weighted_total()).collect()
    ]
    assert totals == ["5.00", "5.02", "5.40", "None"]


def test_conduct_scales_differ_for_extreme_scores(spark):
    expected = {
        101: ("Yếu", "Xuất sắc"),
        100: ("Xuất sắc", "Xuất sắc"),
        89.5: ("Tốt", "Tốt"),
        65: ("Khá", "Khá"),
        50: ("Trung bình", "Trung bình"),
        35: ("Yếu", "Yếu"),
        34: ("Yếu", "Kém"),
        None: (None, None),
    }

    def derive_labels(score):
        return struct(scales.conduct_label(score), scales.office_conduct_label(score))

    assert apply_column_function(spark, derive_labels, expected, "double") == expected


def test_debt_raises_risk_only_for_students_on_academic_warning(spark):
    expected = {
        0.99: ("Rất cao", "Rất cao"),
        1.0: ("Cao", "Cao"),
        1.5: ("Trung bình", "Cao"),
        1.99: ("Trung bình", "Cao"),
        2.0: ("Thấp", "Thấp"),
    }

    def derive_risk_without_and_with_debt(gpa):
        return struct(
            scales.risk_level(gpa, lit(False)), scales.risk_level(gpa, lit(True))
        )

    assert (
        apply_column_function(
            spark, derive_risk_without_and_with_debt, expected, "decimal(3,2)"
        )
        == expected
    )


def test_status_variants_map_to_canonical_values(spark):
    decomposed = {
        unicodedata.normalize("NFD", status).upper(): status
        for status in statuses.STUDY_STATUSES
    }
    partly_composed = {"Tốt nghiệp": statuses.GRADUATED}
    study = {
        **decomposed,
        **partly_composed,
        " DANG_HOC ": statuses.STUDYING,
        "expelled": None,
        None: None,
    }
    assert apply_column_function(spark, statuses.canonical_study_status, study) == study

    enrolment = {
        "Withdrawn": statuses.WITHDRAWN,
        "DA DANG KY": statuses.ENROLLED,
        None: statuses.ENROLLED,
        "": None,
    }
    assert (
        apply_column_function(spark, statuses.canonical_enrolment_status, enrolment)
        == enrolment
    )
