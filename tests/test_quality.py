"""Tests for quality rules, the quality gate, constraints, consistency checks and alerts, using synthetic bad data."""

import json
from datetime import date
from decimal import Decimal

import pytest

from gradehouse.analytics.queries import registrar_gpa_summary
from gradehouse.functions.statuses import DROPPED_OUT
from gradehouse.names import STUDENT, TERM
from gradehouse.quality import consistency, integrity, queries
from gradehouse.quality.rules import Rule, Suite, evaluate
from gradehouse.sources import schemas
from gradehouse.storage.table import Table
from tests.campus import AUTUMN, AUTUMN_2, SPRING, SUMMER
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    connect_duckdb,
    values,
)


def evaluate_rules(df, *rules, **numeric_defaults):
    return collect_by_key(
        evaluate(df, Suite("test", "rows", rules, numeric_defaults)),
        "rule",
        "checked",
        "unexpected",
        "success",
    )


def test_each_rule_type_counts_checked_and_unexpected_rows(spark):
    df = create_df(
        spark,
        "id string, n int",
        ("a1", 1),
        ("a1", 5),
        ("b2\n", None),
        (None, 9),
        (None, 9),
    )
    assert evaluate_rules(
        df,
        Rule("enough", "row_count", low=5),
        Rule("too many", "row_count", high=4),
        Rule("complete", "has_columns", ["id", "absent"]),
        Rule("filled", "not_null", ["id"]),
        Rule("absent", "not_null", ["absent"]),
        Rule("single", "unique", ["id"]),
        Rule("pair", "unique", ["id", "n"]),
        Rule("whole", "matches", ["id"], pattern="[a-z][0-9]"),
        Rule("part", "contains", ["id"], pattern="[0-9]"),
        Rule("listed", "one_of", ["id"], values=["a1"]),
        Rule("range", "between", ["n"], low=1, high=5),
    ) == {
        "enough": (5, 0, True),
        "too many": (5, 1, False),
        "complete": (5, 1, False),
        "filled": (5, 2, False),
        "absent": (5, 5, False),
        "single": (3, 2, False),
        "pair": (5, 2, False),
        "whole": (3, 1, False),
        "part": (3, 0, True),
        "listed": (3, 1, False),
        "range": (4, 2, False),
    }


def test_rule_passes_when_pass_rate_equals_threshold(spark):
    rules = [
        Rule(threshold, "between", ["id"], Decimal(threshold), low=7)
        for threshold in ("0.993", "0.994")
    ]
    assert evaluate_rules(spark.range(1000), *rules) == {
        "0.993": (1000, 7, True),
        "0.994": (1000, 7, False),
    }


def test_non_numeric_values_are_skipped_or_defaulted_as_configured(spark):
    df = create_df(
        spark,
        "score string, amount string",
        ("-1", "-1"),
        ("many", "many"),
        (None, None),
    )
    rules = [Rule(column, "between", [column], low=0) for column in df.columns]
    assert evaluate_rules(df, *rules, score=None, amount=0) == {
        "score": (1, 1, False),
        "amount": (3, 1, False),
    }


@pytest.mark.parametrize(
    "fields", [("sorted", ["a"]), ("not_null", ["a", "b"]), ("not_null", ["a"], 97)]
)
def test_invalid_rule_raises_value_error(fields):
    with pytest.raises(ValueError, match="rule R1"):
        Rule("R1", *fields)


def test_constraint_violation_counts_match_duckdb(spark, rough_tables):
    as_of_date = date(2019, 6, 1)
    connection = connect_duckdb(rough_tables)
    expected = []
    constraints_by_table = integrity.registrar_constraints(as_of_date)
    for table, constraints in constraints_by_table.items():
        for constraint_type, columns in constraints.listed():
            if constraint_type == integrity.UNIQUE:
                not_null_condition = " AND ".join(
                    f"{column} IS NOT NULL" for column in columns.split(", ")
                )
                violation_filter = f"WHERE {not_null_condition} QUALIFY count(*) OVER (PARTITION BY {columns}) > 1"
            elif constraint_type == integrity.REFERENCE:
                parent_table = constraints.references[columns]
                violation_filter = f"WHERE {columns} NOT IN (SELECT {constraints_by_table[parent_table].key} FROM {parent_table})"
            else:
                violation_filter = f"WHERE NOT ({constraints.row_conditions()[constraint_type, columns]})"
            expected.append(
                (
                    table,
                    constraint_type,
                    columns,
                    len(
                        connection.execute(
                            f"SELECT 1 FROM {table} {violation_filter}"
                        ).fetchall()
                    ),
                )
            )

    assert {constraint_type for _, constraint_type, _, count in expected if count} == {
        integrity.UNIQUE,
        integrity.REFERENCE,
        integrity.CHECK,
    }
    assert_same_rows(
        queries.registrar_integrity(spark, rough_tables, as_of_date)
        .drop("example")
        .collect(),
        expected,
    )


def test_age_checks_default_to_fixed_as_of_date(spark, monkeypatch):
    monkeypatch.setattr(integrity, "check_registrar", lambda sources, day: day)
    assert queries.registrar_integrity(spark, "any folder") == date(2026, 3, 16)


def test_constraint_violation_includes_example(spark):
    people_df = create_df(
        spark,
        "id int, boss int, age int",
        (1, None, 40),
        (2, 1, None),
        (2, 8, 3),
        (3, 7, 30),
    )
    constraints = integrity.Constraints(
        "id", ["age"], references={"boss": "people"}, checks={"age": "age >= 18"}
    )
    assert values(
        integrity.count_violations(
            {"people": people_df}.get, {"people": constraints}
        ).drop("table_name")
    ) == [
        ("check", "age", 1, "2"),
        ("reference", "boss", 2, "7"),
        ("required", "age", 1, "2"),
        ("required", "id", 0, None),
        ("unique", "id", 2, "2"),
    ]


def test_balance_tolerance_is_inclusive(campus):
    campus.fees(
        "at the limit", AUTUMN, hoc_phi_phai_dong=1000.1, da_dong=0.2, con_no=1099.9
    )
    campus.fees("beyond", AUTUMN, hoc_phi_phai_dong=1000, da_dong="none", con_no=1100.5)
    campus.fees(
        "several", AUTUMN, hoc_phi_phai_dong=-5, da_dong=-7, duoc_mien_giam=True
    )
    assert values(
        consistency.finance_violations(campus.sources()[schemas.FINANCE]),
        STUDENT,
        "rule",
        "amount",
    ) == [
        ("beyond", "balance", 1100.5),
        ("several", "empty_waiver", 0),
        ("several", "negative_due", -5),
        ("several", "negative_paid", -7),
    ]


def test_records_after_dropout_use_chronological_order_not_term_code(campus):
    campus.students("LEFT", "NEVER CAME", status=DROPPED_OUT)
    campus.enrol("LEFT", "any course", SPRING)
    for term in (AUTUMN, SPRING, SUMMER, AUTUMN_2, AUTUMN_2):
        campus.conduct("LEFT", term)
    campus.fees("NEVER CAME", AUTUMN)
    sources = campus.sources()
    feed_keys = consistency.feed_keys(
        sources[schemas.CONDUCT], sources[schemas.FINANCE]
    )
    tables = (
        sources[name] for name in (schemas.ENROLMENTS, schemas.STUDENTS, schemas.TERMS)
    )
    assert collect_by_key(
        consistency.count_records_after_dropout(feed_keys, *tables),
        STUDENT,
        TERM,
        "last_term",
        "records",
    ) == {
        "LEFT": (AUTUMN_2, SPRING, 2),
        "NEVER CAME": (AUTUMN, None, 1),
    }
