"""Suites of data quality rules, declared in JSON and evaluated in one pass over the data.

Rule kinds:

    row_count     the row count is between `low` and `high`
    has_columns   the table has all of `columns`
    not_null      the value is not null
    unique        no value, or combination of values, is duplicated; every occurrence counts as unexpected
    matches       the whole value matches `pattern`
    contains      the value contains a match for `pattern`
    one_of        the value is in `values`
    between       the value is between `low` and `high`, inclusive

Value rules skip nulls. A rule passes if the fraction of checked values that are valid is at least its `minimum`.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    from_json,
    isnotnull,
    lit,
    posexplode,
    when,
)

from gradehouse.functions.columns import or_zero
from gradehouse.functions.numbers import number, percentage
from gradehouse.functions.text import is_full_match
from gradehouse.operators.joins import union_all

_RULE_SCHEMA = "suite string, dataset string, rule string, kind string, columns string, minimum decimal(7,6)"
RESULT_SCHEMA = f"{_RULE_SCHEMA}, row_count bigint, checked bigint, unexpected bigint, success boolean, message string"


def _is_in_range(value: Column, rule: "Rule") -> Column:
    return value.between(
        value if rule.low is None else rule.low,
        value if rule.high is None else rule.high,
    )


# Predicate for each kind of value rule: true if the value is valid, false if invalid, null if skipped.
_VALUE_TESTS = {
    "not_null": lambda value, rule: value.isNotNull(),
    "matches": lambda value, rule: is_full_match(value, rule.pattern),
    "contains": lambda value, rule: value.rlike(rule.pattern),
    "one_of": lambda value, rule: value.isin(*rule.values),
    "between": _is_in_range,
}
_KINDS = ("row_count", "has_columns", "unique", *_VALUE_TESTS)


@dataclass(frozen=True)
class Rule:
    id: str
    kind: str
    columns: Sequence[str] = ()
    minimum: Decimal = Decimal(1)
    low: Decimal | int | None = None
    high: Decimal | int | None = None
    pattern: str = ""
    values: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(
                f"rule {self.id}: kind {self.kind!r} is none of {', '.join(_KINDS)}"
            )
        if self.kind in _VALUE_TESTS and len(self.columns) != 1:
            raise ValueError(f"rule {self.id}: {self.kind} takes exactly one column")
        if not 0 <= self.minimum <= 1:
            raise ValueError(f"rule {self.id}: the minimum is a share from 0 to 1")


@dataclass(frozen=True, eq=False)
class Suite:
    """The rules for one dataset. `numbers` maps columns parsed as numbers to defaults for null or unparseable values."""

    name: str
    dataset: str
    rules: Sequence[Rule]
    numbers: Mapping[str, int | None] = field(default_factory=dict)


def load_suite(name: str, override_dir: str | None = None) -> Suite:
    """Load `<name>.json` from the local `override_dir` if present, falling back to the built-in suite."""
    suite_path = files(__package__) / "suites" / f"{name}.json"
    if (
        override_dir
        and (
            override_path := Path(override_dir).resolve(strict=True) / suite_path.name
        ).exists()
    ):
        suite_path = override_path
    config = json.loads(suite_path.read_text(encoding="utf-8"), parse_float=Decimal)
    rules = [Rule(**rule) for rule in config["rules"]]
    return Suite(name, config["dataset"], rules, config.get("numbers", {}))


def evaluate(df: DataFrame, suite: Suite, by: Sequence[str] = ()) -> DataFrame:
    """Return one `RESULT_SCHEMA` row per rule and `by` group. Empty input produces no results.

    All rules share a single scan, except that each additional uniqueness rule groups differently and needs its own.
    """
    unique_rules = [rule for rule in suite.rules if rule.kind == "unique"]
    rule_batches = [
        [rule for rule in suite.rules if rule not in unique_rules[1:]],
        *[[rule] for rule in unique_rules[1:]],
    ]
    results = union_all(
        _count_rule_results(df, suite, rules, by) for rules in rule_batches
    )

    success = col("checked") - col("unexpected") >= col("checked") * col("minimum")
    message = format_string(
        "[%s] %s: %s on %s(%s) finds %s%% unexpected (%d of %d); at least %s must be good",
        "suite",
        "rule",
        "kind",
        "dataset",
        "columns",
        percentage("unexpected", "checked"),
        "unexpected",
        "checked",
        col("minimum").cast("double"),
    )
    return results.withColumns({"success": success, "message": when(~success, message)})


def _prepare_columns(df: DataFrame, suite: Suite) -> DataFrame:
    """Add missing columns as nulls and parse the suite's numeric columns."""
    dtypes = dict(df.dtypes)
    missing_cols = {
        name for rule in suite.rules for name in rule.columns if name not in dtypes
    }
    numeric_cols = {
        name: coalesce(
            number(name) if dtypes.get(name, "string") == "string" else name,
            lit(default),
        )
        for name, default in suite.numbers.items()
    }
    return df.withColumns(dict.fromkeys(missing_cols, lit(None))).withColumns(
        numeric_cols
    )


def _count_rule_results(
    df: DataFrame, suite: Suite, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    """Count the checked and unexpected values per rule. `rules` may contain at most one uniqueness rule."""
    agg_exprs = {"row_count": count("*")}
    for index, rule in enumerate(rules):
        if rule.kind in _VALUE_TESTS:
            is_valid = _VALUE_TESTS[rule.kind](col(rule.columns[0]), rule)
            agg_exprs |= {
                f"checked_{index}": count(is_valid),
                f"unexpected_{index}": count_if(~is_valid),
            }

    counts_df = _prepare_columns(df, suite)
    row_count = col("row_count")
    for index, rule in enumerate(rules):
        if rule.kind == "unique":
            counts_df = counts_df.groupBy(*by, *rule.columns).agg(
                *[expr.alias(name) for name, expr in agg_exprs.items()]
            )
            occurrences = (
                when(isnotnull(rule.columns[0]), row_count)
                if len(rule.columns) == 1
                else row_count
            )
            partial_counts = {name: col(name) for name in agg_exprs}
            partial_counts |= {
                f"checked_{index}": occurrences,
                f"unexpected_{index}": when(occurrences > 1, occurrences),
            }
            agg_exprs = {
                name: or_zero(F.sum(expr)) for name, expr in partial_counts.items()
            }
    counts_df = (
        counts_df.groupBy(*by)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .filter(row_count > 0)
    )

    for index, rule in enumerate(rules):
        if rule.kind in ("row_count", "has_columns"):
            passed = (
                _is_in_range(row_count, rule)
                if rule.kind == "row_count"
                else lit(set(rule.columns) <= set(df.columns))
            )
            counts_df = counts_df.withColumns(
                {
                    f"checked_{index}": row_count,
                    f"unexpected_{index}": (~passed).cast("bigint"),
                }
            )

    rule_metadata = [
        {
            "suite": suite.name,
            "dataset": suite.dataset,
            "rule": rule.id,
            "kind": rule.kind,
            "columns": ", ".join(rule.columns),
            "minimum": float(rule.minimum),
        }
        for rule in rules
    ]
    rule_count_exprs = [
        f"array({', '.join(f'{name}_{index}' for index in range(len(rules)))})[pos] AS {name}"
        for name in ("checked", "unexpected")
    ]
    exploded_rules = posexplode(
        from_json(lit(json.dumps(rule_metadata)), f"array<struct<{_RULE_SCHEMA}>>")
    )
    return counts_df.select("*", exploded_rules).selectExpr(
        *by, "col.*", "row_count", *rule_count_exprs
    )
