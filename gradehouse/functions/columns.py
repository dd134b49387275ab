"""Null defaults, conditionals and small lookups for columns of any type."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def null_to_false(flag: Column | str) -> Column:
    """Replace null with false."""
    return coalesce(flag, lit(False))


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs. Callers may chain `otherwise`."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def translate_value(value: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up the value in a small literal map, returning null if there is no match."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), as_column(value))
