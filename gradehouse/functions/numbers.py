"""Number parsing for the source feeds, and exact rounding of means and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    regexp_substr,
    substring_index,
    try_divide,
    when,
)

from gradehouse.functions.columns import as_column, or_zero
from gradehouse.functions.text import trim

# Values of this magnitude or greater are data entry errors, not valid amounts or scores.
NUMBER_LIMIT = 10**12

_NUMBER_PATTERN = r"\A([+-]?0*[0-9]{1,12})(?:\.[0-9]+)?\z"


def number(text: Column | str) -> Column:
    """Parse a plain decimal string as a double. Other input, such as '7,5', '1e3' or words, returns null."""
    return regexp_substr(trim(text), lit(_NUMBER_PATTERN)).cast("double")


def whole_number(text: Column | str) -> Column:
    """Parse like `number`, but truncate the fractional part and return a bigint."""
    return substring_index(
        regexp_substr(trim(text), lit(_NUMBER_PATTERN)), ".", 1
    ).cast("bigint")


def score_sum(score: Column | str) -> Column:
    """Sum two-decimal scores exactly. The precision supports 10^14 rows but is low enough to add as longs."""
    return F.sum(as_column(score).cast("decimal(8,2)"))


def weighted_score_sum(score_col: str, weight_col: str) -> Column:
    """Sum two-decimal scores times integer weights exactly. Adding hundredths as longs avoids wide decimals."""
    return expr(
        f"sum(CAST(rint(CAST({score_col} AS double) * 100) AS bigint) * {weight_col}) * 0.01"
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, precision: int, scale: int
) -> Column:
    """Divide and round half up to `decimal(precision, scale)`, returning null if the denominator is 0.

    The quotient is first computed to 20 decimal places so that a value close to a tie is not rounded as one.
    """
    quotient = try_divide(
        as_column(numerator).cast("decimal(20,2)"),
        as_column(denominator).cast("decimal(17,0)"),
    )
    return quotient.cast(f"decimal({precision},{scale})")


def percentage(
    part: Column | str, total: Column | str, precision: int = 5, scale: int = 2
) -> Column:
    """Return `part` as a percentage of `total`, rounded half up."""
    return rounded_ratio(as_column(part) * 100, total, precision, scale)


def rounded_mean(score: Column | str, precision: int) -> Column:
    """Aggregate the non-null scores to their mean, rounded half up to two decimal places."""
    return rounded_ratio(score_sum(score), count(score), precision, 2)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum the value over rows that match the condition, returning 0 if none match."""
    return or_zero(F.sum(when(condition, as_column(value))))
