"""Cleaning functions for manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, concat, lit, lower, upper, when

from gradehouse.functions.columns import as_column

# Characters with Unicode's White_Space property. Spark's built-in trim strips only the ASCII space.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Lowercase forms of the placeholders that legacy exports used for missing values.
NULL_PLACEHOLDERS = ("", "none", "nan")


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return coalesce(trim(text), lit("")) == ""


def blank_to_null(text: Column | str) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return when(trim(text) != "", as_column(text))


def stated(text: Column | str) -> Column:
    """Trim the text and replace missing-value placeholders with null."""
    trimmed = trim(text)
    return when(~lower(trimmed).isin(*NULL_PLACEHOLDERS), trimmed)


def clean_id(text: Column | str) -> Column:
    """Trim and uppercase an identifier to match the registrar's format.

    Most IDs are already clean, and checking for that takes a quarter of the time of trimming them.
    """
    return when(is_full_match(text, "[A-Z0-9-]*"), as_column(text)).otherwise(
        upper(trim(text))
    )


def full_name(
    family_name: Column | str = "ho", given_name: Column | str = "ten"
) -> Column:
    """Concatenate the trimmed family and given names with a space; null if either is null."""
    return concat(trim(family_name), lit(" "), trim(given_name))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike `$`, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")
