"""Strict parsing of date strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, when

from gradehouse.functions.text import is_full_match

ISO_DATE_FORMAT = "yyyy-MM-dd"

# Date formats the fee portal has used, in order of precedence.
DATE_FORMATS = (ISO_DATE_FORMAT, "yyyy.MM.dd", "dd/MM/yyyy", "dd-MM-yyyy", "MM/dd/yyyy")

_FIELD_PATTERNS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
}


def day_in_form(text: Column | str, form: str = ISO_DATE_FORMAT) -> Column:
    """Parse a date, returning null unless the text matches the format exactly and is a valid date.

    The result is independent of ANSI mode and the session's date parser policy.
    """
    pattern = re.sub(
        "|".join(_FIELD_PATTERNS),
        lambda match: _FIELD_PATTERNS[match.group()],
        re.escape(form),
    )
    iso_text = regexp_replace(text, pattern, "${year}-${month}-${day}")
    return when(is_full_match(text, pattern), iso_text).try_cast("date")


def parse_date_any_format(text: Column | str) -> Column:
    """Parse the text using the first format in `DATE_FORMATS` that yields a valid date."""
    return coalesce(*[day_in_form(text, date_format) for date_format in DATE_FORMATS])


def is_ambiguous_date(text: Column | str) -> Column:
    """Check whether day-first and month-first parsing yield two different valid dates."""
    return coalesce(
        day_in_form(text, "dd/MM/yyyy") != day_in_form(text, "MM/dd/yyyy"), lit(False)
    )
