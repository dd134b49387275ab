"""Term codes such as 'HK1-2024-25': autumn is HK1, spring HK2 and summer HK3."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate

from gradehouse.functions.columns import as_column
from gradehouse.functions.text import clean_id
from gradehouse.names import TERM

SUMMER = "HK3"


def is_summer(code: Column | str = TERM) -> Column:
    """Check whether the code is for a summer term. All other terms are regular terms."""
    return as_column(code).contains(SUMMER)


def clean_term(code: Column | str) -> Column:
    """Trim and uppercase the term code, and replace '_' with '-'."""
    return translate(clean_id(code), "_", "-")


def repaired_term(code: Column | str) -> Column:
    """Clean like `clean_term`, and also replace '/' with '-' and a leading 'Ky' with 'HK'."""
    return regexp_replace(translate(clean_id(code), "_/", "--"), r"\AKY", "HK")
