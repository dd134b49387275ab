"""Parse the fee portal's JSON responses: tuition, payments, debt and waivers per student and term."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    schema_of_variant,
    size,
    sort_array,
    try_parse_json,
    when,
    xxhash64,
)

from gradehouse.functions.numbers import NUMBER_LIMIT, number
from gradehouse.functions.terms import clean_term
from gradehouse.functions.text import clean_id
from gradehouse.names import FEED_TERM, STUDENT
from gradehouse.operators.dedup import keep_last
from gradehouse.operators.joins import repartition_if_small
from gradehouse.sources.schemas import FINANCE_FIELDS, FINANCE_ORDER

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Read fields as variants to preserve their JSON types: 123 is not a valid student ID, and "true" is not a boolean.
_RECORD_SCHEMA = (
    "struct<" + ", ".join(f"{name}: variant" for name in FINANCE_FIELDS) + ">"
)


def _parse_single_value(
    text: Column, parse_array: Callable[[Column], Column]
) -> Column:
    """Parse `text` if it is exactly one JSON value; otherwise return null.

    Spark's parsers ignore trailing content. To detect it, wrap the text in an array and append a sentinel, which must
    parse as the second element. The sentinel is a hash of the text, so the input cannot close the array and forge it.
    """
    sentinel = xxhash64(text).cast("string")
    parsed = parse_array(concat(lit("["), text, lit(", "), sentinel, lit("]")))
    valid = F.filter(
        array(parsed),
        lambda items: (size(items) == 2) & (get(items, 1).cast("string") == sentinel),
    )
    return get(get(valid, 0), 0)


def _parse_as(text: Column, schema: str) -> Column:
    is_valid = _parse_single_value(
        text, lambda wrapped: from_json(wrapped, "array<string>", _STRICT_JSON)
    ).isNotNull()
    return when(is_valid, from_json(text, schema, _STRICT_JSON))


def _parse_as_variants(text: Column, schema: str) -> Column:
    return _parse_single_value(
        text, lambda wrapped: try_parse_json(wrapped).cast("array<variant>")
    ).try_cast(schema)


def _starts_with_bracket(text: Column, bracket: str) -> Column:
    return text.rlike(rf"\A[ \t\r\n]*\{bracket}")


def _cast_field(name: str, data_type: str) -> Column:
    """Cast a field to its declared type, or return null on a type mismatch. Amounts may also be numeric strings."""
    field = col("record")[name]
    actual_type = schema_of_variant(field)
    if data_type != "double":
        return when(actual_type == data_type.upper(), field.try_cast(data_type)).alias(
            name
        )
    value = field.try_cast("double")
    return (
        when(actual_type == "STRING", number(field.try_cast("string")))
        .when((actual_type != "BOOLEAN") & (F.abs(value) < NUMBER_LIMIT), value)
        .alias(name)
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add `elements`, a variant array parsed from the body's top-level array or "data" field, or null if invalid.

    Bodies are parsed in the tasks that scan them. Variants preserve JSON types but cannot hold objects with duplicate
    keys, so the elements of such bodies fall back to JSON strings, like double-encoded records.
    """
    body = col("body")

    def parse_array(parse: Callable[[Column, str], Column], item_type: str) -> Column:
        top_level = parse(body, f"array<{item_type}>")
        enveloped = parse(body, f"struct<data: array<{item_type}>>")["data"]
        return when(_starts_with_bracket(body, "["), top_level).when(
            _starts_with_bracket(body, "{"), enveloped
        )

    elements = coalesce(
        parse_array(_parse_as_variants, "variant"),
        parse_array(_parse_as, "string").cast("array<variant>"),
    )
    return repartition_if_small(responses_df, "payload_id").withColumn(
        "elements", elements
    )


def _parse_record(element: Column) -> Column:
    """Parse a JSON object or string-encoded object into a struct. Return null for any other element."""
    text = element.try_cast("string")
    return coalesce(
        element.try_cast(_RECORD_SCHEMA),
        when(_starts_with_bracket(text, "{"), _parse_as(text, _RECORD_SCHEMA)),
    )


def explode_records(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode parsed responses into one row per record, with the `keep` columns first.

    `position` is the 1-based index among all elements, including invalid ones.
    """
    position = (col("pos") + 1).cast("bigint").alias("position")
    record_parsed_once = explode(array(_parse_record(col("col"))))
    return (
        parsed_df.select(*keep, "payload_id", posexplode_outer("elements"))
        .select(*keep, "payload_id", position, record_parsed_once.alias("record"))
        .filter(isnotnull("record"))
        .select(
            *keep,
            *FINANCE_ORDER,
            *[
                _cast_field(name, data_type)
                for name, data_type in FINANCE_FIELDS.items()
            ],
        )
    )


def parse_finance_records(
    responses_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse all records, skipping invalid bodies. A response ingested twice produces duplicate records."""
    return explode_records(parse_responses(responses_df), keep)


def get_latest_finance(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each student and term, without normalising either key."""
    return keep_last(records_df, [STUDENT, FEED_TERM], FINANCE_ORDER)


def filter_by_term(records_df: DataFrame, term: str) -> DataFrame:
    """Filter records to one term, normalising the term code on both sides of the comparison."""
    return records_df.filter(clean_term(FEED_TERM) == clean_term(lit(term)))


def get_distinct_terms(records_df: DataFrame) -> DataFrame:
    """Return the distinct normalised term codes in ascending order."""
    terms_df = records_df.select(clean_term(FEED_TERM).alias(FEED_TERM))
    return terms_df.filter(col(FEED_TERM) != "").distinct().orderBy(FEED_TERM)


def index_by_student(records_df: DataFrame) -> DataFrame:
    """Return the record count, terms and payload IDs for each normalised student ID.

    Both arrays are partially aggregated as sets before the shuffle, so aggregation state never exceeds the output row.
    """
    return (
        records_df.select(
            clean_id(STUDENT).alias(STUDENT),
            clean_term(FEED_TERM).alias(FEED_TERM),
            "payload_id",
        )
        .filter(col(STUDENT) != "")
        .groupBy(STUDENT)
        .agg(
            count("*").alias("records"),
            sort_array(collect_set(nullif(col(FEED_TERM), lit("")))).alias("terms"),
            sort_array(collect_set("payload_id")).alias("payload_ids"),
        )
    )
