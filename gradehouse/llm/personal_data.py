"""Finds e-mail addresses, IP addresses, card numbers and phone numbers, in DataFrame functions only."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    forall,
    inline,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)


class Detector(NamedTuple):
    """A kind of identifier: a cheap `clue` that a text may hold one, its `pattern`, and a check of each match."""

    kind: str
    clue: str
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(value)).between(16, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# Look-behinds and possessive repeats change no match. They keep time linear and the stack flat on very long runs.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
    ),
    Detector("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)


def extract_matches_with_gaps(pattern: str) -> Column:
    """The leftmost non-overlapping matches in `text`, each as its `value` and the `gap` of text before it."""
    values = regexp_extract_all("text", lit(pattern), 0)
    return arrays_zip(values.alias("value"), split("text", pattern).alias("gap"))


def explode_match_spans(rows: DataFrame, key: str) -> DataFrame:
    """Turn rows of `key`, `kind` and `matches` into one per match, with `start` and `end` in code points.

    Rows that are equal count once, and `copies` tells how many they were.
    """
    so_far = (
        Window.partitionBy(key, "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.select(key, "kind", posexplode_outer("matches").alias("place", "match"))
        .select(key, "kind", "place", "match.value", length("match.gap").alias("gap"))
        .dropna(subset="value")
        .repartition(key)
        .groupBy(key, "kind", "place", "value", "gap")
        .agg(count("*").alias("copies"))
        .withColumn("end", F.sum(col("gap") + length("value")).over(so_far))
        .select(
            key,
            "kind",
            (col("end") - length("value")).alias("start"),
            "end",
            "value",
            "copies",
        )
    )


def find_identifiers(
    texts: DataFrame, detectors: tuple[Detector, ...] = DETECTORS
) -> DataFrame:
    """The identifiers in rows of `doc` and `text`: `doc`, `kind`, `start`, `end` (exclusive), `value` and `copies`.

    Kinds are matched independently and may overlap. A match that fails its check is dropped without a retry.
    """

    def search(detector: Detector) -> Column:
        matches = when(
            col("text").rlike(detector.clue),
            extract_matches_with_gaps(detector.pattern),
        )
        return struct(lit(detector.kind).alias("kind"), matches.alias("matches"))

    searches = map(search, detectors)
    accepted = coalesce(
        *(
            when(col("kind") == each.kind, each.accepts(col("value")))
            for each in detectors
        )
    )
    return explode_match_spans(
        texts.select("doc", inline(array(*searches))), "doc"
    ).filter(accepted)
