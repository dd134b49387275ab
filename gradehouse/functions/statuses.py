"""Canonical study and enrolment statuses, and the legacy spellings still found in source data."""

import unicodedata
from collections.abc import Mapping, Sequence
from itertools import permutations, product

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    str_to_map,
    translate,
    try_element_at,
)

from gradehouse.functions.text import trim

STUDYING = "Đang học"
ON_LEAVE = "Bảo lưu"
DROPPED_OUT = "Thôi học"
GRADUATED = "Tốt nghiệp"
ENROLLED = "Đã đăng ký"
WITHDRAWN = "Đã rút"

# Each canonical status mapped to its known lowercase aliases.
STUDY_STATUSES = {
    STUDYING: ("dang hoc",),
    ON_LEAVE: ("bao luu",),
    DROPPED_OUT: ("thoi hoc",),
    GRADUATED: ("tot nghiep",),
}
ENROLMENT_STATUSES = {
    ENROLLED: ("da dang ky", "dang ky", "registered"),
    WITHDRAWN: ("da rut", "rut mon", "withdrawn"),
}

# Unicode's two deprecated Vietnamese tone marks, and their canonical equivalents.
_OLD_TONE_MARKS = "\u0340\u0341"
_TONE_MARKS = "\u0300\u0301"


def get_unicode_variants(text: str) -> set[str]:
    """Return every composed, decomposed and mixed Unicode form of the Vietnamese text.

    Spark has no Unicode normalisation, so values are matched against these few variants instead.
    """

    def get_character_variants(character: str) -> set[str]:
        base, *marks = unicodedata.normalize("NFD", character)
        candidates = {
            unicodedata.normalize("NFC", base + "".join(ordered_marks[:num_composed]))
            + "".join(ordered_marks[num_composed:])
            for ordered_marks in permutations(marks)
            for num_composed in range(len(marks) + 1)
        }
        return {
            form
            for form in candidates
            if unicodedata.normalize("NFC", form) == character
        }

    return {
        "".join(forms)
        for forms in product(
            *map(get_character_variants, unicodedata.normalize("NFC", text))
        )
    }


def _normalise_status(
    raw: Column | str, statuses: Mapping[str, Sequence[str]]
) -> Column:
    lookup_key = translate(lower(trim(raw)), "_" + _OLD_TONE_MARKS, " " + _TONE_MARKS)
    entries = [
        f"{spelling}={canonical}"
        for canonical, aliases in statuses.items()
        for spelling in [
            *sorted(get_unicode_variants(canonical.lower()), key=lambda s: (len(s), s)),
            *aliases,
        ]
    ]
    return try_element_at(
        str_to_map(lit(",".join(entries)), lit(","), lit("=")), lookup_key
    )


def canonical_study_status(raw: Column | str) -> Column:
    """Return the canonical study status, ignoring case, padding and Unicode form; null if unrecognised."""
    return _normalise_status(raw, STUDY_STATUSES)


def canonical_enrolment_status(raw: Column | str) -> Column:
    """Return the canonical enrolment status, treating null as enrolled."""
    return _normalise_status(coalesce(raw, lit(ENROLLED)), ENROLMENT_STATUSES)
