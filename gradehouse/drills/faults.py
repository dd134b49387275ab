"""Definitions and injection rates for the twenty quality gate faults and for typical noise in the three sources."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    date_format,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    ltrim,
    overlay,
    regexp_replace,
    replace,
    shiftright,
    translate,
    upper,
    when,
)

from gradehouse.drills.injection import RowRandomiser, FaultScenario, Fault
from gradehouse.functions import scales
from gradehouse.functions.columns import null_to_false, or_zero, translate_value
from gradehouse.functions.dates import DATE_FORMATS, day_in_form
from gradehouse.functions.numbers import number
from gradehouse.functions.statuses import (
    ENROLMENT_STATUSES,
    STUDY_STATUSES,
    STUDYING,
    canonical_study_status,
)
from gradehouse.functions.text import trim
from gradehouse.names import (
    ENROLMENT,
    EXAM,
    FEED_TERM,
    LETTER,
    PASSED,
    POINTS,
    STATUS,
    STUDENT,
    TOTAL,
)
from gradehouse.sources import schemas

# Pipeline stages that can correct a fault.
LANDING, CONFORMING = "landing", "conforming"

# Date to inject when the original can't be parsed.
FALLBACK_DATE = "01/01/2024"

# A cohort that predates the registrar's tables, used to generate orphan records.
DEPARTED_COHORT = "B19"


def _replace_text(column: str, old: str, new: str) -> Column:
    return replace(column, lit(old), lit(new))


def _index_of(values: list[str], value: Column) -> Column:
    """Return the zero-based index of `value` in `values`, or -1 if not found."""
    return or_zero(array_position(lit(values), value)).cast("int") - 1


def _student_faults(rng: RowRandomiser) -> list[Fault]:
    canonical_status = coalesce(canonical_study_status(STATUS), lit(STUDYING))
    legacy_status = translate_value(
        canonical_status,
        {status: variants[0] for status, variants in STUDY_STATUSES.items()},
    )
    invalid_email = rng.one_of(
        "email", _replace_text("email", "@", ""), _replace_text("email", "@", " @ ")
    )
    status = rng.one_of(
        "status", legacy_status, upper(translate(legacy_status, " ", "_"))
    )
    return [
        Fault(
            "email", 0.02, {"email": invalid_email}, watched_by=("contains", "email")
        ),
        Fault("status", 0.015, {STATUS: status}, watched_by=("one_of", STATUS)),
    ]


def _grade_faults(rng: RowRandomiser) -> list[Fault]:
    is_marked = isnotnull(TOTAL)
    letters = list(scales.LETTER_GRADES)
    shifted_index = _index_of(letters, scales.to_letter_grade(TOTAL)) + rng.one_of(
        "bands", -2, -1, 1, 2
    )
    shifted_letter = get(
        lit(letters), least(greatest(shifted_index, lit(0)), lit(len(letters) - 1))
    )
    exam_tenths = rng.one_of(
        "side", 101 + rng.below(50, "above"), -1 - rng.below(20, "below")
    )
    null_grades = dict.fromkeys((TOTAL, LETTER, POINTS, PASSED), lit(None))
    return [
        Fault(
            "no_total",
            0.02,
            null_grades,
            is_marked,
            watched_by=("not_null", TOTAL),
            mended_by=CONFORMING,
        ),
        Fault(
            "letter",
            0.012,
            {LETTER: shifted_letter},
            is_marked,
            watched_by=("one_of", LETTER),
            mended_by=CONFORMING,
        ),
        Fault(
            "pass",
            0.015,
            {PASSED: ~null_to_false(PASSED)},
            is_marked,
            mended_by=CONFORMING,
        ),
        Fault("no_points", 0.008, {POINTS: lit(None)}, is_marked, mended_by=CONFORMING),
        Fault(
            "exam",
            0.005,
            {EXAM: exam_tenths * Decimal("0.1")},
            is_marked,
            watched_by=("between", EXAM),
        ),
    ]


def _conduct_faults(rng: RowRandomiser) -> list[Fault]:
    score_col = "diem_ren_luyen"
    label_col = "xep_loai_rl"
    amount_col = "muc_tien_hb"
    labels = [*(name for _, name in scales.OFFICE_CONDUCT_LABELS), scales.POOR_CONDUCT]
    wrong_label_index = (
        _index_of(labels, trim(label_col)) + 1 + rng.below(len(labels) - 1, "label")
    ) % len(labels)
    missing_score = {score_col: rng.one_of("empty", "", "N/A"), label_col: lit("")}
    malformed_id = rng.one_of("id", concat(STUDENT, lit(" ")), lower(STUDENT))
    malformed_term = rng.one_of(
        "term", _replace_text(FEED_TERM, "-", "/"), lower(FEED_TERM)
    )
    negated_amount = concat(lit("-"), ltrim(trim(amount_col), lit("+")))
    return [
        Fault("no_score", 0.05, missing_score, watched_by=("between", score_col)),
        Fault(
            "text_score",
            0.01,
            {score_col: rng.one_of("word", "thiếu", "miễn")},
            watched_by=("between", score_col),
        ),
        Fault(
            "label",
            0.03,
            {label_col: get(lit(labels), wrong_label_index)},
            watched_by=("one_of", label_col),
        ),
        Fault(
            "id",
            0.02,
            {STUDENT: malformed_id},
            watched_by=("matches", STUDENT),
            mended_by=CONFORMING,
        ),
        Fault(
            "term",
            0.005,
            {FEED_TERM: malformed_term},
            watched_by=("matches", FEED_TERM),
        ),
        Fault(
            "repeat",
            0.015,
            copies=2,
            watched_by=("unique", f"{STUDENT}, {FEED_TERM}"),
            mended_by=LANDING,
        ),
        Fault(
            "amount",
            0.008,
            {amount_col: negated_amount},
            number(amount_col) > 0,
            watched_by=("between", amount_col),
        ),
    ]


def _finance_faults(rng: RowRandomiser) -> list[Fault]:
    date_col = "ngay_dong_cuoi"
    waiver_col = "so_tien_mien_giam"
    due, paid, waived = (
        or_zero(col(name).cast("bigint"))
        for name in ("hoc_phi_phai_dong", "da_dong", waiver_col)
    )
    wrong_balance = (
        due - paid + rng.one_of("sign", -1, 1) * (1000 + rng.below(9001, "miscount"))
    )
    reformatted_date = rng.one_of(
        "form",
        *[
            date_format(day_in_form(date_col), fmt)
            for fmt in ("dd/MM/yyyy", "yyyy.MM.dd")
        ],
    )
    malformed_term = rng.one_of(
        "term", _replace_text(FEED_TERM, "-", "_"), _replace_text(FEED_TERM, "HK", "Ky")
    )
    has_waiver = col("duoc_mien_giam") & (waived > 0)
    return [
        Fault(
            "balance",
            0.03,
            {"con_no": greatest(wrong_balance, lit(0))},
            watched_by=("between", "con_no"),
        ),
        Fault(
            "day_format",
            0.025,
            {date_col: coalesce(reformatted_date, lit(FALLBACK_DATE))},
        ),
        Fault(
            "term",
            0.025,
            {FEED_TERM: malformed_term},
            watched_by=("matches", FEED_TERM),
        ),
        Fault("no_day", 0.008, {date_col: lit(None)}),
        Fault(
            "overpaid",
            0.01,
            {"da_dong": due + shiftright(due, 1), "con_no": lit(0)},
            due > 0,
        ),
        Fault(
            "waiver",
            0.012,
            {waiver_col: -waived},
            has_waiver,
            watched_by=("between", waiver_col),
        ),
    ]


def _departed_student_id() -> Column:
    return overlay(trim(STUDENT), lit(DEPARTED_COHORT), 1)


def _enrolment_noise(rng: RowRandomiser) -> list[Fault]:
    status = col("trang_thai")
    variants = [
        when(status == canonical, rng.one_of("variant", *aliases))
        for canonical, aliases in ENROLMENT_STATUSES.items()
    ]
    status_variant = rng.one_of("case", coalesce(*variants), upper(coalesce(*variants)))
    return [
        Fault(
            "status_variant",
            0.015,
            {"trang_thai": status_variant},
            status.isin(*ENROLMENT_STATUSES),
        )
    ]


def _conduct_noise(rng: RowRandomiser) -> list[Fault]:
    garbled_label = regexp_replace("xep_loai_rl", r"\A(\p{ASCII}*)\P{ASCII}", "$1?")
    return [
        Fault("orphan", 0.004, {STUDENT: _departed_student_id()}),
        Fault(
            "encoding",
            0.005,
            {"xep_loai_rl": garbled_label},
            garbled_label != col("xep_loai_rl"),
        ),
        Fault("repeat", 0.012, copies=2),
    ]


def _finance_noise(rng: RowRandomiser) -> list[Fault]:
    payment_date = day_in_form("ngay_dong_cuoi")
    reformatted_date = rng.one_of(
        "form", *[date_format(payment_date, fmt) for fmt in DATE_FORMATS[1:]]
    )
    return [
        Fault("orphan", 0.003, {STUDENT: _departed_student_id()}),
        Fault(
            "day_variant",
            0.025,
            {"ngay_dong_cuoi": reformatted_date},
            payment_date.isNotNull(),
        ),
        Fault("repeat", 0.008, copies=2),
    ]


STUDENT_FAULTS = FaultScenario(schemas.STUDENTS, (STUDENT,), _student_faults)
GRADE_FAULTS = FaultScenario(schemas.GRADES, ("ma_diem",), _grade_faults)
CONDUCT_FAULTS = FaultScenario(schemas.CONDUCT, schemas.CONDUCT_ORDER, _conduct_faults)
FINANCE_FAULTS = FaultScenario(schemas.FINANCE, schemas.FINANCE_ORDER, _finance_faults)
QUALITY_GATE_SCENARIOS = (STUDENT_FAULTS, GRADE_FAULTS, CONDUCT_FAULTS, FINANCE_FAULTS)

NOISE_SCENARIOS = (
    FaultScenario(schemas.ENROLMENTS, (ENROLMENT,), _enrolment_noise),
    FaultScenario(schemas.CONDUCT, schemas.CONDUCT_ORDER, _conduct_noise),
    FaultScenario(schemas.FINANCE, schemas.FINANCE_ORDER, _finance_noise),
)
