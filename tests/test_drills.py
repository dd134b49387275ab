"""Tests for fault injection that compare each corrupted row with its original in plain Python."""

import json
import math
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from gradehouse.drills import faults, queries, runs
from gradehouse.drills.delivery import build_corrupted_table
from gradehouse.drills.injection import FaultScenario, Fault, FaultInjection
from gradehouse.functions.scales import GRADE_SCALE, LETTER_GRADES
from gradehouse.functions.statuses import ENROLMENT_STATUSES
from gradehouse.names import (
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
from gradehouse.sources.bundle import Sources, deduplicate_feed
from gradehouse.sources.conduct import parse_conduct_records
from tests.support import collect_by_key, sample_folder, values

DAY = "ngay_dong_cuoi"
WAIVER = "so_tien_mien_giam"
OLD_STATUSES = [
    "dang hoc",
    "bao luu",
    "thoi hoc",
    "tot nghiep",
    "DANG_HOC",
    "BAO_LUU",
    "THOI_HOC",
    "TOT_NGHIEP",
]
LABELS = {"Xuất sắc", "Tốt", "Khá", "Trung bình", "Yếu", "Kém"}


def int_or_zero(amount):
    return int(amount or 0)


def spelling_variants(text, *transforms):
    return [None] if text is None else [transform(text) for transform in transforms]


def nearby_letter_grades(row):
    index = sum(
        row[TOTAL] > 10 or row[TOTAL] < Decimal(min_score)
        for min_score, _, _ in GRADE_SCALE
    )
    return [
        LETTER_GRADES[min(max(index + offset, 0), len(LETTER_GRADES) - 1)]
        for offset in (-2, -1, 1, 2)
    ]


def wrong_balances(row):
    balance = int_or_zero(row.hoc_phi_phai_dong) - int_or_zero(row.da_dong)
    return {
        max(balance + sign * error, 0)
        for sign in (-1, 1)
        for error in range(1000, 10001)
    }


def date_format_variants(text, *extra_formats):
    try:
        parsed_date = datetime.strptime(
            text if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "") else "", "%Y-%m-%d"
        )
    except ValueError:
        return [faults.FALLBACK_DATE]
    return [
        parsed_date.strftime(fmt) for fmt in ("%d/%m/%Y", "%Y.%m.%d", *extra_formats)
    ]


def departed(row):
    return {
        STUDENT: spelling_variants(
            row[STUDENT], lambda code: faults.DEPARTED_COHORT + code.strip()[3:]
        )
    }


# Each fault maps to a function that takes the original row and returns the allowed values per modified column.
EXPECTED_CORRUPTIONS = {
    schemas.STUDENTS: {
        "email": lambda row: {
            "email": [row.email.replace("@", ""), row.email.replace("@", " @ ")]
        },
        "status": lambda row: {STATUS: OLD_STATUSES},
    },
    schemas.ENROLMENTS: {
        "status_variant": lambda row: {
            "trang_thai": [
                variant
                for old in ENROLMENT_STATUSES[row.trang_thai]
                for variant in (old, old.upper())
            ]
        },
    },
    schemas.GRADES: {
        "no_total": lambda row: dict.fromkeys((TOTAL, LETTER, POINTS, PASSED), [None]),
        "letter": lambda row: {LETTER: nearby_letter_grades(row)},
        "pass": lambda row: {PASSED: [not row[PASSED]]},
        "no_points": lambda row: {POINTS: [None]},
        "exam": lambda row: {
            EXAM: [
                Decimal(tenths) / 10 for tenths in (*range(-20, 0), *range(101, 151))
            ]
        },
    },
    schemas.CONDUCT: {
        "no_score": lambda row: {"diem_ren_luyen": ["", "N/A"], "xep_loai_rl": [""]},
        "text_score": lambda row: {"diem_ren_luyen": ["thiếu", "miễn"]},
        "label": lambda row: {"xep_loai_rl": LABELS - {row.xep_loai_rl}},
        "id": lambda row: {
            STUDENT: spelling_variants(row[STUDENT], str.lower, lambda code: f"{code} ")
        },
        "term": lambda row: {
            FEED_TERM: spelling_variants(
                row.hoc_ky, str.lower, lambda code: code.replace("-", "/")
            )
        },
        "repeat": lambda row: {},
        "amount": lambda row: {
            "muc_tien_hb": ["-" + row.muc_tien_hb.strip().lstrip("+")]
        },
        "orphan": departed,
        "encoding": lambda row: {
            "xep_loai_rl": [re.sub(r"[^\0-\x7f]", "?", row.xep_loai_rl, count=1)]
        },
    },
    schemas.FINANCE: {
        "balance": lambda row: {"con_no": wrong_balances(row)},
        "day_format": lambda row: {DAY: date_format_variants(row[DAY])},
        "term": lambda row: {
            FEED_TERM: spelling_variants(
                row.hoc_ky,
                lambda code: code.replace("-", "_"),
                lambda code: code.replace("HK", "Ky"),
            )
        },
        "no_day": lambda row: {DAY: [None]},
        "overpaid": lambda row: {
            "da_dong": [int_or_zero(row.hoc_phi_phai_dong) * 3 // 2],
            "con_no": [0],
        },
        "waiver": lambda row: {WAIVER: [-int_or_zero(row[WAIVER])]},
        "orphan": departed,
        "day_variant": lambda row: {
            DAY: date_format_variants(row[DAY], "%d-%m-%Y", "%m/%d/%Y")
        },
        "repeat": lambda row: {},
    },
}


@pytest.fixture(scope="module")
def sources(spark, rough_tables):
    return Sources.from_folder(spark, rough_tables)


@pytest.mark.parametrize(
    "drill",
    [*faults.QUALITY_GATE_SCENARIOS, *faults.NOISE_SCENARIOS],
    ids=lambda drill: drill.dataset,
)
def test_faults_match_configured_rates_and_reported_changes(sources, drill):
    (injection,) = runs.plan_injections(sources, [drill])

    def key_rows(df):
        return [(tuple(row[name] for name in drill.key), row) for row in df.collect()]

    originals = dict(key_rows(injection.rows))
    corrupted = key_rows(injection.damaged())
    report = key_rows(injection.report())
    assert sorted(key for key, _ in report) == sorted(originals)
    assert Counter(key for key, _ in corrupted) == {
        key: 1 + (row.fault == "repeat") for key, row in report
    }

    report_by_key = dict(report)
    for key, row in corrupted:
        original, (fault, old_value, new_value) = (
            originals[key],
            report_by_key[key][-3:],
        )
        allowed = EXPECTED_CORRUPTIONS[drill.dataset][fault](original) if fault else {}
        assert all(
            row[name] in allowed.get(name, [original[name]]) for name in row.__fields__
        ), (fault, original, row)
        actual_values = (
            [record[next(iter(allowed))] for record in (original, row)]
            if allowed
            else [None, None]
        )
        for text, value in zip((old_value, new_value), actual_values):
            is_amount = next(iter(allowed), None) in schemas.FINANCE_AMOUNTS
            assert (
                str(text).lower()
                == str(int_or_zero(value) if is_amount else value).lower()
            )

    fault_counts = Counter(row.fault for _, row in report)
    for fault in injection.faults:
        expected = fault.rate * injection.rows.filter(lit(fault.eligible)).count()
        assert abs(fault_counts[fault.name] - expected) <= 2 + 5 * math.sqrt(expected)


@pytest.mark.parametrize(
    "drill",
    [faults.CONDUCT_FAULTS, faults.FINANCE_FAULTS],
    ids=lambda drill: drill.dataset,
)
def test_production_reader_returns_injected_faults_from_corrupted_table(sources, drill):
    (injection,) = runs.plan_injections(sources, [drill])
    actual = Sources.from_delivered(
        lambda _: build_corrupted_table(injection, sources)
    )[drill.dataset]
    expected = (
        parse_conduct_records(injection.damaged())
        if drill.dataset == schemas.CONDUCT
        else injection.damaged()
    )
    assert values(deduplicate_feed(actual)) == values(deduplicate_feed(expected))


def test_corrupted_table_preserves_unaffected_raw_data(campus):
    def inject_fault(dataset, key, changes):
        scenario = FaultScenario(
            dataset, key, lambda rng: [Fault("sure", 1, changes, col(STUDENT) == "hit")]
        )
        return build_corrupted_table(
            *runs.plan_injections(campus.sources(), [scenario]), campus.sources()
        )

    def build_envelope(date_field):
        target = {
            STUDENT: "hit",
            "con_no": "1.500.000",
            "more": [None, {"a": 1.5}],
            "da_dong": None,
            **date_field,
        }
        return {
            "metadata": {"n": 3},
            "data": [7, target, None, {STUDENT: "spared", DAY: "2024-01-01"}],
        }

    campus.conduct("hit", "N/A", "NULL", xep_loai_rl="Khá")
    campus.conduct("hit", "", xep_loai_rl="Khá", file_name="backup.csv")
    conduct_df = inject_fault(
        schemas.CONDUCT, schemas.CONDUCT_ORDER, {"xep_loai_rl": lit("")}
    )
    assert values(conduct_df, FEED_TERM, "diem_ren_luyen", "xep_loai_rl") == [
        ("", None, "Khá"),
        ("N/A", "NULL", ""),
    ]

    double_encoded = [json.dumps({STUDENT: "hit", DAY: "2024-01-01"})]
    for body in (
        json.dumps(build_envelope({DAY: "2024-01-01"})),
        json.dumps(double_encoded),
        "<html>",
    ):
        campus.response(body)
    bodies = collect_by_key(
        inject_fault(schemas.FINANCE, schemas.FINANCE_ORDER, {DAY: lit(None)}),
        "payload_id",
        "body",
    )
    assert json.loads(bodies[1]) == build_envelope({}) and bodies[3] == "<html>"
    assert json.loads(*json.loads(bodies[2])) == {STUDENT: "hit"}


def test_injection_is_deterministic_per_seed_regardless_of_partitioning(sources):
    def collect_report(num_partitions, seed):
        students_df = sources[schemas.STUDENTS].repartition(num_partitions)
        return values(FaultInjection(faults.STUDENT_FAULTS, students_df, seed).report())

    assert (
        collect_report(1, seed=1)
        == collect_report(7, seed=1)
        != collect_report(1, seed=2)
    )


@pytest.mark.parametrize("dry_run", [True, False])
def test_dry_run_writes_no_files(spark, dry_run):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("gradehouse-drill-*/**/*.parquet"))
    assert (
        not queries.inject_conduct_faults(spark, sample_folder("sf0.001"), dry_run)
        .dropna(subset="fault")
        .isEmpty()
    )
    assert (
        set(checkpoint_dir.glob("gradehouse-drill-*/**/*.parquet")) == files_before
    ) == dry_run


def test_detection_report_has_an_outcome_for_all_twenty_faults(spark):
    report = queries.fault_detection_report(spark, sample_folder("sf0.01")).collect()
    outcomes = {(row.dataset, row.fault): (row.outcome, row.rule) for row in report}
    detected = [row for row in report if row.caught]

    assert len(report) == len(outcomes) == 20
    assert outcomes == {
        (schemas.STUDENTS, "email"): ("tolerated", "SV-07"),
        (schemas.STUDENTS, "status"): ("caught", "SV-06"),
        (schemas.GRADES, "no_total"): ("caught", "GR-03"),
        (schemas.GRADES, "letter"): ("mended", "GR-05"),
        (schemas.GRADES, "pass"): ("mended", None),
        (schemas.GRADES, "no_points"): ("mended", None),
        (schemas.GRADES, "exam"): ("caught", "GR-04d"),
        (schemas.CONDUCT, "no_score"): ("unnoticed", "CTSV-06"),
        (schemas.CONDUCT, "text_score"): ("unnoticed", "CTSV-06"),
        (schemas.CONDUCT, "label"): ("unnoticed", "CTSV-07"),
        (schemas.CONDUCT, "id"): ("mended", "CTSV-03"),
        (schemas.CONDUCT, "term"): ("caught", "CTSV-04"),
        (schemas.CONDUCT, "repeat"): ("mended", "CTSV-05"),
        (schemas.CONDUCT, "amount"): ("tolerated", "CTSV-08"),
        (schemas.FINANCE, "balance"): ("unnoticed", "TC-09"),
        (schemas.FINANCE, "day_format"): ("unnoticed", None),
        (schemas.FINANCE, "term"): ("caught", "TC-05"),
        (schemas.FINANCE, "no_day"): ("unnoticed", None),
        (schemas.FINANCE, "overpaid"): ("unnoticed", None),
        (schemas.FINANCE, "waiver"): ("tolerated", "TC-10"),
    }
    assert all(
        row.unexpected > max(row.unexpected_before, row.checked * (1 - row.minimum))
        for row in detected
    )
    assert {row.detection_pct for row in report} == {5 * len(detected)}
