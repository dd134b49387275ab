"""Tests for parsing, locating and exporting the fee portal's JSON. The malformed response bodies are synthetic."""

import json
import random
from pathlib import Path

import pytest

from gradehouse.sources import exports, finance, schemas
from gradehouse.sources.bundle import deduplicate_feed
from gradehouse.sources.finance_files import FinanceFolder
from tests.campus import AUTUMN, SPRING, SUMMER
from tests.support import collect_by_key, get_physical_plan, values

RECORD = '{"ma_sinh_vien": "S1"}'


def test_reads_top_level_and_enveloped_arrays(campus):
    campus.response(f"[{RECORD}]")
    campus.response(f'\n {{\n "data": [ {RECORD} ],\n "metadata": {{"data": [1]}} }}\n')
    campus.response('[{"other": {"ma_sinh_vien": "no"}, "ma_sinh_vien": "\\u00531"}]')
    records_df = campus.sources()[schemas.FINANCE]
    assert values(records_df, "payload_id", "ma_sinh_vien") == [
        (1, "S1"),
        (2, "S1"),
        (3, "S1"),
    ]


def test_malformed_or_unsupported_bodies_yield_no_records(campus):
    truncated = [f"[{RECORD}, {RECORD[:9]}", f'{{"data": [{RECORD}]', f"[{RECORD}"]
    trailing_data = [
        f"[{RECORD}] and more",
        f"[{RECORD}][{RECORD}]",
        f"[{RECORD}], null",
        f"[{RECORD}], null]",
    ]
    trailing_data += [f'[{RECORD}]], "x": [1', f'[{RECORD}]], "seal": 0}}']
    non_standard = ["[{'ma_sinh_vien': 'S1'}]", '[{"con_no": NaN}]', f"[{RECORD},]"]
    other = [
        None,
        "",
        "<html>502</html>",
        RECORD,
        f'{{"data": {RECORD}}}',
        json.dumps(f"[{RECORD}]"),
        '{"data": null}',
    ]
    for body in truncated + trailing_data + non_standard + other:
        campus.response(body)
    parsed_df = finance.parse_responses(campus.table(schemas.FINANCE_RESPONSES))
    assert values(parsed_df.filter("elements IS NOT NULL"), "body") == []


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def test_parser_matches_strict_json_on_fuzzed_bodies(campus):
    rng = random.Random(5)
    record = {"ma_sinh_vien": "S1", "more": [1.5, {"a": None}], "duoc_mien_giam": True}
    records = [record, json.dumps(record), record]
    expected = []
    for payload_id in range(1, 3001):
        body = json.dumps(
            rng.choice([records, {"metadata": {"n": 3}, "data": records, "errors": []}])
        )
        offset = rng.randrange(len(body))
        body = (
            body[:offset]
            + rng.choice(["", *'{}[]",:\\ x1\n'])
            + body[offset + rng.choice([0, 1, 5, 999]) :]
        )
        campus.response(body)

        document = parse_strict_json(body)
        elements = document.get("data") if isinstance(document, dict) else document
        for position, element in enumerate(
            elements if isinstance(elements, list) else [], start=1
        ):
            element = (
                parse_strict_json(element) if isinstance(element, str) else element
            )
            if isinstance(element, dict):
                student_id = element.get("ma_sinh_vien")
                expected.append(
                    (
                        payload_id,
                        position,
                        student_id if isinstance(student_id, str) else None,
                    )
                )

    actual = values(
        campus.sources()[schemas.FINANCE], "payload_id", "position", "ma_sinh_vien"
    )
    responses = campus.rows[schemas.FINANCE_RESPONSES]
    assert [
        responses[payload_id - 1]["body"]
        for payload_id, _, _ in set(actual) ^ set(expected)
    ] == []


def test_invalid_elements_count_towards_position_and_double_encoded_records_are_parsed(
    campus,
):
    record = json.loads(RECORD)
    campus.response(
        json.dumps(
            [None, 7, "text", [record], record, RECORD, f"[{RECORD}]", RECORD + "x", {}]
        )
    )
    campus.rows[schemas.FINANCE_RESPONSES] *= 2
    records_df = deduplicate_feed(campus.sources()[schemas.FINANCE])
    assert values(records_df, "position", "ma_sinh_vien") == [
        (5, "S1"),
        (6, "S1"),
        (9, None),
    ]


def test_field_with_incompatible_type_is_null(campus):
    expected = {
        '"12"': ("12", 12.0, None),
        '" -1.5 "': (" -1.5 ", -1.5, None),
        '"1e3"': ("1e3", None, None),
        '"true"': ("true", None, None),
        '""': ("", None, None),
        "12": (None, 12.0, None),
        "1e3": (None, 1000.0, None),
        "12345678.25": (None, 12345678.25, None),
        "-1000000000000": (None, None, None),
        "true": (None, None, True),
        "false": (None, None, False),
        "null": (None, None, None),
        "[1]": (None, None, None),
        '{"a": 1}': (None, None, None),
    }
    for value in expected:
        campus.response(
            f'[{{"hoc_ky": {value}, "con_no": {value}, "duoc_mien_giam": {value}}}]'
        )
    actual = collect_by_key(
        campus.sources()[schemas.FINANCE],
        "payload_id",
        "hoc_ky",
        "con_no",
        "duoc_mien_giam",
    )
    assert {
        value: actual[payload_id] for payload_id, value in enumerate(expected, start=1)
    } == expected


def test_duplicate_json_key_keeps_last_value_without_dropping_records(campus):
    campus.response(f'[{{"ma_sinh_vien": "S0", "ma_sinh_vien": "S2"}}, 5, {RECORD}]')
    assert values(campus.sources()[schemas.FINANCE], "position", "ma_sinh_vien") == [
        (1, "S2"),
        (3, "S1"),
    ]


def test_bodies_are_parsed_without_a_shuffle(campus):
    campus.fees("S1", AUTUMN)
    assert "Exchange" not in get_physical_plan(campus.sources()[schemas.FINANCE])


@pytest.mark.parametrize("field", ["con_no", "hoc_ky"])
def test_double_overflow_becomes_null(campus, field):
    campus.response(f'[{{"{field}": 1e999}}]')
    assert values(campus.sources()[schemas.FINANCE], field) == [None]


def test_keeps_latest_record_by_response_and_position(campus):
    campus.fees("S1", AUTUMN, con_no=1)
    campus.response(
        json.dumps(
            [
                {"ma_sinh_vien": "S1", "hoc_ky": AUTUMN, "con_no": balance}
                for balance in (2, 3)
            ]
        )
    )
    campus.fees("s1", AUTUMN, con_no=4)
    assert values(
        finance.get_latest_finance(campus.sources()[schemas.FINANCE]), "con_no"
    ) == [3, 4]


def test_prefers_all_terms_file_unless_requested_term_has_its_own(
    spark, tmp_path, caplog
):
    def write_file(name, *terms):
        body = {"data": [{"ma_sinh_vien": name, "hoc_ky": term} for term in terms]}
        (tmp_path / f"taichinh_{name}.json").write_text(
            json.dumps(body, indent=2), encoding="utf-8-sig"
        )

    def read_records(term=None):
        return values(
            FinanceFolder(spark, str(tmp_path)).read(term),
            "payload_id",
            "ma_sinh_vien",
            "hoc_ky",
        )

    assert read_records() == []
    write_file("HK1_2023_24", AUTUMN)
    write_file("HK3_2023_24", SUMMER)
    assert read_records() == [(1, "HK1_2023_24", AUTUMN), (2, "HK3_2023_24", SUMMER)]
    write_file("all", AUTUMN, SPRING)
    assert read_records() == [(3, "all", AUTUMN), (3, "all", SPRING)]
    assert read_records(AUTUMN) == [(1, "HK1_2023_24", AUTUMN)]
    assert read_records(SPRING) == [(3, "all", SPRING)]

    write_file(AUTUMN, AUTUMN)
    write_file(f"{SPRING}_1", SUMMER)
    (tmp_path / "taichinh_all.json").write_text(f"[{RECORD}")
    file_sets_df = FinanceFolder(spark, str(tmp_path)).read_sets(
        [AUTUMN, SPRING, "HK3-1999-00"]
    )
    assert values(file_sets_df, "file_set", "ma_sinh_vien") == [
        (AUTUMN, "HK1_2023_24"),
        (SPRING, f"{SPRING}_1"),
    ]
    assert (
        "taichinh_all.json is unusable" in caplog.text
        and "for HK3-1999-00" in caplog.text
    )


def test_export_is_split_into_envelopes_that_round_trip(spark, tmp_path, campus):
    for i in range(12):
        campus.student(f"S{i}")
        campus.fees(
            f"S{i}", AUTUMN if i else SUMMER, con_no=i, ngay_dong_cuoi="2024-01-31"
        )
    fact_df = campus.star().finance.drop(*schemas.FINANCE_ORDER)
    export_dir = Path(
        exports.export_finance(fact_df, str(tmp_path), records_per_envelope=3)
    )

    envelopes = [json.loads(file.read_text()) for file in export_dir.glob("*/*.json")]
    assert {envelope["metadata"]["hoc_ky"] for envelope in envelopes} == {
        AUTUMN,
        SUMMER,
        "all",
    }
    for envelope in envelopes:
        metadata, data = envelope["metadata"], envelope["data"]
        assert (
            metadata["schema_version"] == "3.0"
            and metadata["record_count"] == len(data) < 11
        )
        assert metadata["includes_hk3"] == any(
            record["hoc_ky"] == SUMMER for record in data
        )
        assert all(record.keys() == schemas.FINANCE_FIELDS.keys() for record in data)

    campus.rows[schemas.FINANCE_RESPONSES].clear()
    for file in export_dir.glob("export_name=all/*.json"):
        campus.response(file.read_text())
    assert values(campus.star().finance, *fact_df.columns) == values(fact_df)
