"""Tests for merges into the warehouse dimension and fact tables."""

from datetime import date

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from gradehouse.functions.statuses import GRADUATED, ON_LEAVE, STUDYING
from gradehouse.names import ENROLMENT, STATUS, STUDENT, TERM, TOTAL
from gradehouse.quality.integrity import check_warehouse
from gradehouse.sources import schemas
from gradehouse.storage.table import Table
from gradehouse.warehouse import conform, facts, model
from gradehouse.warehouse.dimensions import (
    merge_dimension,
    merge_dimensions,
    sync_statuses,
)
from gradehouse.warehouse.star import KeyedSourceStar, rebuild_summary
from tests.campus import AUTUMN, SPRING
from tests.support import collect_by_key, executed_plans, values

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 3, day) for day in (16, 17, 18))
STUDENTS = model.STUDENT_DIMENSION
GRADES = model.GRADE_FACT


@pytest.fixture
def warehouse(spark, tmp_path):
    return model.Warehouse(spark, str(tmp_path))


def merge(warehouse, campus, dimension, effective_date=MONDAY):
    return merge_dimension(
        warehouse,
        dimension,
        conform.conform_table(campus.sources(), dimension.name),
        effective_date,
    )


def test_course_merge_preserves_surrogate_key_and_updates_only_mutable_attributes(
    warehouse, campus
):
    course = campus.course("B", 3)
    merge(warehouse, campus, model.COURSE_DIMENSION)
    course.update(so_tin_chi=4, ma_khoa=None, bat_buoc=False)
    campus.course("A", 2, bat_buoc=None)

    assert merge(warehouse, campus, model.COURSE_DIMENSION) == {
        "rows": 2,
        "inserted": 1,
        "versioned": 0,
    }
    columns = ("ma_hoc_phan", "hoc_phan_key", "so_tin_chi", "ten_khoa", "loai_hoc_phan")
    assert values(warehouse.members(model.COURSE_DIMENSION), *columns) == [
        ("A", 2, 2, "Computing", "Tu chon"),
        ("B", 1, 4, None, "Bat buoc"),
    ]


def test_daily_changes_create_contiguous_scd2_versions(warehouse, campus):
    student = campus.student("S1")
    for effective_date, status in (
        (MONDAY, STUDYING),
        (TUESDAY, ON_LEAVE),
        (WEDNESDAY, STUDYING),
    ):
        student[STATUS] = status
        merge(warehouse, campus, STUDENTS, effective_date)

    versions_df = warehouse.read(STUDENTS.name)
    assert values(
        versions_df, "phien_ban", STATUS, "ngay_hieu_luc", "ngay_het_hieu_luc"
    ) == [
        (1, STUDYING, MONDAY, TUESDAY),
        (2, ON_LEAVE, TUESDAY, WEDNESDAY),
        (3, STUDYING, WEDNESDAY, None),
    ]
    assert len(set(values(versions_df, STUDENTS.key))) == 3

    merge(warehouse, campus, STUDENTS, WEDNESDAY)
    assert values(warehouse.read(STUDENTS.name)) == values(versions_df)


def test_status_sync_uses_exact_comparison_and_ignores_other_changes(warehouse, campus):
    updated_student = campus.student("S1")
    null_status_student = campus.student("S2")
    merge(warehouse, campus, STUDENTS)
    updated_student.update({STATUS: f"{STUDYING} ", "email": "new@example.edu"})
    null_status_student[STATUS] = None
    campus.student("S3")

    assert [
        sync_statuses(warehouse, campus.table(schemas.STUDENTS), TUESDAY)
        for _ in range(2)
    ] == [1, 0]
    assert collect_by_key(
        warehouse.members(STUDENTS), STUDENT, "phien_ban", STATUS, "email"
    ) == {
        "S1": (2, f"{STUDYING} ", "S1@example.edu"),
        "S2": (1, STUDYING, "S2@example.edu"),
    }


@pytest.mark.parametrize(
    "few_changes", [facts.FEW_CHANGES, 1], ids=["broadcast", "shuffled"]
)
def test_upsert_preserves_row_identity_and_rewrites_only_changed_terms(
    warehouse, campus, monkeypatch, few_changes
):
    monkeypatch.setattr(facts, "FEW_CHANGES", few_changes)
    campus.students("S1", "S2")
    campus.course("C1")
    campus.attempt("S1", "C1", AUTUMN, 5)
    campus.attempt("S1", "C1", SPRING, None)
    merge_dimensions(warehouse, campus.sources())
    facts.upsert_fact(
        warehouse, GRADES, conform.conform_table(campus.sources(), GRADES.name)
    )
    before_df = warehouse.read(GRADES.name)

    campus.attempt("S1", "C1", SPRING, 8)
    campus.grade(campus.enrol("S2", "C1", SPRING, ma_giang_vien="unknown"), 6)
    campus.attempt("S9", "C1", SPRING, 7)
    counts = facts.upsert_fact(
        warehouse, GRADES, conform.conform_table(campus.sources(), GRADES.name)
    )
    after_df = warehouse.read(GRADES.name)

    assert counts == {
        "inserted": 1,
        "updated": 1,
        "unchanged": 1,
        "repointed": 0,
        "unresolved": 1,
    }
    expected = [
        ("S1", AUTUMN, 5, "T1"),
        ("S1", SPRING, 8, "T1"),
        ("S2", SPRING, 6, None),
    ]
    assert values(after_df, STUDENT, TERM, TOTAL, "ma_giang_vien") == expected
    preserved_columns = (
        STUDENT,
        TERM,
        GRADES.key,
        ENROLMENT,
        "ngay_load",
        "nguon_du_lieu",
    )
    assert values(after_df, *preserved_columns)[:2] == values(
        before_df, *preserved_columns
    )
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1


def test_replace_term_with_empty_input_clears_partition(warehouse, campus):
    fact = model.CONDUCT_FACT
    campus.student("S1")
    campus.conduct("S1", AUTUMN, 70)
    campus.conduct("S1", SPRING, 80)
    conformed_df = conform.conform_table(campus.sources(), fact.name)
    merge_dimensions(warehouse, campus.sources(), fact.dimensions)
    facts.upsert_fact(warehouse, fact, conformed_df)

    assert facts.replace_term(warehouse, fact, conformed_df.limit(0), AUTUMN) == 0
    assert values(warehouse.read(fact.name), TERM) == [SPRING]


def test_summary_from_sources_uses_current_surrogate_key(warehouse, campus):
    student = campus.student("S1")
    campus.course("C1")
    campus.attempt("S1", "C1", AUTUMN, 7)
    merge_dimensions(
        warehouse, campus.sources(), [model.TERM_DIMENSION, STUDENTS], MONDAY
    )
    student[STATUS] = GRADUATED
    merge(warehouse, campus, STUDENTS, TUESDAY)

    assert rebuild_summary(warehouse, KeyedSourceStar(campus.sources(), warehouse)) == 1
    keys_by_version = collect_by_key(
        warehouse.read(STUDENTS.name), "phien_ban", STUDENTS.key
    )
    assert values(warehouse.read(model.SUMMARY), STUDENTS.key, "gpa_he_4") == [
        (keys_by_version[2], 3)
    ]


def test_single_student_change_rewrites_only_affected_bucket(spark, warehouse, campus):
    fact = model.CONDUCT_FACT
    students = [campus.student(f"S{i}") for i in range(40)]
    conduct_rows = [
        campus.conduct(student[STUDENT], term, 70)
        for student in students
        for term in (AUTUMN, SPRING)
    ]

    def upsert_and_list_files():
        facts.upsert_fact(
            warehouse, fact, conform.conform_table(campus.sources(), fact.name)
        )
        return set(warehouse.read(fact.name).inputFiles())

    merge_dimensions(warehouse, campus.sources(), fact.dimensions, MONDAY)
    initial_files = upsert_and_list_files()
    conduct_rows[0]["diem_ren_luyen"] = 90
    files_after_update = upsert_and_list_files()
    students[0][STATUS] = GRADUATED
    merge(warehouse, campus, STUDENTS, TUESDAY)
    assert facts.repoint_facts(warehouse)[fact.name] == 2
    files_after_repoint = set(warehouse.read(fact.name).inputFiles())

    assert (
        len(initial_files)
        == len(files_after_update)
        == len(files_after_repoint)
        == 2 * model.MIN_BUCKETS
    )
    assert (
        len(initial_files - files_after_update),
        len(files_after_update - files_after_repoint),
    ) == (1, 2)
    with executed_plans(spark) as plans:
        facts.repoint_facts(warehouse)
    assert plans and not any(fact.name in plan for plan in plans)


def test_fact_keys_stay_unique_and_stable_with_many_terms_and_courses(spark, tmp_path):
    warehouse = model.Warehouse(spark, str(tmp_path), buckets=1)
    fact = model.ENROLMENT_FACT
    natural_keys_df = spark.range(70_000).selectExpr(
        f"id AS {ENROLMENT}",
        f"'S1' AS {STUDENT}",
        "format_string('C%05d', id) AS ma_hoc_phan",
        f"format_string('T%03d', id % 600) AS {TERM}",
        "'nobody' AS ma_giang_vien",
    )
    for dimension in (model.TERM_DIMENSION, model.COURSE_DIMENSION, STUDENTS):
        members_df = (
            natural_keys_df.select(dimension.code)
            .distinct()
            .to(StructType.fromDDL(dimension.staged_schema))
        )
        merge_dimension(warehouse, dimension, members_df)
    enrolments_df = natural_keys_df.withColumn(
        TERM, expr(f"IF({ENROLMENT} % 2 = 0, 'T000', 'T599')")
    )

    facts.upsert_fact(warehouse, fact, enrolments_df.filter(f"{ENROLMENT} % 3 > 0"))
    initial_key_map = collect_by_key(warehouse.read(fact.name), fact.key, ENROLMENT)
    facts.upsert_fact(warehouse, fact, enrolments_df)
    final_key_map = collect_by_key(warehouse.read(fact.name), fact.key, ENROLMENT)
    assert (
        len(final_key_map) == 70_000 and initial_key_map.items() < final_key_map.items()
    )
    assert warehouse.read(fact.name).selectExpr(
        "max(hoc_ky_key)", "max(hoc_phan_key)"
    ).first() == (600, 70_000)


def test_append_new_enrolments_deduplicates_by_key(spark, campus, tmp_path):
    table = Table(spark, str(tmp_path), schemas.REGISTRAR[schemas.ENROLMENTS])
    campus.enrol("S1", "C1", AUTUMN)
    facts.append_new_enrolments(table, campus.table(schemas.ENROLMENTS))
    for student in ("s1 ", "s2", "S2", None):
        campus.enrol(student, "C1", AUTUMN)

    counts = [
        facts.append_new_enrolments(table, campus.table(schemas.ENROLMENTS))
        for _ in range(2)
    ]
    assert counts == [{"added": 1, "ignored": 4}, {"added": 0, "ignored": 5}]
    assert values(table.read(), STUDENT, ENROLMENT) == [("S1", 1), ("S2", 3)]
