"""Tests that loads avoid unnecessary shuffle and write volume."""

import pytest

from gradehouse.names import (
    COMPONENTS,
    COURSE,
    ENROLMENT,
    INSTRUCTOR,
    RETAKE,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.operators import joins
from gradehouse.operators.compact import pack_scores, unpack_scores
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources
from gradehouse.storage.table import Table
from gradehouse.storage.zone import Zone
from gradehouse.warehouse import conform
from tests.campus import AUTUMN, SPRING
from tests.support import (
    measure_shuffle_bytes,
    create_df,
    measure_shuffle_rows,
    settings,
    values,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so that Spark plans as it would for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_term_filter_does_not_shuffle_grades_from_other_terms(spark):
    term_expr = f"IF(id % 100 = 7, '{SPRING}', '{AUTUMN}') AS {TERM}"
    enrolments = spark.range(10_000).selectExpr(f"id AS {ENROLMENT}", term_expr)
    feed = create_df(spark, "hoc_ky string", (SPRING,))
    tables = {
        schemas.ENROLMENTS: enrolments,
        schemas.GRADES: spark.range(10_000).toDF(ENROLMENT),
    }
    grades = Sources.of(
        tables | {schemas.CONDUCT: feed, schemas.FINANCE: feed}
    ).for_term(SPRING)[schemas.GRADES]
    assert values(grades, ENROLMENT) == list(range(7, 10_000, 100))
    assert measure_shuffle_rows(spark, grades.collect) < 1_000


@pytest.mark.parametrize(
    "wanted", [[], [None], [5, 5, None], [-(2**63), -3, 6, 2**63 - 1]]
)
def test_filter_by_ids_is_exact_across_full_bigint_range(spark, wanted):
    ids = [None, -(2**63), -4, -3, 0, 5, 5, 6, 2**63 - 2, 2**63 - 1]
    matched_df = joins.filter_by_ids(
        create_df(spark, "id bigint", *zip(ids)),
        create_df(spark, "id bigint", *zip(wanted)),
        "id",
    )
    assert values(matched_df, "id") == [
        row_id for row_id in ids if row_id is not None and row_id in wanted
    ]


def parquet_bytes(directory):
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_table_stores_sequential_keys_in_under_one_bit_each(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(0, 100_000, 1, 1))
    assert values(table.read(), "id") == list(range(100_000))
    assert parquet_bytes(tmp_path) < 100_000 / 8


def test_score_packing_round_trips_every_representable_value(spark):
    scores = [
        f"CAST(NULLIF((id + {n * 77}) % 20000 - 10000, -10000) * 0.01 AS decimal(4,2)) s{n}"
        for n in range(7)
    ]
    df = spark.range(20_000).selectExpr("id / 7 AS ratio", *scores)
    unpacked_df = unpack_scores(pack_scores(df, df.columns).repartition(3), df.columns)
    assert unpacked_df.dtypes == df.dtypes and values(unpacked_df) == values(df)


def test_grade_load_shuffles_fewer_bytes_than_unpacked_baseline(spark):
    scores = [
        f"CAST(pmod(hash(id, '{name}'), 1001) * 0.01 AS decimal(4,2)) {name}"
        for name in (*COMPONENTS, TOTAL)
    ]
    keys = [
        f"string(id DIV 10) {STUDENT}",
        f"string(id % 10) {COURSE}",
        f"'{AUTUMN}' {TERM}",
        f"'T1' {INSTRUCTOR}",
    ]
    grades = spark.range(20_000).selectExpr(
        "id ma_diem", f"id {ENROLMENT}", f"false {RETAKE}", *scores
    )
    enrolments = spark.range(20_000).selectExpr(f"id {ENROLMENT}", *keys)
    baseline = grades.join(enrolments, ENROLMENT).repartition(4, STUDENT)
    conformed = conform.grades(grades, enrolments, 4)
    assert measure_shuffle_bytes(
        spark, conformed.collect
    ) < 0.9 * measure_shuffle_bytes(spark, baseline.collect)
    assert values(conformed) == values(conform.grades(grades, enrolments))


def test_archived_runs_are_stored_as_compactly_as_landed_runs(spark, tmp_path):
    zone = Zone(spark, str(tmp_path), {"extract": "id bigint"})
    assert zone.write_archive(
        "extract", spark.range(0, 100_000, 1, 1).selectExpr("'n1' run_id", "id")
    ) == ["n1"]
    assert values(zone.open()["extract"], "id") == list(range(100_000))
    assert parquet_bytes(tmp_path) < 100_000 / 8
