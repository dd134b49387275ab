"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from gradehouse.analytics import queries as analytics
from gradehouse.names import TERM
from gradehouse.operators import joins
from gradehouse.operators.dedup import keep_last
from gradehouse.quality import queries as quality
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources
from gradehouse.warehouse import queries as warehouse
from tests.support import get_physical_plan, sample_folder, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so that Spark plans as it would for large tables."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


@pytest.fixture
def tables():
    return sample_folder("sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        warehouse.student_gpa,
        analytics.warned_student_follow_up,
        analytics.running_gpa_standing,
        analytics.retake_plan,
    ],
)
def test_report_scans_grades_once_and_shuffles_them_by_student_once(
    spark, tables, query
):
    plan = get_physical_plan(query(spark, tables))
    (read_schema,) = re.findall(rf"{schemas.GRADES}\.parquet.*ReadSchema: (.*)", plan)
    assert "diem_chu:" not in read_schema and "ngay_cham" not in read_schema

    shuffles_by_student = len(
        re.findall(r"Exchange hashpartitioning\(ma_sinh_vien#\d+, \d+\)", plan)
    )
    assert shuffles_by_student == 1 + plan.count(f"{schemas.STUDENTS}.parquet")
    assert not re.search(r"SortMergeJoin \[(ma_hoc_phan|ma_hoc_ky|ma_nganh)", plan)


def test_small_set_of_grade_violations_joins_enrolments_without_a_shuffle(
    spark, tables
):
    assert "hashpartitioning" not in get_physical_plan(
        quality.grade_rule_violations(spark, tables)
    )


def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, tables, monkeypatch
):
    sources = Sources.from_folder(spark, tables)

    def get_join_plan():
        return get_physical_plan(
            sources[schemas.ENROLMENTS].join(
                joins.broadcast_if_small(sources[schemas.TERMS]), TERM
            )
        )

    assert "Broadcast" in get_join_plan()
    monkeypatch.setattr(joins, "CATALOGUE_BYTES", 100)
    assert "Broadcast" not in get_join_plan()


@pytest.mark.parametrize("order", [["id"], ["part", "id"]])
def test_deduplication_uses_partial_aggregation_before_shuffle(spark, order):
    df = spark.range(9).selectExpr("id % 2 AS key", "id % 3 AS part", "id")
    _, map_side_plan = get_physical_plan(keep_last(df, ["key"], order)).split(
        "Exchange"
    )
    assert "partial" in map_side_plan.lower()


def test_anti_join_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS payload"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        unmatched_df = joins.anti_join(
            skewed_df, spark.range(60_000).toDF("key"), ["key"]
        )
        assert len(unmatched_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(unmatched_df)


def test_term_filter_is_pushed_down_to_source_scan(spark, tables):
    enrolments_df = Sources.from_folder(spark, tables).for_term("HK1-2024-25")[
        schemas.ENROLMENTS
    ]
    assert "EqualTo(ma_hoc_ky,HK1-2024-25)" in get_physical_plan(enrolments_df)
