"""Test that fact tables stay bucketed by student from staging onwards, so downstream steps need no shuffle."""

import re

import pytest

from gradehouse.functions.statuses import GRADUATED
from gradehouse.names import STUDENT
from gradehouse.sources import schemas
from gradehouse.storage.table import Table
from gradehouse.warehouse import conform, model
from gradehouse.warehouse.dimensions import merge_dimensions
from tests.campus import AUTUMN
from tests.support import executed_plans, values

GRADES = model.GRADE_FACT


def test_unclustered_table_keeps_bucket_layout_until_replaced(spark, tmp_path):
    def open_table(clustered):
        return Table(
            spark,
            str(tmp_path / "it's a table"),
            "id bigint",
            None,
            "id",
            lambda: 4,
            clustered,
        )

    open_table(False).replace(spark.range(20))
    open_table(True).append(spark.range(20, 40))
    for clustered in (False, True):
        assert open_table(True).is_clustered() == clustered
        assert {7, 27} <= set(
            values(open_table(True).read_buckets_of(spark.range(7, 28, 20)), "id")
        )
        assert values(open_table(True).read().groupBy("id").count(), "id") == list(
            range(40)
        )
        open_table(True).replace(open_table(True).read())


def test_hot_student_key_is_deduplicated_before_shuffle(spark, campus):
    campus.enrol("S1", "C1", AUTUMN)
    duplicates_df = (
        spark.range(50_000)
        .toDF("ma_dang_ky")
        .crossJoin(campus.table(schemas.ENROLMENTS).drop("ma_dang_ky"))
    )
    conformed_df = conform.conform_table(
        campus.sources().replacing({schemas.ENROLMENTS: duplicates_df}),
        model.ENROLMENT_FACT.name,
        8,
    )
    with executed_plans(spark) as plans:
        assert values(conformed_df, STUDENT, "ma_dang_ky") == [("S1", 0)]
    assert "partial_min_by" in plans[-1].rsplit("Exchange hash", 1)[1]
