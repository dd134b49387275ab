"""Tests that report shuffle partitions scale with row count, keeping per-task memory bounded."""

import re

import pytest

from gradehouse.analytics import progress, queries
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources
from tests.campus import AUTUMN
from tests.support import executed_plans, values


@pytest.fixture
def sources(campus, monkeypatch):
    """Patch `Sources.from_folder` to return 20 attempts for any path, and set the target to two rows per task."""
    campus.course("C1")
    for i in range(20):
        campus.student(f"S{i}")
        campus.attempt(f"S{i}", "C1", AUTUMN, 7, diem_he_4=3)
    monkeypatch.setattr("gradehouse.operators.sizing.ROWS_PER_TASK", 2)
    sources = Sources.from_delivered(lambda name: campus.table(name).repartition(2))
    monkeypatch.setattr(Sources, "from_folder", lambda spark, folder: sources)
    return sources


def get_shuffle_partition_counts(plans):
    return set(
        map(
            int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", "\n".join(plans))
        )
    )


def test_tuition_billing_scales_shuffle_partitions_and_preserves_session_config(
    spark, sources
):
    with executed_plans(spark) as plans:
        original_conf = spark.conf.getAll
        assert values(queries.tuition_billing(spark, ""), "credits") == [3] * 20
        assert spark.conf.getAll == original_conf
    assert get_shuffle_partition_counts(plans) == {11}


def test_quality_gate_gpa_scales_shuffle_partitions(spark, sources):
    with executed_plans(spark) as plans:
        assert values(progress.compute_registrar_gpa(sources), "gpa_he_4") == [3] * 20
    assert get_shuffle_partition_counts(plans) == {11}


def test_registrar_gpa_summary_scales_shuffle_partitions(spark, sources):
    with executed_plans(spark) as plans:
        assert values(queries.registrar_gpa_summary(spark, ""), "gpa_he_4") == [3] * 20
    assert 11 in get_shuffle_partition_counts(plans)
