"""Tests for streaming jobs across restarts, with late, duplicate and out-of-order data."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gradehouse.functions.statuses import WITHDRAWN
from gradehouse.names import ENROLMENT
from gradehouse.session import literal_frame
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources
from gradehouse.streaming.grades import (
    OverdueGradesStream,
    WarningStream,
    WeeklyMarkingStream,
)
from gradehouse.streaming.runtime import ROCKSDB_STATE_CONFIG, KeyedTable
from tests.campus import AUTUMN, SPRING, SPRING_2
from tests.support import (
    collect_by_key,
    executed_plans,
    create_df,
    sample_folder,
    settings,
    is_shuffled_before_join,
    is_shuffled_before_aggregation,
    values,
)


@pytest.fixture
def deliver(spark, campus, tmp_path):
    """Provide a helper that appends one batch per input to the inbox, then runs and returns a new job instance.

    With `crash`, the first attempt fails after writing the batch, forcing Spark to replay it.
    """

    def run_job(job_class, *input_batches, crash=False):
        class CrashingJob(job_class):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                raise OSError("the machine went away")

        input_dir = str(tmp_path / "inbox")
        job_args = (spark, str(tmp_path / "job"), campus.sources())
        for table, rows in zip(job_class.inputs, input_batches, strict=True):
            literal_frame(spark, rows, schemas.DELIVERED[table]).write.mode(
                "append"
            ).parquet(f"{input_dir}/{table}")
        if crash:
            with pytest.raises(StreamingQueryException, match="went away"):
                CrashingJob(*job_args).start(input_dir).awaitTermination()
        job = job_class(*job_args)
        job.start(input_dir).awaitTermination()
        return job

    return run_job


def test_compaction_retains_only_current_rows(spark, tmp_path):
    schema = "id int, owed int"
    debts_table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], listed="owed > 0", compact_after=2
    )
    for batch_id, rows in enumerate([[(1, 5), (2, 5), (3, 5)], [(1, 7)], [(2, 0)]]):
        debts_table.upsert(create_df(spark, schema, *rows), batch_id)
    assert (
        values(debts_table.read())
        == values(debts_table.table.read(), "id", "owed")
        == [(1, 7), (3, 5)]
    )


@pytest.mark.parametrize(
    ("kind", "large_tables"),
    [
        (WeeklyMarkingStream, [schemas.ENROLMENTS]),
        (WarningStream, [schemas.ENROLMENTS, "sinh_vien.parquet", "attempts/data"]),
    ],
)
def test_small_batch_avoids_full_shuffle_of_large_tables(
    spark, tmp_path, kind, large_tables
):
    sources = Sources.from_folder(spark, sample_folder("sf0.001"))
    job = kind(spark, str(tmp_path), sources)
    batch_df = sources[kind.inputs[0]]
    job.store(batch_df, 0)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        job.store(batch_df.limit(3), 1)
    for table in large_tables:
        assert any(table in plan for plan in plans) and not is_shuffled_before_join(
            plans, table
        )


def test_late_grade_is_aggregated_by_event_time_week(campus, deliver):
    def create_grade(score, graded_at):
        return campus.attempt("S1", "C1", AUTUMN, score, ngay_cham=graded_at)

    initial_batch = [
        create_grade(3, "2024-01-08T00:00:00"),
        create_grade(None, "2025-01-06T00:00:00"),
        create_grade(9, None),
    ]
    late_batch = [create_grade(4.5, "2024-01-14T23:59:59")]
    deliver(WeeklyMarkingStream, initial_batch)
    assert values(deliver(WeeklyMarkingStream, late_batch, crash=True).result()) == [
        ("C1", date(2024, 1, 8), 2, 1, 3.75),
        ("C1", date(2025, 1, 6), 1, 0, None),
    ]


def test_enrolments_and_grades_join_regardless_of_arrival_order(campus, deliver):
    on_time_id, late_id, ungraded_id = (
        campus.enrol(student, "C1", AUTUMN) for student in ("S1", "S2", "S3")
    )
    campus.enrol("S4", "C1", AUTUMN, trang_thai=WITHDRAWN)
    campus.enrol("S5", "C1", SPRING_2)
    first_enrolment, *other_enrolments = campus.rows[schemas.ENROLMENTS]

    def collect_overdue_grades(job):
        return collect_by_key(
            job.result(today=date(2024, 3, 4)), ENROLMENT, "days_waited", "state"
        )

    job = deliver(
        OverdueGradesStream,
        [first_enrolment],
        [campus.grade(late_id, 5, ngay_cham="2024-02-05T00:00:00")],
    )
    assert collect_overdue_grades(job) == {on_time_id: (50, "missing")}
    job = deliver(
        OverdueGradesStream,
        other_enrolments,
        [campus.grade(on_time_id, 5, ngay_cham="2024-02-04T23:00:00")],
        crash=True,
    )
    assert collect_overdue_grades(job) == {
        late_id: (22, "late"),
        ungraded_id: (50, "missing"),
    }
    assert any(Path(job.path).glob("checkpoint/state/**/*.sst"))
    assert not any(job.spark.conf.get(key, None) for key in ROCKSDB_STATE_CONFIG)


def test_gpa_increases_after_retake_and_is_removed_when_grade_is_nulled(
    campus, deliver
):
    campus.students("S1", "S2")
    campus.course("C1")
    initial_batch = [
        campus.attempt("S1", "C1", AUTUMN, 4),
        campus.attempt("S2", "C1", AUTUMN, 10),
    ]
    update_batch = [
        campus.attempt("S1", "C1", SPRING, 7),
        campus.attempt("S2", "C1", AUTUMN, None),
    ]
    assert values(deliver(WarningStream, initial_batch).result()) == [
        ("S1", 3, 1, True),
        ("S2", 3, 4, False),
    ]
    assert values(deliver(WarningStream, update_batch, crash=True).result()) == [
        ("S1", 3, 3, False)
    ]


def test_stored_attempts_are_not_shuffled_for_batch_with_many_students(
    spark, campus, deliver, monkeypatch
):
    monkeypatch.setattr("gradehouse.operators.joins.FEW_ROWS", 0)
    campus.student("S1")
    campus.course("C1")
    grades = [
        campus.attempt("S1", "C1", AUTUMN, 4),
        campus.attempt("S1", "C1", SPRING, 7),
    ]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        job = deliver(WarningStream, grades)
    assert values(job.result()) == [("S1", 3, 3, False)]
    assert not is_shuffled_before_aggregation(plans, "attempts/data")


def test_state_partition_count_scales_with_input_rows(campus, deliver, monkeypatch):
    monkeypatch.setattr("gradehouse.operators.sizing.ROWS_PER_TASK", 2)
    enrolment_ids = [campus.enrol(f"S{i}", "C1", AUTUMN) for i in range(20)]
    job = deliver(OverdueGradesStream, campus.rows[schemas.ENROLMENTS], [])
    assert values(job.result(today=date(2024, 3, 4)), ENROLMENT) == enrolment_ids
    assert len(list(Path(job.path).glob("checkpoint/state/0/[0-9]*"))) == 11
