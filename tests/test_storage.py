"""Tests for atomic writes to tables and zones."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from gradehouse.operators.tally import RowCounters
from gradehouse.storage.files import Location, Manifest
from gradehouse.storage.scratch import materialise, scratch_folder
from gradehouse.storage.table import Table
from gradehouse.storage.zone import RunNotFound, Zone, make_run_id
from tests.support import create_df, values

SCHEMA = "id int, term bigint"


def create_failing_df(spark):
    """Return a DataFrame that causes a task failure partway through a write."""
    failing_id = when(col("id") < 7, col("id")).otherwise(raise_error("disk full"))
    return spark.range(0, 8, 1, 4).select(failing_id.alias("id"), lit(1).alias("term"))


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(spark, str(tmp_path), SCHEMA, partition_by="term")
    partitioned_table.replace(create_df(spark, SCHEMA, (1, 1), (2, 2), (3, 11)))
    return partitioned_table


@pytest.fixture
def zone(spark, tmp_path):
    return Zone(spark, str(tmp_path), {"first": SCHEMA, "second": SCHEMA})


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = Table(spark, str(tmp_path / "new"), SCHEMA).read()
    assert df.dtypes == [("id", "int"), ("term", "bigint")] and df.isEmpty()


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path, table):
    before_df = table.read()
    assert table.replace(before_df.withColumn("id", col("id") * 10)) == 3
    assert values(before_df, "id") == [1, 2, 3]
    assert values(Table(spark, str(tmp_path), SCHEMA, "term").read(), "id") == [
        10,
        20,
        30,
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="disk full"):
        table.replace(create_failing_df(spark))
    assert values(table.read(), "id") == [1, 2, 3]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    unchanged_files = {file for file in table.read().inputFiles() if "term=11" in file}
    table.replace_partitions(create_df(spark, SCHEMA, (4, 1)), [1, 2])
    assert values(table.read()) == [(3, 11), (4, 1)]
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())


def test_write_commits_when_row_count_metric_is_lost(spark, table, monkeypatch):
    monkeypatch.setattr(RowCounters, "__getitem__", lambda self, name: 0)
    assert table.replace(create_df(spark, SCHEMA, (4, 1))) == 1
    assert values(table.read()) == [(4, 1)]


def test_bucket_count_changes_only_on_full_overwrite(spark, tmp_path):
    def open_table(num_buckets):
        return Table(
            spark,
            str(tmp_path),
            "id bigint",
            bucket_by="id",
            buckets=lambda: num_buckets,
        )

    open_table(4).replace(spark.range(0, 50, 1, 1))
    open_table(3).append(spark.range(0, 50, 1, 1))
    ids_in_bucket = values(open_table(3).read_buckets_of(spark.range(1)), "id")
    assert (
        open_table(3).buckets() == 4
        and ids_in_bucket.count(0) == 2
        and len(ids_in_bucket) < 50
    )
    assert (
        open_table(3).replace(open_table(3).read()) == 100
        and open_table(4).buckets() == 3
    )


def test_superseded_writes_are_listed_but_not_removed(spark, table):
    table.append(create_df(spark, SCHEMA, (4, 1)))
    assert table.superseded() == []
    table.replace(table.read())
    assert [Path(folder).exists() for folder in table.superseded()] == [True, True]


def test_concurrent_commit_fails_for_stale_writer(spark, tmp_path):
    slow_writer, fast_writer = (
        Manifest(Location(spark, str(tmp_path))) for _ in range(2)
    )
    slow_writer.current()
    fast_writer.commit({"by": "fast"})
    with pytest.raises(FileExistsError):
        slow_writer.commit({"by": "slow"})
    assert slow_writer.current() == {"by": "fast"}


def test_run_ids_sort_chronologically():
    assert (
        make_run_id(datetime(2026, 3, 9, 2, 5))
        == "2026-03-09_02-05"
        < make_run_id(datetime(2026, 3, 9, 11))
    )


def test_rerun_overwrites_only_matching_run(spark, zone):
    one_row_df = create_df(spark, SCHEMA, (1, 1))
    two_row_df = create_df(spark, SCHEMA, (1, 1), (2, 2))
    zone.write("run-1", {"first": one_row_df})
    zone.write("run-2", {"first": one_row_df, "second": one_row_df})
    assert zone.write(
        "run-2", {"first": two_row_df, "second": two_row_df.limit(0)}
    ) == {"first": 2, "second": 0}

    assert zone.run_ids() == ["run-2", "run-1"]
    assert values(zone.contents()) == [
        ("run-1", "first", 1, False),
        ("run-2", "first", 2, True),
    ]
    assert zone.open()["second"].isEmpty()


def test_failed_run_is_not_visible_to_readers(spark, zone):
    with pytest.raises(RunNotFound):
        zone.open()
    zone.write("run-1", {"first": create_df(spark, SCHEMA, (1, 1))})
    with pytest.raises(Exception, match="disk full"):
        zone.write(
            "run-2",
            {
                "first": create_df(spark, SCHEMA, (2, 2)),
                "second": create_failing_df(spark),
            },
        )

    assert zone.open().run_id == "run-1"
    with pytest.raises(RunNotFound):
        zone.open("run-2")


def test_write_archive_splits_by_run_id_and_handles_special_characters(spark, zone):
    archive_df = create_df(
        spark,
        f"run_id string, {SCHEMA}",
        ("a/b: 100%", 1, 1),
        ("007", 2, 2),
        ("007", 3, 3),
    )
    assert zone.write_archive("first", archive_df) == ["007", "a/b: 100%"]
    assert values(zone.contents(), "run_id", "row_count") == [
        ("007", 2),
        ("a/b: 100%", 1),
    ]


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")
