"""Test helpers for starting Spark, comparing results with SQL, and inspecting small DataFrames and query plans."""

import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from gradehouse.session import build_session, literal_frame


def create_local_session(folder: Path) -> SparkSession:
    """Create a local SparkSession that stores its files under `folder`."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # On small test data, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def sample_folder(scale_factor: str) -> str:
    """Return the path of the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(folder: str, **overrides: str) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with a view per table in `folder`. `overrides` redefines tables as SQL over the `given_` views."""
    connection = duckdb.connect()
    table_names = [file.stem for file in Path(folder).glob("*.parquet")]
    for name in table_names:
        connection.execute(
            f"CREATE VIEW given_{name} AS FROM '{folder}/{name}.parquet'"
        )
    for name in table_names:
        connection.execute(
            f"CREATE VIEW {name} AS {overrides.get(name, f'FROM given_{name}')}"
        )
    return connection


def _exact_match_key(row: Iterable[Any]) -> tuple:
    return tuple(
        (
            tuple(cell)
            if isinstance(cell, list)
            else float if isinstance(cell, float) else cell
        )
        for cell in row
    )


def assert_same_rows(
    actual: Sequence[Iterable[Any]], expected: Sequence[Iterable[Any]]
) -> None:
    """Assert that the rows match in any order, comparing floats approximately and other values exactly."""
    actual_counts = Counter(map(_exact_match_key, actual))
    expected_counts = Counter(map(_exact_match_key, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"

    key_order = {key: index for index, key in enumerate(actual_counts)}

    def extract_floats(rows: Sequence[Iterable[Any]]) -> list[float]:
        ordered = sorted(
            (
                key_order[_exact_match_key(row)],
                [cell for cell in row if isinstance(cell, float)],
            )
            for row in rows
        )
        return [cell for _, cells in ordered for cell in cells]

    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-9
    )


def assert_matches_sql(df: DataFrame, folder: str, sql: str, **overrides: str) -> None:
    """Assert that `df` has the same columns (in order) and rows (in any order) as the DuckDB query result."""
    cursor = connect_duckdb(folder, **overrides).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(df.collect(), cursor.fetchall())


def create_df(spark: SparkSession, schema: str, *rows: Sequence[Any]) -> DataFrame:
    """Create a small DataFrame from tuples and a flat DDL schema such as 'id int, name string'."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return literal_frame(spark, [dict(zip(column_names, row)) for row in rows], schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as sorted tuples, or as scalars if one column is given. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(cell is not None, cell) for cell in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map the unique `key` column to a tuple of the selected columns, or to a scalar if one column is given."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def apply_column_function(
    spark: SparkSession,
    function: Callable[[str], Column],
    inputs: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function to each input and return a mapping from input to output."""
    inputs = list(inputs)
    df = create_df(spark, f"place int, input {data_type}", *enumerate(inputs))
    return {
        inputs[index]: output
        for index, output in df.select("place", function("input")).collect()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final plans of all queries in the block, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() + 1 if executions.nonEmpty() else 0

    start_id = get_next_execution_id()
    with settings(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield plans
    new_executions = map(
        status_store.execution, range(start_id, get_next_execution_id())
    )
    descriptions = [
        execution.get().physicalPlanDescription()
        for execution in new_executions
        if execution.isDefined()
    ]
    plans += [plan.rsplit("== Initial Plan ==", 1)[0] for plan in descriptions]


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        context._jsc.sc().statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        context._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
    ]


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records its jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle bytes its jobs write."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def is_shuffled_before_join(plans: Iterable[str], table: str) -> bool:
    """Return whether any plan shuffles a scan of the table before a join has filtered it."""
    for plan in plans:
        ancestors: dict[int, str] = {}
        for line in plan.splitlines():
            depth = len(line) - len(line.lstrip(" :+-"))
            ancestors = {
                level: operator
                for level, operator in ancestors.items()
                if level < depth
            }
            if (
                "FileScan" in line
                and table in line
                and list(ancestors.values())[-1:] == ["Exchange"]
            ):
                return True
            if operator := re.search(r"\bExchange|Join\b", line):
                ancestors[depth] = operator[0]
    return False


def is_shuffled_before_aggregation(plans: Iterable[str], table: str) -> bool:
    """Return whether any plan hash-partitions the table before aggregating it. At least one plan must scan it."""
    nearest_ancestors = []
    for plan in plans:
        ancestors: dict[int, str] = {}
        for line in plan.splitlines():
            depth = len(line) - len(line.lstrip(" :+-"))
            ancestors = {
                level: operator
                for level, operator in ancestors.items()
                if level < depth
            }
            if "FileScan" in line and table in line:
                nearest_ancestors.append(list(ancestors.values())[-1:])
            elif operator := re.search(
                r"\bExchange hash|BroadcastExchange|Aggregate", line
            ):
                ancestors[depth] = operator[0]
    assert nearest_ancestors, f"no plan scans {table}"
    return ["Exchange hash"] in nearest_ancestors
