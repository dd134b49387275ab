"""Run fault injection scenarios: write corrupted tables and report which faults the quality gate detects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, isnotnull, lit, when

from gradehouse.drills.delivery import build_corrupted_table, get_source_table_name
from gradehouse.drills.faults import QUALITY_GATE_SCENARIOS
from gradehouse.drills.injection import DEFAULT_SEED, FaultScenario, FaultInjection
from gradehouse.functions.columns import null_to_false, or_zero
from gradehouse.functions.numbers import percentage
from gradehouse.operators.joins import union_all
from gradehouse.quality.gate import LANDING_SUITES
from gradehouse.quality.rules import Suite, evaluate, load_suite
from gradehouse.session import run_concurrently, literal_frame
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources, to_raw_zone_format, deduplicate_feed
from gradehouse.storage.scratch import materialise
from gradehouse.storage.zone import Zone


def _load_scenario_rows(scenario: FaultScenario, sources: Sources) -> DataFrame:
    df = sources[scenario.dataset]
    return df if scenario.dataset in schemas.REGISTRAR else deduplicate_feed(df)


def plan_injections(
    sources: Sources, scenarios: Sequence[FaultScenario], seed: int = DEFAULT_SEED
) -> list[FaultInjection]:
    """Plan one injection per scenario. This is a report-only dry run until `write_corrupted_tables` is called."""
    return [
        FaultInjection(scenario, _load_scenario_rows(scenario, sources), seed)
        for scenario in scenarios
    ]


def write_corrupted_tables(
    injections: Sequence[FaultInjection], sources: Sources, zone: Zone, run_id: str
) -> dict[str, int]:
    """Write the corrupted copies as a run of source tables that any job can read, and return their row counts."""
    tables = {
        get_source_table_name(injection.drill.dataset): build_corrupted_table(
            injection, sources
        )
        for injection in injections
    }
    return zone.write(run_id, tables)


def combine_reports(injections: Sequence[FaultInjection]) -> DataFrame:
    """Union the injection reports of several datasets, with each row's key formatted as a string."""
    return union_all(
        injection.report().select(
            lit(injection.drill.dataset).alias("table_name"),
            concat_ws(":", *injection.drill.key).alias("row_id"),
            "fault",
            "old_value",
            "new_value",
        )
        for injection in injections
    )


def _compare_rule_counts(
    injection: FaultInjection, sources: Sources, suite: Suite
) -> DataFrame:
    """Return each fault's affected row count, and its detection rule's counts before and after injection.

    The corrupted table is read and landed like a real one. `own_rise` counts only the rows the fault affected.
    """
    dataset = injection.drill.dataset
    fault_records = [
        {
            "fault": fault.name,
            "rate": fault.rate,
            "mended_by": fault.mended_by,
            **dict(zip(("kind", "columns"), fault.watched_by or ())),
        }
        for fault in injection.faults
    ]
    source_df = materialise(build_corrupted_table(injection, sources), "delivery")
    landed_df = materialise(
        to_raw_zone_format(
            dataset, Sources.from_delivered(lambda _: source_df)[dataset]
        ),
        "landed",
    )
    baseline_df = to_raw_zone_format(dataset, injection.rows).withColumn(
        "sign", lit(-1)
    )
    corrupted_df = landed_df.withColumn("sign", lit(1))
    combined_df = baseline_df.unionByName(corrupted_df).join(
        injection.report(), list(injection.drill.key)
    )
    by_fault_df = materialise(
        evaluate(combined_df, suite, by=["sign", "fault"]), "by-fault"
    )

    before_df = (
        by_fault_df.filter("sign < 0")
        .groupBy("rule")
        .agg(F.sum("unexpected").alias("unexpected_before"))
    )
    increase_df = by_fault_df.groupBy("fault", "rule").agg(
        F.sum(col("sign") * col("unexpected")).alias("own_rise")
    )
    after_df = evaluate(landed_df, suite).drop("dataset")
    schema = "fault string, rate double, mended_by string, kind string, columns string"
    return (
        literal_frame(injection.rows.sparkSession, fault_records, schema)
        .join(injection.hits(), "fault", "left")
        .join(after_df.join(before_df, "rule"), ["kind", "columns"], "left")
        .join(increase_df, ["fault", "rule"], "left")
        .withColumn("dataset", lit(dataset))
    )


def build_detection_report(
    sources: Sources, seed: int = DEFAULT_SEED, suite_folder: str | None = None
) -> DataFrame:
    """Inject all twenty faults, run the quality gate's suites before and after, and classify each fault's outcome.

    A fault is 'caught' if its rule fails and violations increase in the affected rows; 'mended' if the load
    repairs it anyway; 'tolerated' if violations increase but the rule still passes; and 'unnoticed' otherwise.
    `detection_pct` is the percentage of faults caught, and is the same in every row.
    """
    suites = {
        suite.dataset: suite
        for suite in (load_suite(name, suite_folder) for name in LANDING_SUITES)
    }

    def evaluate_scenario(scenario: FaultScenario) -> DataFrame:
        df = _load_scenario_rows(scenario, sources)
        df = (
            df
            if scenario.dataset in schemas.REGISTRAR
            else materialise(df, scenario.dataset)
        )
        result_df = _compare_rule_counts(
            FaultInjection(scenario, df, seed), sources, suites[scenario.dataset]
        )
        return materialise(result_df, "gate-response")

    results = run_concurrently(
        sources[schemas.STUDENTS].sparkSession,
        evaluate_scenario,
        QUALITY_GATE_SCENARIOS,
    )
    violations_increased = null_to_false(col("own_rise") > 0)
    is_caught = violations_increased & ~col("success")
    outcome = (
        when(is_caught, "caught")
        .when(isnotnull("mended_by"), "mended")
        .when(violations_increased, "tolerated")
    )
    global_window = Window.partitionBy()
    return union_all(results.values()).select(
        "dataset",
        "fault",
        "rate",
        or_zero("rows_hit").alias("rows_hit"),
        "rule",
        col("minimum").cast("double"),
        "checked",
        "unexpected_before",
        "unexpected",
        "own_rise",
        percentage("unexpected", "checked").alias("unexpected_pct"),
        is_caught.alias("caught"),
        outcome.otherwise("unnoticed").alias("outcome"),
        "mended_by",
        percentage(
            count_if(is_caught).over(global_window), count("*").over(global_window)
        ).alias("detection_pct"),
    )
