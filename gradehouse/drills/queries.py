"""Run fault injection scenarios on a folder of source tables. Corrupted copies are written to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from gradehouse.drills import faults, runs
from gradehouse.drills.injection import FaultScenario, FaultInjection
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources
from gradehouse.storage.scratch import scratch_folder
from gradehouse.storage.zone import Zone, make_run_id


def _run_scenarios(
    spark: SparkSession, data_dir: str, dry_run: bool, *scenarios: FaultScenario
) -> list[FaultInjection]:
    sources = Sources.from_folder(spark, data_dir)
    injections = runs.plan_injections(sources, scenarios)
    if not dry_run:
        zone = Zone(spark, scratch_folder(spark, "drill"), schemas.DELIVERED)
        runs.write_corrupted_tables(injections, sources, zone, make_run_id())
    return injections


def inject_registrar_faults(
    spark: SparkSession, data_dir: str, dry_run: bool = False
) -> DataFrame:
    """Inject faults into copies of the student and grade tables and return a per-row report."""
    return runs.combine_reports(
        _run_scenarios(
            spark, data_dir, dry_run, faults.STUDENT_FAULTS, faults.GRADE_FAULTS
        )
    )


def inject_conduct_faults(
    spark: SparkSession, data_dir: str, dry_run: bool = False
) -> DataFrame:
    """Inject faults into a copy of the conduct feed and return a per-record report."""
    return _run_scenarios(spark, data_dir, dry_run, faults.CONDUCT_FAULTS)[0].report()


def inject_finance_faults(
    spark: SparkSession, data_dir: str, dry_run: bool = False
) -> DataFrame:
    """Inject faults into a copy of the finance feed and return a per-record report."""
    return _run_scenarios(spark, data_dir, dry_run, faults.FINANCE_FAULTS)[0].report()


def inject_everyday_noise(
    spark: SparkSession, data_dir: str, dry_run: bool = False
) -> DataFrame:
    """Inject orphans, duplicates, encoding errors and format variants into copies of the enrolments and both feeds."""
    return runs.combine_reports(
        _run_scenarios(spark, data_dir, dry_run, *faults.NOISE_SCENARIOS)
    )


def fault_detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject all twenty faults and report which ones the quality gate detects."""
    return runs.build_detection_report(Sources.from_folder(spark, data_dir))
