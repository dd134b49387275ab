"""The command line: one sub-command per job, for a scheduler or an operator to call."""

import argparse
import json
import logging
import os
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, to_json

from gradehouse.analytics import money, progress, results, retakes, standing
from gradehouse.analytics.views import VIEWS, register_views
from gradehouse.drills import runs as drills
from gradehouse.drills.faults import QUALITY_GATE_SCENARIOS
from gradehouse.models import difficulty, forecast, predictions, segments
from gradehouse.plans import jobs
from gradehouse.plans.lake import Lake
from gradehouse.quality import gate, integrity, metrics
from gradehouse.quality.audit import audit_sources
from gradehouse.quality.star_audit import audit_star
from gradehouse.session import build_session, literal_frame
from gradehouse.sources import exports, finance, schemas
from gradehouse.sources.bundle import Sources, deduplicate_feed
from gradehouse.sources.finance_index import BY_STUDENT, BY_TERM, REQUEST_SCHEMA
from gradehouse.sources.registrar import RegistrarDatabase
from gradehouse.storage.zone import RunNotFound, make_run_id
from gradehouse.streaming.feeds import ConductStream, DebtStream, StatusStream
from gradehouse.streaming.grades import (
    OverdueGradesStream,
    WarningStream,
    WeeklyMarkingStream,
)
from gradehouse.warehouse.model import FINANCE_FACT
from gradehouse.warehouse.rejects import account_for_rows
from gradehouse.warehouse.star import StoredStar

log = logging.getLogger(__name__)

# The environment variables that hold the database login, which thus stays out of process lists and logs.
JDBC_CREDENTIAL_ENV_VARS = {
    "user": "GRADEHOUSE_JDBC_USER",
    "password": "GRADEHOUSE_JDBC_PASSWORD",
}

MAX_DISPLAY_ROWS = 100

REPORTS = {
    **VIEWS,
    "hardest-courses": results.hardest_courses,
    "instructor-results": results.instructor_results,
    "results-rollup": results.results_rollup,
    "score-percentiles": results.score_percentiles,
    "standing": standing.running_standing,
    "attempts": retakes.attempt_sequence,
    "outstanding-failures": retakes.outstanding_failures,
    "retake-plan": retakes.retake_plan,
    "progress": progress.programme_progress,
    "billing": money.tuition_billing,
    "scholarships": money.scholarship_allocation,
    "course-difficulty": difficulty.course_difficulty,
    "warning-forecast": forecast.warning_forecast,
    "segments": segments.student_segments,
}

STREAMS = {
    "conduct": ConductStream,
    "debt": DebtStream,
    "statuses": StatusStream,
    "marking": WeeklyMarkingStream,
    "overdue": OverdueGradesStream,
    "warnings": WarningStream,
}

Arguments = argparse.Namespace


def _load_sources(lake: Lake, args: Arguments, term: str | None = None) -> Sources:
    if args.tables:
        sources = Sources.from_folder(lake.spark, args.tables)
        read_gpa = partial(
            lake.spark.read.parquet, f"{args.tables}/{schemas.REGISTRAR_GPA}.parquet"
        )
    elif args.jdbc_url and args.conduct_folder and args.finance_folder:
        login = {
            key: os.environ[variable]
            for key, variable in JDBC_CREDENTIAL_ENV_VARS.items()
            if variable in os.environ
        }
        registrar = RegistrarDatabase(
            lake.spark, args.jdbc_url, login, args.jdbc_connections
        )
        sources = Sources.from_systems(
            registrar, args.conduct_folder, args.finance_folder, term
        )
        read_gpa = registrar.read_gpa
    else:
        raise ValueError(
            "name the sources: --tables, or --jdbc-url with --conduct-folder and --finance-folder"
        )
    return (
        sources.replacing({schemas.REGISTRAR_GPA: read_gpa()})
        if args.with_gpa
        else sources
    )


def nightly(lake: Lake, args: Arguments) -> dict:
    """Land, validate, conform and load all sources."""
    return jobs.run_nightly(lake, _load_sources(lake, args), args.run_id, args.day)


def load(lake: Lake, args: Arguments) -> dict:
    """Load past the quality gate: everything, one term, or a run that is already landed."""
    sources = None if args.mode == jobs.RESUME else _load_sources(lake, args, args.term)
    return jobs.run_load(lake, sources, args.mode, args.term, args.run_id, args.day)


def restart(lake: Lake, args: Arguments) -> dict:
    """Finish an interrupted load from its staged run."""
    return jobs.restart_load(lake, args.run_id, args.day)


def weekly(lake: Lake, args: Arguments) -> DataFrame:
    """Sync statuses, rebuild and validate the summary, and report the key figures."""
    return jobs.run_weekly(
        lake, _load_sources(lake, args)[schemas.STUDENTS], args.run_id, args.day
    )


def stream(lake: Lake, args: Arguments) -> DataFrame:
    """Bring a streamed table up to date with the files in an inbox."""
    job = STREAMS[args.name](
        lake.spark,
        f"{lake.path}/streams/{args.name}",
        _load_sources(lake, args),
        args.buckets,
    )
    job.start(args.inbox, args.every, args.files_per_batch).awaitTermination()
    return job.result()


def validate(lake: Lake, args: Arguments) -> DataFrame:
    """Check a landed run against the quality suites."""
    run = lake.raw.open(args.run_id)
    verdict = gate.validate_run(run, lake.rule_results, lake.suite_folder)
    if verdict.status != gate.OK:
        raise gate.QualityGateError(run.run_id, verdict)
    return gate.suite_report(
        gate.latest_results(lake.rule_results, run.run_id), gate.suites_for(run)
    )


def constraints(lake: Lake, args: Arguments) -> DataFrame:
    """List the broken keys, references and value constraints of the warehouse or of a landed run."""
    if args.zone == "raw":
        return integrity.check_registrar(lake.raw.open(args.run_id), args.day).filter(
            "violations > 0"
        )
    return integrity.check_warehouse(lake.warehouse).filter("violations > 0")


def keys(lake: Lake, args: Arguments) -> DataFrame:
    """Audit the warehouse for doubled rows, dangling keys and facts on closed student versions."""
    return audit_star(lake.warehouse, lake.star_findings).orderBy("table_name", "rule")


def audit(lake: Lake, args: Arguments) -> DataFrame:
    """Check the three sources against each other."""
    audit_sources(_load_sources(lake, args), lake.findings)
    return lake.findings.read().orderBy("severity", "check_name")


def rejects(lake: Lake, args: Arguments) -> DataFrame:
    """Count the source rows by what a load makes of them, and quarantine those it rejects."""
    return account_for_rows(_load_sources(lake, args), lake.quarantine).orderBy(
        "table_name", "outcome"
    )


def drill(lake: Lake, args: Arguments) -> DataFrame:
    """Report which injected faults the quality gate would catch. The sources stay untouched."""
    sources = _load_sources(lake, args)
    if not args.dry_run:
        drills.write_corrupted_tables(
            drills.plan_injections(sources, QUALITY_GATE_SCENARIOS),
            sources,
            lake.drills,
            args.run_id or make_run_id(),
        )
    return drills.build_detection_report(sources, suite_folder=lake.suite_folder)


def export(lake: Lake, args: Arguments) -> dict:
    """Export the conduct records as CSV and the finance fact as JSON."""
    sources = _load_sources(lake, args)
    folder = f"{lake.path}/exports"
    records = deduplicate_feed(sources[schemas.CONDUCT])
    return {
        "conduct": exports.export_conduct(
            records, sources[schemas.TERMS], f"{folder}/conduct"
        ),
        "finance": exports.export_finance(
            lake.warehouse.read(FINANCE_FACT.name), f"{folder}/finance"
        ),
    }


def fees(lake: Lake, args: Arguments) -> DataFrame:
    """Look up a student's or a term's finance records in the index, or else list its terms. Sources rebuild it."""
    index = lake.finance_index
    if args.tables or args.jdbc_url or not index.table.exists():
        index.rebuild(_load_sources(lake, args)[schemas.FINANCE])
    if not (args.student or args.term):
        return index.terms()
    request = {
        "kind": BY_STUDENT if args.student else BY_TERM,
        "request": args.student or args.term,
    }
    records = index.look_up(literal_frame(lake.spark, [request], REQUEST_SCHEMA)).drop(
        *request
    )
    return finance.filter_by_term(records, args.term) if args.term else records


def runs(lake: Lake, args: Arguments) -> DataFrame:
    """List what each run in the raw zone holds, newest first."""
    return lake.raw.contents().orderBy(desc("run_id"), "dataset")


def alerts(lake: Lake, args: Arguments) -> DataFrame:
    """List the runs, newest first, with the alerts that their metrics raise."""
    stored = lake.metrics.read()
    metrics.warn_of_slow_transforms(stored)
    return metrics.run_alerts(stored).orderBy("run_id", ascending=False)


def superseded(lake: Lake, args: Arguments) -> dict:
    """List the warehouse folders that hold no current row, for a retention policy to expire."""
    return {name: table.superseded() for name, table in lake.warehouse.tables.items()}


def report(lake: Lake, args: Arguments) -> DataFrame:
    """Compute a view or a report from the warehouse."""
    return REPORTS[args.name](StoredStar(lake.warehouse))


def predict(lake: Lake, args: Arguments) -> DataFrame:
    """Predict next term's warnings, a term's exam scores, or who will drop out."""
    star = StoredStar(lake.warehouse)
    if args.warnings_after:
        return predictions.predict_next_warning(star, args.warnings_after)
    if args.exams_of:
        return predictions.predict_exams(star, args.exams_of)
    return predictions.predict_dropout(star, args.dropout_from)


def sql(lake: Lake, args: Arguments) -> DataFrame:
    """Run a Spark SQL statement over the warehouse's tables and views."""
    register_views(StoredStar(lake.warehouse))
    return lake.spark.sql(args.statement)


def _build_parser() -> argparse.ArgumentParser:
    lake, sources, run, day, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument(
        "--lake", required=True, help="root path of the zones and the warehouse"
    )
    lake.add_argument("--suites", help="local folder of edited quality suites")
    lake.add_argument(
        "--buckets",
        type=int,
        help="hash buckets of new facts, stream state and the finance index",
    )
    sources.add_argument("--tables", help="folder of delivered Parquet tables")
    sources.add_argument("--jdbc-url", help="the registrar's database")
    sources.add_argument(
        "--jdbc-connections",
        type=int,
        default=RegistrarDatabase.connections,
        help="per table",
    )
    sources.add_argument(
        "--with-gpa",
        action="store_true",
        help="land and check the registrar's GPA table too",
    )
    sources.add_argument("--conduct-folder", help="the student office's CSV files")
    sources.add_argument(
        "--finance-folder", help="the fee portal's saved JSON responses"
    )
    run.add_argument(
        "--run-id", help="by default a new id, or the latest run where one is read"
    )
    day.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the day to act on, as yyyy-mm-dd; by default today",
    )
    output.add_argument(
        "--output",
        help=f"new folder for the whole result; else {MAX_DISPLAY_ROWS} rows are shown",
    )
    output.add_argument(
        "--format",
        choices=("parquet", "json", "csv"),
        default="parquet",
        help="of the output",
    )

    parser = argparse.ArgumentParser(
        prog="gradehouse", description="Jobs of the academic-records warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, parents=[lake, *options], help=command.__doc__
        )
        added.set_defaults(run=command)
        return added

    add(nightly, sources, run, day)
    loading = add(load, sources, run, day)
    loading.add_argument("--mode", choices=jobs.MODES, default=jobs.FULL)
    loading.add_argument("--term", help="the term that the incremental mode replaces")
    add(restart, run, day)
    add(weekly, sources, run, day, output)
    streaming = add(stream, sources, output)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--inbox",
        required=True,
        help="folder with a sub-folder of arriving files per table",
    )
    streaming.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    streaming.add_argument("--files-per-batch", type=int)

    add(validate, run, output)
    add(constraints, run, day, output).add_argument(
        "zone", choices=("warehouse", "raw")
    )
    add(keys, output)
    add(audit, sources, output)
    add(rejects, sources, output)
    add(drill, sources, run, output).add_argument(
        "--dry-run", action="store_true", help="keep no damaged copies"
    )

    add(report, output).add_argument("name", choices=REPORTS)
    question = add(predict, output).add_mutually_exclusive_group(required=True)
    question.add_argument("--warnings-after", metavar="TERM")
    question.add_argument("--exams-of", metavar="TERM")
    question.add_argument(
        "--dropout-from", metavar="COHORT", nargs="+", help="the cohorts to learn from"
    )
    add(sql, output).add_argument("statement")
    lookup = add(fees, sources, output)
    lookup.add_argument("--student")
    lookup.add_argument("--term")
    add(export, sources)

    add(runs, output)
    add(alerts, output)
    add(superseded)
    return parser


def _write(result: DataFrame, folder: str, file_format: str) -> None:
    if file_format == "csv":
        lists = {
            name: to_json(name)
            for name, kind in result.dtypes
            if kind.startswith("array")
        }
        result.withColumns(lists).write.csv(folder, header=True, escape='"')
    else:
        result.write.save(folder, file_format)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the gate stopped it, and 2 if the request was wrong."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.run(
            Lake(build_session(), args.lake, args.suites, args.buckets), args
        )
    except (gate.QualityGateError, RunNotFound, ValueError) as error:
        log.error("%s", error)
        return 1 if isinstance(error, gate.QualityGateError) else 2

    if isinstance(result, dict):
        print(json.dumps(result, indent=2))
    elif args.output:
        _write(result, args.output, args.format)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
