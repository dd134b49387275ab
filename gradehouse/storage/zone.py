"""Storage zones that version datasets by run id."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gradehouse.operators.joins import union_all
from gradehouse.session import run_concurrently
from gradehouse.storage.clusters import BucketSpec
from gradehouse.storage.files import (
    PARQUET_OPTIONS,
    Location,
    Manifest,
    unique_folder_name,
)
from gradehouse.storage.table import empty_frame, write_and_count

RUN_ID_FORMAT = "%Y-%m-%d_%H-%M"


class RunNotFound(LookupError):
    """Raised when the requested run does not exist in the zone."""


def make_run_id(timestamp: datetime | None = None) -> str:
    """Return a run id such as '2026-03-16_02-00'. Run ids sort chronologically."""
    return (timestamp or datetime.now()).strftime(RUN_ID_FORMAT)


@dataclass(frozen=True)
class Run:
    """A committed run in a zone. `term` is set if its facts cover only that term."""

    zone: "Zone"
    run_id: str
    folders: Mapping[str, str]
    term: str | None = None
    clusterings: Mapping[str, BucketSpec] = field(default_factory=dict)

    def __getitem__(self, dataset: str) -> DataFrame:
        """Read a dataset, returning an empty DataFrame if it is missing from this run."""
        spark = self.zone.spark
        schemas = self.zone.schemas
        if dataset not in self.folders:
            return empty_frame(spark, schemas[dataset])
        if dataset in self.clusterings:
            return self.clusterings[dataset].read(
                schemas[dataset], self.zone.root / self.folders[dataset]
            )
        reader = (
            spark.read.schema(schemas[dataset]) if dataset in schemas else spark.read
        )
        return reader.parquet((self.zone.root / self.folders[dataset]).path)


class Zone:
    """Datasets stored by run, using declared schemas where available. Each run is committed atomically."""

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.root = Location(spark, path)
        self.schemas = schemas

    def _manifest(self, run_id: str) -> Manifest:
        return Manifest(self.root / _run_folder(run_id))

    def run_ids(self) -> list[str]:
        """Return the ids of all committed runs, newest first."""
        candidate_ids = _run_ids_in(self.root).values()
        return sorted(
            (run_id for run_id in candidate_ids if self._manifest(run_id).current()),
            reverse=True,
        )

    def open(self, run_id: str | None = None) -> Run:
        """Open the given run, defaulting to the latest committed run."""
        for candidate_id in (
            [run_id]
            if run_id
            else sorted(_run_ids_in(self.root).values(), reverse=True)
        ):
            if manifest := self._manifest(candidate_id).current():
                bucket_specs = {
                    name: BucketSpec(*spec)
                    for name, spec in manifest.get("clusterings", {}).items()
                }
                return Run(
                    self,
                    candidate_id,
                    manifest["folders"],
                    manifest["term"],
                    bucket_specs,
                )
        raise RunNotFound(f"{self.root.path} holds no run {run_id or 'yet'}")

    def contents(self) -> DataFrame:
        """Return row counts per run and dataset, computed from the data files."""
        runs = [self.open(run_id) for run_id in self.run_ids()]
        count_dfs = [
            run[dataset].agg(
                lit(run.run_id).alias("run_id"),
                lit(dataset).alias("dataset"),
                F.count("*").alias("row_count"),
                lit(run is runs[0]).alias("is_latest"),
            )
            for run in runs
            for dataset in run.folders
        ]
        empty_df = empty_frame(
            self.spark,
            "run_id string, dataset string, row_count bigint, is_latest boolean",
        )
        return union_all([empty_df, *count_dfs])

    def write(
        self,
        run_id: str,
        datasets: Mapping[str, DataFrame],
        term: str | None = None,
        bucket_specs: Mapping[str, BucketSpec] | None = None,
    ) -> dict[str, int]:
        """Write the datasets as one run, replacing any run with the same id, and return their row counts.

        Empty datasets are omitted from the run. Datasets in `bucket_specs` require a declared schema.
        """
        folder, bucket_specs = f"{_run_folder(run_id)}/{unique_folder_name()}", dict(
            bucket_specs or {}
        )

        def write_dataset(name: str) -> int:
            df = (
                datasets[name].to(StructType.fromDDL(self.schemas[name]))
                if name in self.schemas
                else datasets[name]
            )
            return write_and_count(
                df, self.root / folder / name, clustering=bucket_specs.get(name)
            )

        row_counts = run_concurrently(self.spark, write_dataset, datasets)
        folders = {
            name: f"{folder}/{name}" for name, count in row_counts.items() if count
        }
        self._manifest(run_id).commit(
            {"folders": folders, "term": term, "clusterings": bucket_specs}
        )
        return row_counts

    def write_archive(self, dataset: str, df: DataFrame) -> list[str]:
        """Write one run per distinct `run_id` in `df` in a single pass, and return the run ids."""
        folder = f"archive/{unique_folder_name()}/{dataset}"
        schema = StructType.fromDDL(f"run_id string, {self.schemas[dataset]}")
        df.to(schema).write.options(**PARQUET_OPTIONS).partitionBy("run_id").parquet(
            (self.root / folder).path
        )
        run_ids_by_folder = _run_ids_in(self.root / folder)
        for name, run_id in run_ids_by_folder.items():
            self._manifest(run_id).commit(
                {"folders": {dataset: f"{folder}/{name}"}, "term": None}
            )
        return sorted(run_ids_by_folder.values())


def _run_folder(run_id: str) -> str:
    return f"run_id={quote(run_id, safe='')}"


def _run_ids_in(folder: Location) -> dict[str, str]:
    return {
        name: unquote(name.removeprefix("run_id="))
        for name in folder.names()
        if name.startswith("run_id=")
    }
