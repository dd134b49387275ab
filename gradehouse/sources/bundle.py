"""Access to all source datasets of a load, keyed by dataset name."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradehouse.functions.text import trim
from gradehouse.names import ENROLMENT, FEED_TERM, TERM
from gradehouse.operators.joins import filter_by_ids
from gradehouse.sources import schemas
from gradehouse.sources.conduct import (
    parse_conduct_records,
    get_latest_conduct,
    read_conduct_folder,
    read_conduct_lines,
)
from gradehouse.sources.finance import parse_finance_records, get_latest_finance
from gradehouse.sources.finance_files import FinanceFolder
from gradehouse.sources.registrar import RegistrarDatabase


class Sources:
    """Named source datasets, each loaded lazily on first access."""

    def __init__(self, readers: Mapping[str, Callable[[], DataFrame]]):
        self._readers = readers
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> "Sources":
        """Create sources from existing DataFrames."""
        return cls({name: partial(dataframes.get, name) for name in dataframes})

    @classmethod
    def from_delivered(cls, read_table: Callable[[str], DataFrame]) -> "Sources":
        """Create sources from a function, such as `spark.table`, that reads each `schemas.DELIVERED` table by name."""
        return cls(
            {
                **{name: partial(read_table, name) for name in schemas.DELIVERED},
                schemas.CONDUCT: lambda: parse_conduct_records(
                    read_table(schemas.CONDUCT_LINES)
                ),
                schemas.FINANCE: lambda: parse_finance_records(
                    read_table(schemas.FINANCE_RESPONSES)
                ),
            }
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Create sources from a folder with one `<table>.parquet` per table in `schemas.DELIVERED`."""

        def read_table(name: str) -> DataFrame:
            return spark.read.schema(schemas.DELIVERED[name]).parquet(
                f"{folder}/{name}.parquet"
            )

        return cls.from_delivered(read_table)

    @classmethod
    def from_systems(
        cls,
        registrar: RegistrarDatabase,
        conduct_folder: str,
        finance_folder: str,
        term: str | None = None,
    ) -> "Sources":
        """Create sources from the registrar's database and the two feed folders, optionally for a single term."""
        return cls(
            {
                **{
                    table: partial(registrar.read, table, term)
                    for table in schemas.REGISTRAR
                },
                schemas.CONDUCT: partial(
                    read_conduct_folder, registrar.spark, conduct_folder, term
                ),
                schemas.CONDUCT_LINES: partial(
                    read_conduct_lines, registrar.spark, conduct_folder, term
                ),
                schemas.FINANCE: lambda: FinanceFolder(
                    registrar.spark, finance_folder
                ).read(term),
                schemas.FINANCE_RESPONSES: lambda: FinanceFolder(
                    registrar.spark, finance_folder
                ).responses(),
            }
        )

    def __contains__(self, name: str) -> bool:
        return name in self._readers

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._readers[name]()
        return self._opened[name]

    def replacing(self, overrides: Mapping[str, DataFrame]) -> "Sources":
        """Return a copy of these sources with the given datasets replaced."""
        existing_readers = {
            name: partial(self.__getitem__, name) for name in self._readers
        }
        return Sources({**existing_readers, **Sources.of(overrides)._readers})

    def for_term(self, term: str) -> "Sources":
        """Filter enrolments, grades and feed records to one term, leaving the dimension sources unfiltered."""
        enrolments = self[schemas.ENROLMENTS].filter(col(TERM) == term)
        return self.replacing(
            {
                schemas.ENROLMENTS: enrolments,
                schemas.GRADES: filter_by_ids(
                    self[schemas.GRADES], enrolments, ENROLMENT
                ),
                schemas.CONDUCT: self[schemas.CONDUCT].filter(trim(FEED_TERM) == term),
                schemas.FINANCE: self[schemas.FINANCE].filter(col(FEED_TERM) == term),
            }
        )


def deduplicate_feed(records: DataFrame) -> DataFrame:
    """Deduplicate feed records that were ingested more than once. Jobs that deduplicate by key skip this shuffle."""
    order_cols = (
        schemas.CONDUCT_ORDER
        if set(schemas.CONDUCT_ORDER) <= set(records.columns)
        else schemas.FINANCE_ORDER
    )
    return records.dropDuplicates(list(reversed(order_cols)))


def to_raw_zone_format(dataset: str, df: DataFrame) -> DataFrame:
    """Prepare a dataset for the raw zone: tables are unchanged, feeds keep the latest record per student and term."""
    if dataset == schemas.CONDUCT:
        return get_latest_conduct(df)
    return get_latest_finance(df) if dataset == schemas.FINANCE else df
