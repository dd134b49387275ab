"""Read saved fee portal responses, stored one per file in per-term file sets and an 'all' file set."""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_set, regexp_replace

from gradehouse.session import literal_frame
from gradehouse.sources.feed_files import select_file_set, scan_text
from gradehouse.sources.finance import parse_finance_records, filter_by_term
from gradehouse.sources.schemas import FINANCE, LANDED
from gradehouse.storage.files import Location
from gradehouse.storage.scratch import materialise
from gradehouse.storage.table import empty_frame

log = logging.getLogger(__name__)

FILE_SET = "file_set"
ALL_TERMS = "all"

_PREFIX, _EXTENSION = "taichinh_", ".json"


class FinanceFolder:
    """Reader for finance file sets. A set may contain many files, each parsed by a single task.

    A file's `payload_id` is its 1-based index when sorted by name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        file_names = [
            name
            for name in self._folder.names()
            if re.fullmatch(rf"{_PREFIX}.*\{_EXTENSION}", name)
        ]
        self._numbers = {
            name: payload_id for payload_id, name in enumerate(file_names, start=1)
        }

    def _files(self, file_set: str) -> list[str]:
        return select_file_set(
            self._numbers, _PREFIX, (file_set.replace("-", "_"), file_set), _EXTENSION
        )

    def _responses(self, file_sets: Mapping[str | None, Sequence[str]]) -> DataFrame:
        entries = [
            {FILE_SET: file_set, "file_name": name, "payload_id": self._numbers[name]}
            for file_set, file_names in file_sets.items()
            for name in file_names
        ]
        files_df = literal_frame(
            self._folder.spark,
            entries,
            f"{FILE_SET} string, file_name string, payload_id bigint",
        )
        bodies_df = scan_text(
            self._folder, {entry["file_name"] for entry in entries}, wholetext=True
        )
        body = regexp_replace("value", "\\A\ufeff", "").alias("body")
        return bodies_df.join(broadcast(files_df), "file_name").select(
            FILE_SET, "payload_id", body
        )

    def _read(self, file_sets: Mapping[str | None, Sequence[str]]) -> DataFrame | None:
        """Return the file sets' records, or None if there are none. Warn about files and terms with no records."""
        records_df, valid_payload_ids = None, set()
        if any(file_sets.values()):
            records_df = materialise(
                parse_finance_records(self._responses(file_sets), keep=[FILE_SET]),
                "finance-files",
            )
            valid_payload_ids = set(
                records_df.agg(collect_set("payload_id")).first()[0]
            )
        for file_set, file_names in file_sets.items():
            unusable_files = [
                name
                for name in file_names
                if self._numbers[name] not in valid_payload_ids
            ]
            for name in unusable_files:
                log.warning(
                    "%s is unusable or has no record", (self._folder / name).path
                )
            if file_set != ALL_TERMS and len(unusable_files) == len(file_names):
                log.warning(
                    "no finance data in %s for %s",
                    self._folder.path,
                    file_set or "any term",
                )
        return records_df if valid_payload_ids else None

    def _nothing(self) -> DataFrame:
        return empty_frame(self._folder.spark, f"{FILE_SET} string, {LANDED[FINANCE]}")

    def responses(self) -> DataFrame:
        """Return raw responses from the all-terms file set, or from all other files if that set is missing."""
        file_names = self._files(ALL_TERMS) or list(self._numbers)
        if not file_names:
            return empty_frame(self._folder.spark, "payload_id bigint, body string")
        return self._responses({None: file_names})

    def read_sets(self, terms: Iterable[str]) -> DataFrame:
        """Read records with their `file_set` from the all-terms set, falling back to per-term sets if it has none."""
        all_terms_df = self._read({ALL_TERMS: self._files(ALL_TERMS)})
        return (
            all_terms_df
            or self._read({term: self._files(term) for term in terms})
            or self._nothing()
        )

    def read(self, term: str | None = None) -> DataFrame:
        """Read the records for all terms or for a single term.

        For all terms, prefer a usable all-terms set over the per-term files that duplicate it. For a single term,
        prefer that term's files and fall back to the all-terms set only if they contain no records.
        """
        all_terms_set = {ALL_TERMS: self._files(ALL_TERMS)}
        if term:
            records_df = (
                self._read({term: self._files(term)})
                or self._read(all_terms_set)
                or self._nothing()
            )
            return filter_by_term(records_df, term).drop(FILE_SET)
        per_term_files = sorted(self._numbers.keys() - all_terms_set[ALL_TERMS])
        return (
            self._read(all_terms_set)
            or self._read({None: per_term_files})
            or self._nothing()
        ).drop(FILE_SET)
