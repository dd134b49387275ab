"""Readers for the student office's CSV files: conduct scores, scholarships and discipline per student and term."""

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, concat, from_csv, inline, lit

from gradehouse.functions.text import is_full_match
from gradehouse.names import FEED_TERM, STUDENT, TERM
from gradehouse.operators.dedup import keep_last
from gradehouse.operators.joins import union_all
from gradehouse.session import literal_frame
from gradehouse.sources.csv_records import assemble_records
from gradehouse.sources.feed_files import select_file_set, scan_text
from gradehouse.sources.schemas import CONDUCT, CONDUCT_CELLS, CONDUCT_ORDER, LANDED
from gradehouse.storage.files import Location
from gradehouse.storage.table import empty_frame

log = logging.getLogger(__name__)

# Placeholders that the student office uses for null values.
NULL_CELLS = ("", "NULL", "null", "N/A")

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# File names to ingest. All-terms files and backups are excluded because they duplicate the other files.
INCLUDED_FILE_PATTERN = r"(?s)ctsv_(?!.*[Aa][Ll][Ll]).*\.csv"

_HEADER_BYTES = 1 << 16
_FIRST_LINE = re.compile(r"[\r\n]*([^\r\n]+)(\r(?!\n))?")


def parse_conduct_records(lines: DataFrame) -> DataFrame:
    """Keep lines from included files and convert null placeholders to nulls. Does not deduplicate re-ingested lines."""
    null_tokens = ", ".join(f"'{token}'" for token in NULL_CELLS)
    column_exprs = [
        f"IF({column} IN ({null_tokens}), NULL, {column}) AS {column}"
        for column in CONDUCT_CELLS
    ]
    return lines.filter(is_full_match("file_name", INCLUDED_FILE_PATTERN)).selectExpr(
        *CONDUCT_ORDER, *column_exprs
    )


def get_latest_conduct(records: DataFrame) -> DataFrame:
    """Return the latest record for each student and term, without normalising either key."""
    return keep_last(records, [STUDENT, FEED_TERM], CONDUCT_ORDER)


def _list_included_files(folder: Location) -> list[str]:
    return [
        name for name in folder.names() if re.fullmatch(INCLUDED_FILE_PATTERN, name)
    ]


def _select_term_files(
    folder: Location, file_names: Sequence[str], term: str | None
) -> list[str]:
    """Select all files, or one term's: match its exact code first, then fall back to replacing '-' with '_'."""
    files = (
        select_file_set(file_names, "ctsv_", (term, term.replace("-", "_")), ".csv")
        if term
        else list(file_names)
    )
    if not files:
        log.warning("no conduct file in %s for %s", folder.path, term or "any term")
    return files


def read_conduct_lines(
    spark: SparkSession, folder: str, term: str | None = None
) -> DataFrame:
    """Read lines with their raw field values from a folder of CSV files, optionally from one term's files only.

    Headers are trimmed and matched case-insensitively per file; a missing column is logged and read as
    null. `line_no` is the 1-based record number within a file. Raises ValueError on an unclosed quote.
    """
    location = Location(spark, folder)
    return _read_files(
        location, _select_term_files(location, _list_included_files(location), term)
    )


def read_conduct_folder(
    spark: SparkSession, folder: str, term: str | None = None
) -> DataFrame:
    """Read conduct records from a folder of CSV files, optionally from one term's files only."""
    return parse_conduct_records(read_conduct_lines(spark, folder, term))


def read_conduct_terms(
    spark: SparkSession, folder: str, terms: Iterable[str]
) -> DataFrame:
    """Read each term's files and tag every record with that term's code, regardless of the term in the record."""
    location = Location(spark, folder)
    file_names = _list_included_files(location)
    files_by_term = {
        term: _select_term_files(location, file_names, term) for term in terms if term
    }
    lookup_rows = [
        {TERM: term, "file_name": name}
        for term, files in files_by_term.items()
        for name in files
    ]
    records = parse_conduct_records(
        _read_files(location, sorted({row["file_name"] for row in lookup_rows}))
    )
    term_lookup = broadcast(
        literal_frame(spark, lookup_rows, f"{TERM} string, file_name string")
    )
    return records.join(term_lookup, "file_name").selectExpr(
        TERM, "file_name", "line_no AS position", *CONDUCT_CELLS
    )


def _read_files(folder: Location, file_names: Sequence[str]) -> DataFrame:
    """Read CSV files, detecting from each first line the columns and the line separator used to split into blocks."""
    files_by_header = defaultdict(list)
    files_by_separator = defaultdict(list)
    for name in file_names:
        if first_line := _FIRST_LINE.match(
            (folder / name).read_start(_HEADER_BYTES).decode("utf-8-sig", "replace")
        ):
            files_by_header[first_line[1]].append(name)
            files_by_separator[first_line[2] or "\n"].append(name)
    if not files_by_header:
        return empty_frame(folder.spark, LANDED[CONDUCT])
    scans = [
        scan_text(folder, files, lineSep=separator).withColumn(
            "value", concat("value", lit(separator))
        )
        for separator, files in files_by_separator.items()
    ]
    records = assemble_records(union_all(scans)).filter("record_no > 0")
    file_name = col("file_name")
    return union_all(
        _parse_cells(records.filter(file_name.isin(files)), header)
        for header, files in files_by_header.items()
    )


def _parse_cells(records: DataFrame, header: str) -> DataFrame:
    header_cols = [name.strip().lower() for name in next(csv.reader([header]))]
    if missing_cols := [
        column for column in CONDUCT_CELLS if column not in header_cols
    ]:
        log.warning(
            "conduct files with the header %r lack %s; reading null there",
            header,
            ", ".join(missing_cols),
        )
    csv_struct = from_csv(
        "text",
        ", ".join(f"_c{index} string" for index in range(len(header_cols))),
        CSV_DIALECT,
    )
    column_exprs = [
        f"{'string(NULL)' if column in missing_cols else f'_c{header_cols.index(column)}'} AS {column}"
        for column in CONDUCT_CELLS
    ]
    parsed = records.select(
        "file_name", col("record_no").alias("line_no"), inline(array(csv_struct))
    )
    return parsed.selectExpr(*CONDUCT_ORDER, *column_exprs)
