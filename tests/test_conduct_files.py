"""Test reading and exporting the student office's conduct CSV files. The edge-case values are synthetic."""

import csv
import random
from itertools import cycle

import pytest
from pyspark.sql.functions import raise_error

from gradehouse.sources import exports, schemas
from gradehouse.sources.conduct import (
    CSV_DIALECT,
    read_conduct_folder,
    read_conduct_terms,
)
from gradehouse.sources.queries import read_conduct_files
from tests.campus import AUTUMN, SPRING
from tests.support import settings, values

REASON_COLUMN = "ly_do_ky_luat"
EDGE_CASE_VALUES = [
    " padded ",
    "a,b",
    'said "no"',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    "\n\n",
    "cr\r\nlf",
    '",\n"',
    "Đ",
    "#1",
]

parametrize_block_sizes = pytest.mark.parametrize(
    "block_bytes", ["128m", "1000"], ids=["whole", "in_blocks"]
)


def write_csv(
    path, *rows, header=("ma_sinh_vien", "hoc_ky", REASON_COLUMN), encoding="utf-8"
):
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def collect_ordered(df, *columns):
    return [
        tuple(row)
        for row in df.orderBy(*schemas.CONDUCT_ORDER).select(*columns).collect()
    ]


@parametrize_block_sizes
def test_preserves_values_and_order_across_line_endings_and_block_boundaries(
    spark, tmp_path, block_bytes
):
    rng = random.Random(4)
    cells = [*EDGE_CASE_VALUES, "lone\rreturn", "\r", "long\n" * 300]
    rows = [
        (f"S{i}", rng.choice(EDGE_CASE_VALUES), rng.choice(cells)) for i in range(60)
    ]
    line_endings = [
        ["\r"],
        ["\r\n"],
        ["\n"],
        ["\r", "\r\n", "\n"],
        ["\n", "\r\n", "\r"],
    ]
    for file_index, terminators in enumerate(line_endings):
        with (tmp_path / f"ctsv_{file_index}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            for row, terminator in zip(
                [("ma_sinh_vien", "hoc_ky", REASON_COLUMN), *rows], cycle(terminators)
            ):
                quoting = (
                    csv.QUOTE_ALL
                    if {"\r", "\n"} & set("".join(row))
                    else csv.QUOTE_MINIMAL
                )
                csv.writer(file, lineterminator=terminator, quoting=quoting).writerow(
                    row
                )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        conduct_df = read_conduct_folder(spark, str(tmp_path))
    expected = [(line_no, *row) for line_no, row in enumerate(rows, 1)]
    assert collect_ordered(
        conduct_df, "line_no", "ma_sinh_vien", "hoc_ky", REASON_COLUMN
    ) == expected * len(line_endings)


@parametrize_block_sizes
def test_unclosed_quote_raises_descriptive_error(spark, tmp_path, block_bytes):
    (tmp_path / "ctsv_a.csv").write_text(
        f'ma_sinh_vien,{REASON_COLUMN}\nS1,fine\nS2,"open\n' + "S3,swallowed\n" * 300
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        with pytest.raises(ValueError, match="ctsv_a.csv: a quote in record 2"):
            read_conduct_folder(spark, str(tmp_path))


@pytest.mark.parametrize("block_bytes", ["128m", "8"], ids=["whole", "in_blocks"])
def test_stray_quotes_blank_lines_and_ragged_rows_do_not_affect_other_records(
    spark, tmp_path, block_bytes
):
    lines = [
        "",
        f"ma_sinh_vien,{REASON_COLUMN}",
        'S1,a 5" nail',
        "",
        "S2",
        'S3,"x\ny",surplus',
        "S4,last",
    ]
    (tmp_path / "ctsv_a.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        conduct_df = read_conduct_folder(spark, str(tmp_path))
    expected = [("S1", 'a 5" nail'), ("S2", None), ("S3", "x\ny"), ("S4", "last")]
    assert collect_ordered(conduct_df, "ma_sinh_vien", REASON_COLUMN) == expected


def test_parses_each_file_with_its_own_header(spark, tmp_path, caplog):
    write_csv(
        tmp_path / "ctsv_a b+[c].csv",
        (AUTUMN, "S1"),
        header=(" HOC_KY ", "Ma_Sinh_Vien"),
        encoding="utf-8-sig",
    )
    write_csv(
        tmp_path / "ctsv_d.csv",
        ("x", "S2", "why"),
        header=("note", "ma_sinh_vien", REASON_COLUMN),
    )
    conduct_df = read_conduct_folder(spark, str(tmp_path))
    assert collect_ordered(
        conduct_df, "file_name", "ma_sinh_vien", "hoc_ky", REASON_COLUMN
    ) == [
        ("ctsv_a b+[c].csv", "S1", AUTUMN, None),
        ("ctsv_d.csv", "S2", None, "why"),
    ]
    assert "lack hoc_ky" in caplog.text


def test_only_exact_null_markers_are_parsed_as_null(spark, tmp_path):
    cells = ["", "NULL", "null", "N/A", "Null", " N/A", "NaN"]
    write_csv(tmp_path / "ctsv_a.csv", *[("S1", AUTUMN, cell) for cell in cells])
    actual = [
        cell
        for (cell,) in collect_ordered(
            read_conduct_folder(spark, str(tmp_path)), REASON_COLUMN
        )
    ]
    assert actual == [None, None, None, None, "Null", " N/A", "NaN"]


def test_selects_files_by_name_and_prefers_verbatim_term_code(spark, tmp_path, caplog):
    included = [
        "ctsv_HK1-2023-24_late.csv",
        "ctsv_HK1_2023_24.csv",
        "ctsv_HK2_2023_24.csv",
        "ctsv_HK2_2023_240.csv",
    ]
    for name in [
        *included,
        "ctsv_ALL.csv",
        "ctsv_HK2-2023-24_all.csv",
        "ctsv_HK1_2023_24.csv.gz",
        "old_ctsv_1.csv",
    ]:
        write_csv(tmp_path / name, ("S1", AUTUMN, ""))

    assert values(read_conduct_folder(spark, str(tmp_path)), "file_name") == included
    assert (
        values(read_conduct_folder(spark, str(tmp_path), AUTUMN), "file_name")
        == included[:1]
    )
    assert read_conduct_folder(spark, str(tmp_path), "HK3-1999-00").isEmpty()
    by_term_df = read_conduct_terms(
        spark, str(tmp_path), [AUTUMN, SPRING, "HK3-2000-01"]
    )
    assert values(by_term_df, "ma_hoc_ky", "file_name", "position") == [
        (AUTUMN, included[0], 1),
        (SPRING, included[2], 1),
    ]
    assert "for HK3-2000-01" in caplog.text


def test_deduplication_keeps_last_record_by_file_and_line(spark, tmp_path, caplog):
    write_csv(
        tmp_path / "ctsv_b.csv",
        ("S1", AUTUMN, "third"),
        ("S1", AUTUMN, "fourth"),
        ("", "", "later"),
    )
    write_csv(
        tmp_path / "ctsv_a.csv",
        ("", "", "early"),
        ("s1", AUTUMN, "other id"),
        ("S1", AUTUMN, "first"),
    )
    with caplog.at_level("INFO", "gradehouse"):
        assert values(read_conduct_files(spark, str(tmp_path)), REASON_COLUMN) == [
            "fourth",
            "later",
            "other id",
        ]
    assert "3 repeats dropped" in caplog.text


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path, campus):
    def export_and_read():
        sources = campus.sources()
        exports.export_conduct(
            sources[schemas.CONDUCT], sources[schemas.TERMS], str(tmp_path)
        )
        return values(
            exports.read_conduct_export(spark, str(tmp_path)),
            "export_name",
            "ma_sinh_vien",
            REASON_COLUMN,
        )

    campus.conduct("S1", SPRING)
    assert export_and_read() == [(SPRING, "S1", None), ("all", "S1", None)]

    campus.rows[schemas.CONDUCT_LINES].clear()
    cells = [*EDGE_CASE_VALUES, "lone\rreturn"]
    for cell in cells:
        campus.conduct(cell, AUTUMN, ly_do_ky_luat=cell)
    campus.conduct("S2", "unknown term")
    expected = [(name, cell, cell) for name in (AUTUMN, "all") for cell in cells]
    assert export_and_read() == sorted([*expected, ("all", "S2", None)])

    failing_df = campus.sources()[schemas.CONDUCT].withColumn(
        REASON_COLUMN, raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        exports.export_conduct(failing_df, campus.table(schemas.TERMS), str(tmp_path))
    assert spark.read.csv(str(tmp_path), **CSV_DIALECT).count() == len(expected) + 1
