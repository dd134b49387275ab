"""Write test copies of the sample tables with the data quality issues that a source delivery may contain."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from gradehouse.sources import schemas

_PERSON_COLUMNS = ("ho", "ten", "email")

# Columns that are never null in source data, in addition to each table's first column.
NON_NULLABLE_COLUMNS = {
    schemas.FACULTIES: ("ten_khoa",),
    schemas.MAJORS: ("ten_nganh",),
    schemas.TERMS: ("nam_hoc", "hoc_ky"),
    schemas.COURSES: ("ma_mon", "ten_mon", "so_tin_chi"),
    schemas.INSTRUCTORS: _PERSON_COLUMNS,
    schemas.CLASSES: ("ten_lop", "khoa_hoc"),
    schemas.STUDENTS: (*_PERSON_COLUMNS, "ngay_sinh", "khoa_hoc"),
    schemas.STUDENT_EXTRACTS: (
        "ma_sinh_vien",
        *_PERSON_COLUMNS,
        "ngay_sinh",
        "khoa_hoc",
    ),
    schemas.CONDUCT_LINES: ("line_no", "received_at"),
    schemas.FINANCE_RESPONSES: ("requested_term", "fetched_at"),
}
HOT_KEY_COLUMNS = {
    schemas.STUDENTS: "ma_lop",
    schemas.ENROLMENTS: "ma_sinh_vien",
    schemas.GRADES: "ma_dang_ky",
    schemas.CONDUCT_LINES: "ma_sinh_vien",
}

# Keys of the tables whose rows may be ingested twice. Rows with the same key are exact duplicates.
DUPLICATE_ROW_KEYS = {
    schemas.STUDENT_EXTRACTS: ["run_id", "ma_sinh_vien"],
    schemas.CONDUCT_LINES: ["file_name", "line_no"],
    schemas.FINANCE_RESPONSES: ["payload_id"],
}


def write_dirty_copy(source: str, target: Path) -> str:
    """Copy the tables, injecting 3% nulls per nullable column, hot keys, zero-credit courses and duplicate rows."""
    rng = np.random.default_rng(11)

    def inject_value(table: pa.Table, column: str, fraction: float, value) -> pa.Table:
        mask = pa.array(rng.random(len(table)) < fraction)
        updated_column = pc.if_else(
            mask, pa.scalar(value, table[column].type), table[column]
        )
        return table.set_column(
            table.column_names.index(column), column, updated_column
        )

    for name in schemas.DELIVERED:
        table = pq.read_table(f"{source}/{name}.parquet")
        if name in DUPLICATE_ROW_KEYS:
            table = table.filter(
                ~table.select(DUPLICATE_ROW_KEYS[name])
                .to_pandas()
                .duplicated()
                .to_numpy()
            )
        if key := HOT_KEY_COLUMNS.get(name):
            table = inject_value(table, key, 0.1, table[key].drop_null()[0].as_py())
        if name == schemas.COURSES:
            table = inject_value(table, "so_tin_chi", 0.03, 0)
        for column in table.column_names[1:]:
            if column not in NON_NULLABLE_COLUMNS.get(name, ()):
                table = inject_value(table, column, 0.03, None)
        if name in DUPLICATE_ROW_KEYS:
            table = pa.concat_tables(
                [table, table.take(rng.integers(len(table), size=len(table) // 10))]
            )
        pq.write_table(
            table.take(rng.permutation(len(table))), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for name in schemas.DELIVERED:
        pq.write_table(
            pq.read_table(f"{source}/{name}.parquet").slice(0, 0),
            target / f"{name}.parquet",
        )
    return str(target)
