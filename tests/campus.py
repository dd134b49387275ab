"""Test data builder for a small university, populated row by row. All data is synthetic."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gradehouse.functions.statuses import STUDYING
from gradehouse.session import literal_frame
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources
from gradehouse.warehouse.star import SourceStar

# Terms in chronological order. When sorted by code, AUTUMN_2 comes before SPRING.
AUTUMN = "HK1-2023-24"
SPRING = "HK2-2023-24"
SUMMER = "HK3-2023-24"
AUTUMN_2 = "HK1-2024-25"
SPRING_2 = "HK2-2024-25"
CALENDAR = {
    AUTUMN: ("2023-09-04", "2024-01-14"),
    SPRING: ("2024-02-19", "2024-06-16"),
    SUMMER: ("2024-07-01", "2024-08-18"),
    AUTUMN_2: ("2024-09-02", "2025-01-12"),
    SPRING_2: (None, None),
}


class Campus:
    """Source table builder seeded with a calendar, two faculties, two majors, an instructor and a class.

    Keyword arguments to its methods override the default column values.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.rows: dict[str, list[dict[str, Any]]] = {
            name: [] for name in schemas.DELIVERED
        }
        self.add(schemas.FACULTIES, ma_khoa="KDC", ten_khoa="General studies")
        self.add(schemas.FACULTIES, ma_khoa="IT", ten_khoa="Computing")
        self.add(schemas.MAJORS, ma_nganh="CNTT", ten_nganh="Software", ma_khoa="IT")
        self.add(schemas.MAJORS, ma_nganh="KETOAN", ten_nganh="Accounting")
        self.add(
            schemas.INSTRUCTORS,
            ma_giang_vien="T1",
            ho=" Lê ",
            ten="Minh\t",
            email="t1@example.edu",
            ma_khoa="IT",
        )
        self.add(
            schemas.CLASSES,
            ma_lop="L1",
            ten_lop="Class 1",
            khoa_hoc="B23",
            ma_nganh="KETOAN",
            ma_co_van="T1",
        )
        for code, (start_date, end_date) in CALENDAR.items():
            term_columns = {"ma_hoc_ky": code, "hoc_ky": code[:3], "nam_hoc": code[4:]}
            self.add(
                schemas.TERMS,
                **term_columns,
                ngay_bat_dau=start_date,
                ngay_ket_thuc=end_date,
            )

    def add(self, table: str, **columns: Any) -> dict[str, Any]:
        """Add a row and return it, so that the test can change it later."""
        self.rows[table].append(columns)
        return columns

    def student(
        self, code: str, status: str | None = STUDYING, **columns: Any
    ) -> dict[str, Any]:
        personal_defaults = {
            "ho": "Trần",
            "ten": code,
            "email": f"{code}@example.edu",
            "ngay_sinh": "2005-01-01",
        }
        academic_defaults = {
            "ma_nganh": "CNTT",
            "ma_lop": "L1",
            "khoa_hoc": "B23",
            "trang_thai_hoc_tap": status,
        }
        return self.add(
            schemas.STUDENTS,
            ma_sinh_vien=code,
            **personal_defaults | academic_defaults | columns,
        )

    def students(self, *codes: str, **columns: Any) -> None:
        for code in codes:
            self.student(code, **columns)

    def course(self, code: str, credits: int = 3, **columns: Any) -> dict[str, Any]:
        defaults = {
            "ma_mon": code,
            "ten_mon": code,
            "so_tin_chi": credits,
            "bat_buoc": True,
            "ma_khoa": "IT",
        }
        return self.add(schemas.COURSES, ma_hoc_phan=code, **defaults | columns)

    def enrol(
        self, student: str | None, course: str | None, term: str | None, **columns: Any
    ) -> int:
        """Add an enrolment and return its id."""
        keys = {
            "ma_sinh_vien": student,
            "ma_hoc_phan": course,
            "ma_hoc_ky": term,
            "ma_giang_vien": "T1",
        }
        return self.add(
            schemas.ENROLMENTS,
            ma_dang_ky=self._next(schemas.ENROLMENTS),
            **keys | columns,
        )["ma_dang_ky"]

    def grade(
        self, enrolment: int | None, total: float | None, **columns: Any
    ) -> dict[str, Any]:
        defaults = {"ma_dang_ky": enrolment, "diem_tong_ket": total, "hoc_lai": False}
        return self.add(
            schemas.GRADES, ma_diem=self._next(schemas.GRADES), **defaults | columns
        )

    def attempt(
        self, student: str, course: str, term: str, total: float | None, **columns: Any
    ) -> dict[str, Any]:
        """Add an enrolment with its grade, and return the grade."""
        return self.grade(self.enrol(student, course, term), total, **columns)

    def conduct(
        self, student: str | None, term: str, score: Any = None, **columns: Any
    ) -> dict[str, Any]:
        defaults = {
            "file_name": "ctsv_1.csv",
            "line_no": self._next(schemas.CONDUCT_LINES),
            "diem_ren_luyen": score,
        }
        return self.add(
            schemas.CONDUCT_LINES,
            ma_sinh_vien=student,
            hoc_ky=term,
            **defaults | columns,
        )

    def fees(self, student: str | None, term: str, **fields: Any) -> dict[str, Any]:
        """Add a fee portal response containing one record."""
        return self.response(
            json.dumps([{"ma_sinh_vien": student, "hoc_ky": term, **fields}])
        )

    def response(self, body: str | None) -> dict[str, Any]:
        return self.add(
            schemas.FINANCE_RESPONSES,
            payload_id=self._next(schemas.FINANCE_RESPONSES),
            body=body,
        )

    def table(self, name: str) -> DataFrame:
        return literal_frame(self.spark, self.rows[name], schemas.DELIVERED[name])

    def sources(self) -> Sources:
        return Sources.from_delivered(self.table)

    def star(self) -> SourceStar:
        return SourceStar(self.sources())

    def _next(self, table: str) -> int:
        return len(self.rows[table]) + 1
