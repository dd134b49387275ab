"""Tests for conforming source rows to dimensions and facts, including invalid and duplicate rows."""

from datetime import date

from gradehouse.functions.statuses import ENROLLED
from gradehouse.names import (
    COMPONENTS,
    COURSE,
    LETTER,
    PASSED,
    POINTS,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.sources import schemas
from gradehouse.storage.table import Table
from gradehouse.warehouse import conform
from tests.campus import AUTUMN, SPRING, SUMMER
from tests.support import collect_by_key, values


def test_students_join_to_own_major_and_are_kept_when_lookups_are_unmatched(campus):
    campus.student("S1")
    campus.student("S2", ma_nganh="KETOAN", ma_lop="gone")
    campus.student("S3", ma_nganh=None, ma_lop=None)
    assert values(
        conform.students(campus.sources()),
        "ho_ten",
        "ten_nganh",
        "ten_khoa",
        "ten_lop",
        "ten_co_van",
    ) == [
        ("Trần S1", "Software", "Computing", "Class 1", "Lê Minh"),
        ("Trần S2", "Accounting", None, None, None),
        ("Trần S3", None, None, None, None),
    ]


def test_grade_is_derived_from_total_instead_of_entered_values(campus):
    campus.student("S1")
    for course in ("entered", "computed", "failed", "unmarked"):
        campus.course(course)
    campus.attempt(
        "S1",
        "entered",
        AUTUMN,
        8,
        diem_chu="F",
        dat_mon=False,
        **dict.fromkeys(COMPONENTS, 1),
    )
    campus.attempt("S1", "computed", AUTUMN, None, **dict.fromkeys(COMPONENTS, 7))
    campus.attempt("S1", "failed", AUTUMN, 3, dat_mon=True)
    campus.attempt("S1", "unmarked", AUTUMN, None, diem_cuoi_ky=9, diem_he_4=4)
    assert collect_by_key(
        campus.star().grades, COURSE, TOTAL, LETTER, POINTS, PASSED, "diem_chat_luong"
    ) == {
        "entered": (8, "B+", 3.5, True, 10.5),
        "computed": (7, "B", 3, True, 9),
        "failed": (3, "F", 0, False, None),
        "unmarked": (None, None, None, False, None),
    }


def test_deduplication_keeps_latest_grade_even_if_null(campus):
    campus.student("S1")
    campus.course("C1")
    campus.attempt("S1", "C1", AUTUMN, 9)
    campus.attempt("S1", "C1", AUTUMN, None)
    campus.attempt(" s1", "C1", AUTUMN, 5)
    assert values(campus.star().grades, TOTAL) == [None]


def test_deduplication_keeps_first_enrolment_by_normalised_student_id(campus):
    campus.student("S1")
    campus.course("C1")
    first_id = campus.enrol("\ts1 ", "C1", AUTUMN)
    campus.enrol("S1", "C1", AUTUMN, trang_thai="Đã rút")
    campus.enrol("S1", "c1", SPRING)
    assert values(campus.star().enrolments, STUDENT, "ma_dang_ky", "trang_thai") == [
        ("S1", first_id, ENROLLED)
    ]


def test_conduct_columns_are_cast_and_label_is_derived_only_when_missing(campus):
    campus.student("S1")
    campus.conduct("S1", AUTUMN, "50", loai_hoc_bong="superseded")
    campus.conduct(
        "s1 ", f" {AUTUMN}", " 89.9", loai_hoc_bong="\t", muc_tien_hb="1.500.000"
    )
    campus.conduct(
        "S1",
        SPRING,
        "120",
        xep_loai_rl="Kh?",
        loai_hoc_bong=" KKHT",
        muc_tien_hb="-5.5",
    )
    campus.conduct("S1", SUMMER, "N/A", hinh_thuc_ky_luat="Warning")
    campus.conduct("S1", SUMMER, "10", file_name="ctsv_all.csv")
    columns = (
        "diem_rl",
        "xep_loai_rl",
        "loai_hoc_bong",
        "muc_tien_hb",
        "co_hoc_bong",
        "bi_ky_luat",
    )
    assert collect_by_key(campus.star().conduct, TERM, *columns) == {
        AUTUMN: (89, "Tốt", None, 0, False, False),
        SPRING: (120, "Kh?", " KKHT", -5, True, False),
        SUMMER: (None, None, None, 0, False, True),
    }


def test_finance_amounts_are_non_negative_integers(campus):
    campus.student("S1")
    campus.fees("s1", AUTUMN, da_dong=-5, con_no=0.9, ngay_dong_cuoi="31/01/2024")
    campus.fees(
        "S1",
        SPRING,
        da_dong="7.9",
        con_no=1,
        duoc_mien_giam=True,
        ngay_dong_cuoi="2024-01-31",
    )
    campus.fees("S1", f"{SUMMER} ", con_no=9)
    columns = (
        "hoc_phi_phai_dong",
        "da_dong",
        "con_no",
        "con_no_flag",
        "duoc_mien_giam",
        "ngay_dong_cuoi",
    )
    assert collect_by_key(campus.star().finance, TERM, *columns) == {
        AUTUMN: (0, 0, 0, False, False, None),
        SPRING: (0, 7, 1, True, True, date(2024, 1, 31)),
    }
