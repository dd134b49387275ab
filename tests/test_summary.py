"""Tests for student summary metrics against hand-calculated values."""

from decimal import Decimal

from gradehouse.functions.statuses import GRADUATED, STUDYING
from gradehouse.names import GPA, MAJOR, STUDENT
from gradehouse.warehouse import summary
from tests.campus import AUTUMN, AUTUMN_2, SPRING, SUMMER
from tests.support import collect_by_key, create_df, values

RESULTS_SCHEMA = (
    "ma_sinh_vien string, ma_nganh string, khoa_hoc string, trang_thai_hoc_tap string, tong_mon_dang_ky bigint, "
    "tong_tin_chi_dang_ky bigint, gpa_he_4 decimal(3,2), tc_rot_lan_dau bigint"
)


def get_summary_metrics(campus, columns):
    star = campus.star()
    (row,) = star.summarise(star.students).select(*columns).collect()
    return row.asDict()


def test_each_course_counts_once_using_best_attempt(campus):
    campus.student("S1")
    for course, credits in (("retaken", 3), ("failed", 2), ("unmarked", 4)):
        campus.course(course, credits)
    campus.attempt("S1", "retaken", AUTUMN, 2)
    campus.attempt("S1", "retaken", SUMMER, 8.5, hoc_lai=True)
    campus.attempt("S1", "failed", SPRING, 3, hoc_lai=None)
    campus.attempt("S1", "unmarked", AUTUMN_2, None, hoc_lai=True)
    expected = {
        GPA: Decimal("2.22"),
        "gpa_he_10": Decimal("6.30"),
        "tong_tin_chi_dang_ky": 9,
        "tin_chi_dat": 3,
        "tin_chi_khong_dat": 2,
        "ty_le_dat": 60,
        "tong_mon_dang_ky": 3,
        "so_mon_hoc_lai": 1,
        "tc_rot_lan_dau": 3,
        "hoc_ky_gan_nhat": SUMMER,
    }
    assert get_summary_metrics(campus, expected) == expected


def test_student_without_facts_gets_academic_warning_and_highest_risk(campus):
    campus.student("S1")
    expected = {
        GPA: 0,
        "xep_loai_hoc_luc": "Yếu",
        "muc_do_rui_ro": "Rất cao",
        "canh_bao_hoc_vu": True,
        "ty_le_dat": None,
        "hoc_ky_gan_nhat": None,
        "diem_rl_trung_binh": None,
        "tong_no_hoc_phi": 0,
        "duoc_mien_giam": False,
    }
    assert get_summary_metrics(campus, expected) == expected


def test_conduct_mean_is_rounded_twice_and_latest_label_is_nullable(spark):
    scored_rows = [("S1", f"HK1-{i}", 80 - (i < 11), "Tốt") for i in range(200)]
    schema = "ma_sinh_vien string, ma_hoc_ky string, diem_rl bigint, xep_loai_rl string"
    conduct_df = create_df(spark, schema, *scored_rows, ("S1", SUMMER, None, None))
    assert values(
        summary.with_conduct(
            create_df(spark, "ma_sinh_vien string", ["S1"]), conduct_df
        )
    ) == [("S1", 80, None)]


def test_programme_credits_fall_back_from_graduates_to_oldest_cohort_to_all_students(
    spark,
):
    students = [
        ("graduates", "B22", GRADUATED, 1, 120),
        ("graduates", "B21", STUDYING, 1, 150),
        ("oldest", "B20", None, 1, 30),
        ("oldest", "B21", STUDYING, 1, 90),
        ("oldest", "B22", STUDYING, 1, 100),
        ("oldest", "B21", GRADUATED, 0, 0),
        ("anybody", "B21", STUDYING, 0, 0),
        ("anybody", "B22", STUDYING, 1, 40),
        ("anybody", "B23", STUDYING, 1, 60),
        ("nobody", "B21", STUDYING, 0, 0),
    ]
    credits_df = summary.estimate_programme_credits(
        create_df(spark, RESULTS_SCHEMA, *[("S", *student) for student in students])
    )
    assert collect_by_key(credits_df, MAJOR, "tong_tc_ct") == {
        "graduates": 120,
        "oldest": 90,
        "anybody": 60,
        "nobody": None,
    }


def test_only_top_two_degree_classes_are_downgraded(spark):
    expected = {
        ("CNTT", 3.6, 5): ("Xuất sắc", "Xuất sắc", False, 5),
        ("CNTT", 3.6, 6): ("Xuất sắc", "Giỏi", True, 6),
        ("CNTT", 3.2, 6): ("Giỏi", "Khá", True, 6),
        ("CNTT", 3.19, 50): ("Khá", "Khá", False, 50),
        ("CNTT", 1.99, 50): (None, None, False, 50),
        (None, 3.6, 50): ("Xuất sắc", "Xuất sắc", None, 0),
    }
    students_df = create_df(
        spark,
        RESULTS_SCHEMA,
        *[
            (str(case), case[0], "B21", GRADUATED, 1, 100, *case[1:])
            for case in expected
        ],
    )
    columns = (
        "xep_loai_bang_goc",
        "xep_loai_bang_chinh_thuc",
        "bi_ha_bac_bang",
        "ty_le_tc_rot",
    )
    degree_classes = collect_by_key(
        summary.with_degree_classes(students_df), STUDENT, *columns
    )
    assert degree_classes == {str(case): outcome for case, outcome in expected.items()}
