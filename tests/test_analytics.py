"""Test the reports against hand-computed cases, and the estimates and retake plans against brute-force results."""

import random
from decimal import Decimal
from itertools import count, cycle

import pytest

from gradehouse.analytics import (
    money,
    progress,
    queries,
    results,
    retakes,
    standing,
    students,
)
from gradehouse.functions.statuses import DROPPED_OUT, GRADUATED, ON_LEAVE
from gradehouse.names import COURSE, GPA, STUDENT, TERM
from tests.campus import AUTUMN, AUTUMN_2, CALENDAR, SPRING, SPRING_2, SUMMER
from tests.support import assert_same_rows, collect_by_key, connect_duckdb, values


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (queries.at_risk_students, lambda row: row[GPA]),
        (queries.combined_risk_score, lambda row: (-row.diem_rui_ro, row[GPA])),
        (
            queries.scholarship_review,
            lambda row: (-row[GPA], -(row.diem_rl_trung_binh or Decimal("inf"))),
        ),
        (queries.graduate_downgrades, lambda row: -row.pct_tc_rot),
        (
            queries.term_performance,
            lambda row: (row.ngay_bat_dau is None, row.ngay_bat_dau, row[TERM]),
        ),
    ],
)
def test_reports_have_expected_sort_order(spark, rough_tables, report, order):
    sort_keys = [order(row) for row in report(spark, rough_tables).collect()]
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)


def test_students_without_fee_records_are_classified_as_heavy_debt(campus):
    campus.students("PAID", "ONE", "TWO", "UNKNOWN")
    for student, debts in {"PAID": (0, 0), "ONE": (5, 0), "TWO": (5, 5)}.items():
        for term, amount_owed in zip((AUTUMN, SPRING), debts):
            campus.fees(student, term, con_no=amount_owed)
    assert collect_by_key(
        students.debt_and_study(campus.star()), STUDENT, "tong_con_no", "nhom_tai_chinh"
    ) == {
        "PAID": (0, students.PAID_UP),
        "ONE": (5, students.LIGHT_DEBT),
        "TWO": (10, students.HEAVY_DEBT),
        "UNKNOWN": (None, students.HEAVY_DEBT),
    }


def test_scholarship_requires_good_conduct_score_and_no_debt_or_disciplinary_action(
    campus,
):
    campus.course("C1")
    for student in ("CLEAN", "UNSCORED", "OWING", "DISCIPLINED"):
        campus.student(student)
        campus.attempt(student, "C1", AUTUMN, 9)
        campus.conduct(student, AUTUMN, None if student == "UNSCORED" else 80)
    campus.fees("OWING", SPRING, con_no=1)
    campus.conduct("DISCIPLINED", SUMMER, hinh_thuc_ky_luat="Warning")
    eligibility = collect_by_key(
        students.scholarship_review(campus.star()), STUDENT, "du_dieu_kien"
    )
    assert eligibility == {
        "CLEAN": True,
        "UNSCORED": False,
        "OWING": False,
        "DISCIPLINED": False,
    }


def test_degree_class_drops_one_level_or_to_lowest_above_25_percent_failed_credits(
    campus,
):
    for student, failed_credits, retake_score in (
        ("A", 6, 10),
        ("B", 7, 7),
        ("C", 32, 10),
        ("D", 33, 10),
    ):
        campus.student(student, GRADUATED, ma_nganh="KETOAN")
        campus.course(student, failed_credits)
        campus.attempt(student, student, AUTUMN, 1)
        campus.attempt(student, student, SUMMER, retake_score, hoc_lai=True)
    downgrades_df = students.graduate_downgrades(campus.star())
    assert collect_by_key(
        downgrades_df, STUDENT, "xep_loai_bang_goc", "xep_loai_bang_chinh_thuc"
    ) == {
        "B": ("Khá", "Trung bình"),
        "C": ("Xuất sắc", "Giỏi"),
        "D": ("Xuất sắc", "Trung bình"),
    }


def test_warning_follow_up_uses_next_regular_calendar_term(campus):
    campus.course("C1")
    next_scores = {
        standing.CLEARED: 5.5,
        standing.BETTER: 5,
        standing.UNCHANGED: 4,
        standing.WORSE: 1,
    }
    inactive_statuses = {
        "Đã thôi học": DROPPED_OUT,
        "Bảo lưu": ON_LEAVE,
        "Đã tốt nghiệp": GRADUATED,
    }
    for outcome in (*next_scores, *inactive_statuses, standing.NO_NEXT_GRADES):
        campus.student(outcome, inactive_statuses.get(outcome))
        campus.attempt(outcome, "C1", SPRING, 4)
        campus.attempt(outcome, "C1", SUMMER, 0)
        campus.attempt(outcome, "C1", AUTUMN_2, next_scores.get(outcome))
        campus.attempt(outcome, "C1", SPRING_2, 9)
    campus.student(standing.NO_NEXT_TERM)
    campus.attempt(standing.NO_NEXT_TERM, "C1", SPRING_2, 4)

    expected = [
        *[
            (outcome, SPRING, outcome)
            for outcome in (*next_scores, *inactive_statuses, standing.NO_NEXT_GRADES)
        ],
        *[
            (student, AUTUMN_2, standing.CLEARED)
            for student in (standing.BETTER, standing.UNCHANGED, standing.WORSE)
        ],
        (standing.NO_NEXT_TERM, SPRING_2, standing.NO_NEXT_TERM),
    ]
    follow_up_df = standing.warned_follow_up(campus.star())
    assert values(follow_up_df, STUDENT, "ky_canh_bao", "ket_qua_ca_nhan") == sorted(
        expected
    )


def test_warning_trend_excludes_summer_terms_and_misspelt_statuses(campus):
    campus.course("C1")
    campus.student("S1")
    campus.student("S2", "dang hoc")
    for term, score in zip(CALENDAR, (4, 9, 0, 9, 4)):
        campus.attempt("S1", "C1", term, score)
        campus.attempt("S2", "C1", term, 0)
    assert collect_by_key(
        standing.warning_trend(campus.star()), TERM, "sv_canh_bao_hk", "xu_huong"
    ) == {
        AUTUMN: (1, standing.NO_TREND),
        SPRING: (0, standing.IMPROVING),
        AUTUMN_2: (0, standing.UNCHANGED),
        SPRING_2: (1, standing.WORSENING),
    }


def test_standing_counts_every_attempt_and_exempts_first_term(campus):
    campus.course("C1")
    campus.student("S1")
    for term, score in zip(CALENDAR, (None, 0, 10, 5.5, 10)):
        campus.attempt("S1", "C1", term, score)
    assert values(
        standing.running_standing(campus.star()),
        "term_no",
        "cumulative_gpa",
        "standing",
    ) == [
        (1, Decimal("0.1"), "good"),
        (2, Decimal("0.1"), "dismissed"),
        (3, 1, "review"),
        (4, 2, "good"),
    ]


def test_ineligible_candidates_count_towards_quota_but_are_not_ranked(campus):
    campus.course("C1")
    top_candidates = [
        (10, 99, "Warning"),
        (10, None, None),
        (10, 70, None),
        (8, 85, None),
        (8, 85, None),
    ]
    for i, (score, conduct_score, disciplinary_action) in enumerate(
        top_candidates + [(4, 90, None)] * 15
    ):
        campus.student(f"S{i}")
        campus.attempt(f"S{i}", "C1", AUTUMN, score)
        campus.conduct(
            f"S{i}", AUTUMN, conduct_score, hinh_thuc_ky_luat=disciplinary_action
        )
    awards_df = money.scholarship_allocation(campus.star())
    assert values(awards_df, STUDENT, "quota", "place", "muc_tien") == [
        ("S2", 2, 1, 1_200_000),
        ("S3", 2, 2, 3_600_000),
    ]


def test_credit_price_depends_on_academic_year_and_term_type(campus):
    campus.course("C1", 2)
    campus.student("S1")
    for term in (AUTUMN, SUMMER, SPRING_2):
        campus.enrol("S1", "C1", term)
    campus.fees("S1", AUTUMN, hoc_phi_phai_dong=1000, so_tien_mien_giam=1_000_000)
    assert collect_by_key(
        money.tuition_billing(campus.star()),
        TERM,
        "unit_price",
        "due",
        "owed",
        "billing_gap",
    ) == {
        AUTUMN: (484_000, -32_000, 0, 33_000),
        SUMMER: (558_800, 1_117_600, 1_117_600, None),
        SPRING_2: (460_000, 920_000, 920_000, None),
    }


@pytest.mark.parametrize(
    ("electives", "expected"),
    [(1, {"IT": 7, "GENERAL": 9}), (2, {"IT": 15, "GENERAL": 9})],
)
def test_expected_credits_include_mandatory_courses_and_first_electives(
    campus, electives, expected
):
    offerings = [
        ("KDC", True, 1),
        ("IT", True, 1),
        ("IT", None, 1),
        ("KDC", False, 1),
        ("IT", True, 2),
    ]
    for i, (faculty, is_mandatory, term_of_study) in enumerate(offerings):
        campus.course(
            f"C{i}",
            2**i,
            ma_khoa=faculty,
            bat_buoc=is_mandatory,
            hoc_ky_de_xuat=term_of_study,
        )
    for student, major in (("IT", "CNTT"), ("GENERAL", "KETOAN")):
        campus.student(student, ma_nganh=major)
        campus.enrol(student, "C0", AUTUMN)
        campus.enrol(student, "C0", SUMMER)
    assert (
        collect_by_key(
            progress.programme_progress(campus.star(), electives),
            STUDENT,
            "expected_credits",
        )
        == expected
    )


def test_only_a_later_pass_clears_a_failure(campus):
    campus.student("S1")
    for course, scores in {
        "cleared": (1, None, 5),
        "passed before": (5, 1, None),
        "failed again": (1, 2, 3),
    }.items():
        campus.course(course)
        for term, score in zip((SPRING, SUMMER, AUTUMN_2), scores):
            campus.attempt("S1", course, term, score)
    outstanding = collect_by_key(
        retakes.outstanding_failures(campus.star()),
        COURSE,
        "failed_term",
        "later_attempts",
    )
    assert outstanding == {"passed before": (SUMMER, 1), "failed again": (SPRING, 2)}


def test_retake_plan_matches_queue_simulation(campus):
    rng = random.Random(6)
    courses = [f"C{i:02}" for i in range(14)]
    terms = list(CALENDAR)
    expected = []
    for course in courses:
        campus.course(course)
    for queue_size in range(len(courses) + 1):
        student = campus.student(f"S{queue_size}")[STUDENT]
        queue = sorted(
            (rng.randrange(len(terms)), course)
            for course in rng.sample(courses, queue_size)
        )
        for term_no, course in queue:
            campus.attempt(student, course, terms[term_no], 1)
        for plan_term, term_type in zip(count(1), cycle(["HK2", "HK3", "HK1"])):
            scheduled = (
                queue[:3]
                if term_type == "HK3"
                else [
                    entry
                    for entry in queue[:2]
                    if terms[entry[0]].startswith(term_type)
                ]
            )
            expected += [
                (student, course, plan_term, term_type) for _, course in scheduled
            ]
            if not (queue := [entry for entry in queue if entry not in scheduled]):
                break
    assert_same_rows(retakes.retake_plan(campus.star()).collect(), expected)


def test_hardest_courses_groups_by_course_name(campus):
    campus.students("S1", "S2")
    for course, name in (
        ("C1", "Logic"),
        ("C2", "Logic"),
        ("C3", "Algebra"),
        ("C4", "Too rare"),
    ):
        campus.course(course, ten_mon=name)
    for student, course, score in (
        ("S1", "C1", 1),
        ("S1", "C2", 9),
        ("S1", "C3", 1),
        ("S2", "C3", 9),
        ("S1", "C4", 1),
    ):
        campus.attempt(student, course, AUTUMN, score)
    hardest_df = results.hardest_courses(campus.star(), min_attempts=2)
    assert values(hardest_df) == [(1, "Algebra", 2, 50), (2, "Logic", 2, 50)]


def test_approx_headcounts_are_within_five_percent_at_every_grouping_level(
    spark, rough_tables
):
    exact_counts = connect_duckdb(rough_tables).execute(r"""
        SELECT ma_hoc_phan, ma_hoc_ky, count(*), count(DISTINCT student)
        FROM (SELECT *, upper(regexp_replace(ma_sinh_vien, '[\s\pZ]', '', 'g')) AS student FROM dang_ky_hoc_phan)
        WHERE student <> '' AND ma_hoc_phan IS NOT NULL AND ma_hoc_ky IS NOT NULL
        GROUP BY CUBE (ma_hoc_phan, ma_hoc_ky)""")
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in exact_counts.fetchall()
    }
    estimates = queries.approx_student_headcounts(spark, rough_tables).collect()
    assert {
        (row[COURSE], row[TERM]): (row.enrolments, row.students) for row in estimates
    } == expected
    levels = {
        ("course_term", True, True),
        ("course", True, False),
        ("term", False, True),
        ("all", False, False),
    }
    assert {
        (row.level, row[COURSE] is not None, row[TERM] is not None) for row in estimates
    } == levels
