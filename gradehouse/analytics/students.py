"""Student reports: transcripts, risk lists, scholarship review, debt and degree downgrades.

Sorted reports use the student ID as the final sort key. This makes the order deterministic and avoids
skewed sort partitions, even when a third of the students have the same GPA.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    isnull,
    lit,
    when,
)

from gradehouse.functions import scales
from gradehouse.functions.columns import null_to_false, translate_value
from gradehouse.functions.numbers import percentage, rounded_mean
from gradehouse.functions.statuses import GRADUATED
from gradehouse.names import (
    COHORT,
    COMPONENTS,
    COURSE,
    CREDITS,
    GPA,
    INSTRUCTOR,
    LETTER,
    MAJOR,
    PASSED,
    POINTS,
    RETAKE,
    STATUS,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.operators.joins import broadcast_if_small
from gradehouse.warehouse.star import Star
from gradehouse.warehouse.summary import DOWNGRADE_PERCENT, failed_credits_exceed

WEAK_CONDUCT_THRESHOLD = 50

# Minimum GPA for each merit scholarship tier proposed by the review.
PROPOSED_SCHOLARSHIPS = (
    (Decimal("3.6"), "KKHT loai 1"),
    (scales.MERIT_GPA, "KKHT loai 2"),
)

# Debt categories: paid in full, one term outstanding, and two or more terms outstanding.
PAID_UP = "Đã đóng đủ"
LIGHT_DEBT = "Nợ nhẹ (1 HK)"
HEAVY_DEBT = "Nợ nặng (≥2 HK)"

# Graduates who failed more than this percentage of programme credits receive the lowest degree class.
LOWEST_CLASS_PERCENT = 25

# Maps each academic class to its count column in the cohort summary.
CLASS_COLUMNS = {
    "Xuất sắc": "xuat_sac",
    "Giỏi": "gioi",
    "Khá": "kha",
    "Trung bình": "trung_binh",
    "Yếu": "yeu",
}


def transcript(star: Star) -> DataFrame:
    """Return all grades, including unmarked ones, with current student, course, instructor and term attributes."""
    student_columns = [
        "ho_ten",
        COHORT,
        "ten_khoa",
        MAJOR,
        "ten_nganh",
        "ten_lop",
        STATUS,
    ]
    courses = broadcast_if_small(
        star.courses.select(COURSE, "ten_mon", "bat_buoc", "loai_hoc_phan")
    )
    instructors = star.instructors.select(
        INSTRUCTOR, col("ho_ten").alias("ten_giang_vien"), "chuc_danh"
    )
    return (
        star.grades.join(
            star.students_in_full.select(STUDENT, *student_columns), STUDENT
        )
        .join(instructors, INSTRUCTOR, "left")
        .join(courses, COURSE)
        .join(star.calendar.select(TERM, "nam_hoc", "hoc_ky"), TERM)
        .select(
            STUDENT,
            COURSE,
            TERM,
            *student_columns,
            "ten_mon",
            CREDITS,
            "bat_buoc",
            "loai_hoc_phan",
            "ten_giang_vien",
            "chuc_danh",
            "nam_hoc",
            "hoc_ky",
            *COMPONENTS,
            TOTAL,
            LETTER,
            POINTS,
            PASSED,
            RETAKE,
            col(CREDITS).alias("tin_chi_mon"),
            "diem_chat_luong",
        )
    )


def at_risk_students(star: Star) -> DataFrame:
    """Return students who need academic support, with their adviser, sorted by ascending GPA."""
    return (
        star.with_summary(star.students_in_full, debt=True)
        .filter(col("canh_bao_hoc_vu") | (col("muc_do_rui_ro") == scales.HIGH_RISK))
        .select(
            STUDENT,
            "ho_ten",
            "ten_khoa",
            "ten_nganh",
            "ten_lop",
            COHORT,
            STATUS,
            "ten_co_van",
            GPA,
            "gpa_he_10",
            "xep_loai_hoc_luc",
            "muc_do_rui_ro",
            "so_mon_khong_dat",
            "so_mon_hoc_lai",
            "ty_le_dat",
            "canh_bao_hoc_vu",
            "ngay_cap_nhat",
        )
        .orderBy(GPA, STUDENT)
    )


def cohort_summary(star: Star) -> DataFrame:
    """Aggregate student count, mean GPA, academic class counts and warnings by cohort and major."""
    class_counts = [
        count_if(col("xep_loai_hoc_luc") == label).alias(name)
        for label, name in CLASS_COLUMNS.items()
    ]
    return (
        star.with_summary(star.students_with_major)
        .groupBy(COHORT, "ten_khoa", "ten_nganh")
        .agg(
            count("*").alias("tong_sinh_vien"),
            rounded_mean(GPA, 3).alias("gpa_trung_binh"),
            *class_counts,
            count_if("canh_bao_hoc_vu").alias("co_canh_bao"),
        )
        .orderBy(COHORT, "ten_khoa", "ten_nganh")
    )


def combined_risk(star: Star) -> DataFrame:
    """Score medium- and high-risk students from 0 to 3: one point each for low GPA, poor conduct and debt.

    Very high-risk students are excluded; `at_risk_students` lists them.
    """
    risk_flags = {
        "hoc_tap_yeu": scales.is_below_warning_gpa(GPA),
        "rl_yeu": null_to_false(col("diem_rl_trung_binh") < WEAK_CONDUCT_THRESHOLD),
        "no_hoc_phi": col("co_no_hoc_phi"),
    }
    return (
        star.with_summary(star.students_in_full, conduct=True, debt=True)
        .filter(col("muc_do_rui_ro").isin(scales.MEDIUM_RISK, scales.HIGH_RISK))
        .select(
            STUDENT,
            "ho_ten",
            COHORT,
            "ten_nganh",
            "ten_lop",
            "ten_co_van",
            GPA,
            "xep_loai_hoc_luc",
            "so_mon_khong_dat",
            "canh_bao_hoc_vu",
            "diem_rl_trung_binh",
            "xep_loai_rl_gan_nhat",
            "tong_no_hoc_phi",
            "co_no_hoc_phi",
            "muc_do_rui_ro",
            *[flag.alias(name) for name, flag in risk_flags.items()],
            sum(flag.cast("int") for flag in risk_flags.values()).alias("diem_rui_ro"),
            "ngay_cap_nhat",
        )
        .orderBy(desc("diem_rui_ro"), GPA, STUDENT)
    )


def scholarship_review(star: Star) -> DataFrame:
    """Return merit scholarship candidates by descending GPA, with eligibility based on conduct, debt and discipline."""
    disciplined = (
        star.conduct.filter("bi_ky_luat").select(STUDENT, "bi_ky_luat").distinct()
    )
    has_good_conduct = null_to_false(
        col("diem_rl_trung_binh") >= scales.MERIT_CONDUCT
    ) & isnull("bi_ky_luat")
    return (
        star.with_summary(star.students_in_full, conduct=True, debt=True)
        .filter(col(GPA) >= scales.MERIT_GPA)
        .join(disciplined, STUDENT, "left")
        .select(
            STUDENT,
            "ho_ten",
            COHORT,
            "ten_nganh",
            "ten_lop",
            GPA,
            "xep_loai_hoc_luc",
            "diem_rl_trung_binh",
            "xep_loai_rl_gan_nhat",
            "co_no_hoc_phi",
            "duoc_mien_giam",
            scales.assign_band(GPA, PROPOSED_SCHOLARSHIPS).alias(
                "loai_hoc_bong_de_xuat"
            ),
            (has_good_conduct & ~col("co_no_hoc_phi")).alias("du_dieu_kien"),
        )
        .orderBy(desc(GPA), desc_nulls_first("diem_rl_trung_binh"), STUDENT)
    )


def compute_tuition_totals(finance: DataFrame) -> DataFrame:
    """Aggregate billed, paid and outstanding tuition across all terms for each student with finance facts."""
    return finance.groupBy(STUDENT).agg(
        count("*").alias("terms"),
        F.sum("hoc_phi_phai_dong").alias("tong_hoc_phi"),
        F.sum("da_dong").alias("tong_da_dong"),
        F.sum("con_no").alias("tong_con_no"),
        count_if(col("con_no") > 0).alias("so_ky_no"),
        bool_or("duoc_mien_giam").alias("duoc_mien_giam"),
    )


def debt_and_study(star: Star) -> DataFrame:
    """Join each student's academic results with their tuition and debt totals.

    Students missing from the fee portal have no proof of payment, so they default to `HEAVY_DEBT`.
    """
    group = (
        when(col("tong_con_no") == 0, PAID_UP)
        .when(col("so_ky_no") == 1, LIGHT_DEBT)
        .otherwise(HEAVY_DEBT)
    )
    return (
        star.with_summary(star.students_with_major)
        .select(
            STUDENT, "ho_ten", COHORT, "ten_nganh", GPA, "xep_loai_hoc_luc", "ty_le_dat"
        )
        .join(compute_tuition_totals(star.finance).drop("terms"), STUDENT, "left")
        .withColumn("nhom_tai_chinh", group)
    )


def graduate_downgrades(star: Star) -> DataFrame:
    """Return graduates whose degree class is downgraded because of credits failed on the first attempt.

    Implements the graduation board's rule. Unlike the summary's estimate, it uses official programme credit
    totals, applies to every degree class, and assigns the lowest class when more than 25% of credits were failed.
    """
    base_class = scales.degree_class(GPA)
    lowest_class = scales.ACADEMIC_CLASSES[-1][1]
    final_class = when(
        failed_credits_exceed(LOWEST_CLASS_PERCENT), lowest_class
    ).otherwise(scales.downgrade_degree_class(base_class))
    return (
        star.with_summary(star.students_with_major.filter(col(STATUS) == GRADUATED))
        .withColumn(
            "tong_tc_ct",
            translate_value(MAJOR, scales.PROGRAMME_CREDITS).cast("bigint"),
        )
        .filter(
            ~scales.is_below_warning_gpa(GPA) & failed_credits_exceed(DOWNGRADE_PERCENT)
        )
        .select(
            STUDENT,
            "ho_ten",
            "ten_nganh",
            COHORT,
            GPA,
            base_class.alias("xep_loai_bang_goc"),
            "tc_rot_lan_dau",
            "tong_tc_ct",
            percentage("tc_rot_lan_dau", "tong_tc_ct", 8, 1).alias("pct_tc_rot"),
            final_class.alias("xep_loai_bang_chinh_thuc"),
            lit(True).alias("bi_ha_bac"),
        )
        .orderBy(desc("pct_tc_rot"), STUDENT)
    )
