"""Analytical views that dashboards query by name, and the weekly KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, count_if, sort_array, struct

from gradehouse.analytics import results, standing, students
from gradehouse.functions import scales
from gradehouse.functions.numbers import percentage
from gradehouse.functions.statuses import STUDYING
from gradehouse.names import GPA, PASSED, STATUS
from gradehouse.warehouse.star import StoredStar

VIEWS = {
    "v_student_performance": students.transcript,
    "v_at_risk_students": students.at_risk_students,
    "v_course_statistics": results.course_statistics,
    "v_cohort_summary": students.cohort_summary,
    "v_term_performance": results.term_performance,
    "v_at_risk_combined": students.combined_risk,
    "v_xet_hoc_bong": students.scholarship_review,
    "v_tai_chinh_hoc_tap": students.debt_and_study,
    "v_canh_bao_theo_hoc_ky": standing.warning_trend,
    "v_ha_bac_bang_tot_nghiep": students.graduate_downgrades,
    "v_theo_doi_sv_canh_bao": standing.warned_follow_up,
}


def register_views(star: StoredStar) -> None:
    """Register the current snapshot of the warehouse tables and analytical views as temp views for `spark.sql`."""
    for name in star.warehouse.tables:
        star.warehouse.read(name).createOrReplaceTempView(name)
    for name, build_view in VIEWS.items():
        build_view(star).createOrReplaceTempView(name)


def compute_kpis(star: StoredStar) -> DataFrame:
    """Return one row of KPIs: warning, at-risk, scholarship and downgrade counts, pass rate and hardest courses."""
    is_active = col(STATUS) == STUDYING
    is_at_risk = col("muc_do_rui_ro").isin(scales.HIGH_RISK, scales.VERY_HIGH_RISK)
    is_eligible = (
        (col(GPA) >= scales.MERIT_GPA)
        & (col("diem_rl_trung_binh") >= scales.MERIT_CONDUCT)
        & ~col("co_no_hoc_phi")
    )
    pass_rate = star.marked_grades.agg(percentage(count_if(PASSED), count("*"), 4, 1))
    hardest = results.hardest_courses(star).agg(
        sort_array(collect_list(struct("place", "ten_mon")))["ten_mon"]
    )
    return (
        star.with_summary(star.students, conduct=True, debt=True)
        .agg(
            count_if(is_active & col("canh_bao_hoc_vu")).alias("sv_canh_bao"),
            count_if(is_active & is_at_risk).alias("sv_rui_ro_cao"),
            count_if(is_active & is_eligible).alias("sv_hoc_bong"),
            count_if("bi_ha_bac_bang").alias("sv_bi_ha_bang"),
        )
        .withColumns({"ty_le_dat": pass_rate.scalar(), "top_mon_kho": hardest.scalar()})
        .fillna(0, ["ty_le_dat"])
    )
