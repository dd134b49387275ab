"""Tuition billing and merit scholarship allocation."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    desc,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from gradehouse.analytics.standing import running_standing
from gradehouse.functions.columns import first_match, or_zero, translate_value
from gradehouse.functions.terms import is_summer
from gradehouse.names import COHORT, CREDITS, MAJOR, STUDENT, TERM
from gradehouse.operators.ranking import rank_large_groups
from gradehouse.warehouse.star import Star

# Price per credit in VND, keyed by the term's start year, and the summer surcharge in percent.
CREDIT_PRICES = {
    2021: 440_000,
    2022: 460_000,
    2023: 484_000,
    2024: 508_000,
    2025: 534_000,
}
DEFAULT_CREDIT_PRICE = 460_000
SUMMER_SURCHARGE = 10

# Scholarship tiers, highest first: (minimum conduct score, minimum term GPA, name, amount in VND).
SCHOLARSHIP_TIERS = (
    (90, "3.6", "KKHT Loại Xuất sắc", 8_000_000),
    (80, "3.2", "KKHT Loại Giỏi", 3_600_000),
    (65, "2.5", "KKHT Loại Khá", 1_200_000),
)


def _percent_of(amount: Column, percent: int) -> Column:
    """Return a percentage of an integer amount, rounded down. Integer division avoids floating-point error."""
    return call_function("div", amount * percent, lit(100))


def tuition_billing(star: Star) -> DataFrame:
    """Compute tuition per student and term from enrolled credits and reconcile it with the fee portal's bill."""
    base_price = coalesce(
        translate_value("nam_bat_dau", CREDIT_PRICES), lit(DEFAULT_CREDIT_PRICE)
    )
    unit_price = when(
        is_summer(), _percent_of(base_price, 100 + SUMMER_SURCHARGE)
    ).otherwise(base_price)
    amount_due = col("credits") * col("unit_price") - or_zero("so_tien_mien_giam")
    return (
        star.enrolments.groupBy(STUDENT, TERM)
        .agg(F.sum(CREDITS).alias("credits"))
        .join(star.calendar.select(TERM, unit_price.alias("unit_price")), TERM)
        .join(star.finance, [STUDENT, TERM], "left")
        .select(
            STUDENT,
            TERM,
            "credits",
            "unit_price",
            amount_due.alias("due"),
            greatest(amount_due - or_zero("da_dong"), lit(0)).alias("owed"),
            (col("hoc_phi_phai_dong") - amount_due).alias("billing_gap"),
        )
    )


def scholarship_allocation(star: Star, quota_percent: int = 10) -> DataFrame:
    """Allocate merit scholarships for each regular term, up to a quota of the candidates per major and cohort.

    Ranking avoids a window because there are only a few hundred groups and each grows with enrolment.
    Ineligible candidates rank last: they count towards the quota size but never displace an eligible candidate.
    """
    best_tier = first_match(
        (
            (col("diem_rl") >= min_conduct) & (col("gpa_in_term") >= Decimal(min_gpa)),
            tier,
        )
        for tier, (min_conduct, min_gpa, _, _) in enumerate(SCHOLARSHIP_TIERS)
    )
    candidates = (
        running_standing(star)
        .select(STUDENT, TERM, "gpa_in_term")
        .join(star.students.select(STUDENT, MAJOR, COHORT), STUDENT)
        .join(star.conduct, [STUDENT, TERM])
        .withColumn("tier", when(~col("bi_ky_luat"), best_tier))
        .select(STUDENT, TERM, MAJOR, COHORT, "gpa_in_term", "diem_rl", "tier")
    )
    merit_order = [
        isnull("tier").asc(),
        desc("gpa_in_term"),
        desc("diem_rl"),
        asc(STUDENT),
    ]
    _, _, tier_names, tier_amounts = map(list, zip(*SCHOLARSHIP_TIERS))
    return (
        rank_large_groups(candidates, [TERM, MAJOR, COHORT], merit_order)
        .withColumn(
            "quota", greatest(_percent_of(col("group_size"), quota_percent), lit(1))
        )
        .filter(isnotnull("tier") & (col("place") <= col("quota")))
        .select(
            STUDENT,
            TERM,
            MAJOR,
            COHORT,
            "gpa_in_term",
            "diem_rl",
            "quota",
            "place",
            get(lit(tier_names), "tier").alias("loai_hoc_bong"),
            get(lit(tier_amounts), "tier").cast("bigint").alias("muc_tien"),
        )
    )
