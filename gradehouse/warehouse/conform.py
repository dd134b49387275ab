"""Clean, denormalise and deduplicate the raw sources into the eight conformed tables.

Referential integrity of a fact's student, course and term is checked later, against the dimensions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    nullif,
    when,
    year,
)

from gradehouse.functions import scales
from gradehouse.functions.columns import null_to_false, or_zero
from gradehouse.functions.dates import day_in_form
from gradehouse.functions.numbers import whole_number
from gradehouse.functions.statuses import ENROLLED
from gradehouse.functions.text import blank_to_null, clean_id, full_name, trim
from gradehouse.names import (
    COMPONENTS,
    COURSE,
    CREDITS,
    ENROLMENT,
    FACULTY,
    FEED_TERM,
    INSTRUCTOR,
    LETTER,
    MAJOR,
    PASSED,
    POINTS,
    RETAKE,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.operators.compact import pack_scores, unpack_scores
from gradehouse.operators.dedup import keep_first, keep_last
from gradehouse.operators.joins import (
    broadcast_if_small,
    hint_sort_merge_if_large,
    is_evenly_distributed,
)
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources
from gradehouse.storage.zone import Run
from gradehouse.warehouse import model

# The course types: mandatory and elective.
MANDATORY, ELECTIVE = "Bat buoc", "Tu chon"

Datasets = Sources | Run


def _with_faculty_name(df: DataFrame, sources: Datasets) -> DataFrame:
    return df.join(
        broadcast_if_small(sources[schemas.FACULTIES].select(FACULTY, "ten_khoa")),
        FACULTY,
        "left",
    )


def _bucket_by_student(df: DataFrame, buckets: int | None) -> DataFrame:
    return df.repartition(buckets, STUDENT) if buckets else df


def terms(sources: Datasets) -> DataFrame:
    """Return terms with their start and end calendar years."""
    year_columns = {
        "nam_bat_dau": year("ngay_bat_dau"),
        "nam_ket_thuc": year("ngay_ket_thuc"),
    }
    return sources[schemas.TERMS].withColumns(year_columns)


def instructors(sources: Datasets) -> DataFrame:
    """Return instructors with their full name and faculty name."""
    return _with_faculty_name(
        sources[schemas.INSTRUCTORS].withColumn("ho_ten", full_name()), sources
    )


def courses(sources: Datasets) -> DataFrame:
    """Return courses with their course type and faculty name."""
    course_type = when(col("bat_buoc"), MANDATORY).otherwise(ELECTIVE)
    return _with_faculty_name(
        sources[schemas.COURSES].withColumn("loai_hoc_phan", course_type), sources
    )


def students_with_major(sources: Datasets) -> DataFrame:
    """Return students with their full name, their own major (not their class's) and that major's faculty."""
    majors = broadcast_if_small(
        sources[schemas.MAJORS].select(MAJOR, "ten_nganh", FACULTY)
    )
    students_df = sources[schemas.STUDENTS].withColumn("ho_ten", full_name())
    return _with_faculty_name(students_df.join(majors, MAJOR, "left"), sources)


def students(sources: Datasets) -> DataFrame:
    """Left-join students to their major, faculty, class and adviser. Unmatched references yield nulls."""
    advisers = sources[schemas.INSTRUCTORS].select(
        col(INSTRUCTOR).alias("ma_co_van"), full_name().alias("ten_co_van")
    )
    classes = (
        sources[schemas.CLASSES]
        .select("ma_lop", "ten_lop", "ma_co_van")
        .join(advisers, "ma_co_van", "left")
    )
    return students_with_major(sources).join(classes, "ma_lop", "left")


def grades(
    entered: DataFrame, enrolments: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Return the latest grade per student, course and term, computing missing totals from the component scores.

    Letter, points and pass flag are derived from the total, since those entered by staff may contradict it.
    Unlike in the other facts, the student id is not normalised.
    """
    total = coalesce(TOTAL, scales.weighted_total()).alias(TOTAL)
    attempts = hint_sort_merge_if_large(entered).select(
        "ma_diem", ENROLMENT, *COMPONENTS, total, RETAKE
    )
    enrolment_keys = enrolments.select(ENROLMENT, STUDENT, COURSE, TERM, INSTRUCTOR)
    if buckets:
        # Loads carry every score through both shuffles, so pack them. Reports skip packing to allow column pruning.
        score_columns = [*COMPONENTS, TOTAL]
        attempts = unpack_scores(
            _bucket_by_student(
                pack_scores(attempts, score_columns).join(enrolment_keys, ENROLMENT),
                buckets,
            ),
            score_columns,
        )
    else:
        attempts = attempts.join(enrolment_keys, ENROLMENT)
    return keep_last(attempts, model.GRADE_FACT.grain, ["ma_diem"]).withColumns(
        {
            LETTER: scales.to_letter_grade(TOTAL),
            POINTS: scales.grade_points(TOTAL),
            PASSED: scales.has_passed(TOTAL),
        }
    )


def with_quality_points(grades_with_credits: DataFrame) -> DataFrame:
    """Add quality points (grade points times credits). The warehouse stores null rather than 0 for an F."""
    quality_points = (col(POINTS) * col(CREDITS)).cast("decimal(12,2)")
    return grades_with_credits.withColumn(
        "diem_chat_luong", nullif(quality_points, lit(0))
    )


def clean_enrolment_keys(entered: DataFrame) -> DataFrame:
    """Normalise the student id in enrolment records."""
    return entered.withColumn(STUDENT, clean_id(STUDENT))


def enrolments(entered: DataFrame, buckets: int | None = None) -> DataFrame:
    """Return the first enrolment per student, course and term, defaulting a null status to enrolled."""
    deduplicated_df = keep_first(
        _bucket_by_student(clean_enrolment_keys(entered), buckets),
        model.ENROLMENT_FACT.grain,
        [ENROLMENT],
    )
    return deduplicated_df.withColumn(
        "trang_thai", coalesce("trang_thai", lit(ENROLLED))
    )


def clean_conduct_keys(records: DataFrame) -> DataFrame:
    """Normalise the student id and term in conduct records."""
    return records.withColumns({STUDENT: clean_id(STUDENT), TERM: trim(FEED_TERM)})


def conduct(records: DataFrame, buckets: int | None = None) -> DataFrame:
    """Return the latest conduct record per student and term, with numeric fields parsed.

    Missing labels are derived from the score.
    """
    typed_df = keep_last(
        _bucket_by_student(clean_conduct_keys(records), buckets),
        model.CONDUCT_FACT.grain,
        schemas.CONDUCT_ORDER,
    ).select(
        STUDENT,
        TERM,
        whole_number("diem_ren_luyen").alias("diem_rl"),
        "xep_loai_rl",
        blank_to_null("loai_hoc_bong").alias("loai_hoc_bong"),
        or_zero(whole_number("muc_tien_hb")).alias("muc_tien_hb"),
        blank_to_null("hinh_thuc_ky_luat").alias("hinh_thuc_kl"),
        blank_to_null("ly_do_ky_luat").alias("ly_do_kl"),
        *schemas.CONDUCT_ORDER,
    )
    return typed_df.withColumns(
        {
            "xep_loai_rl": coalesce("xep_loai_rl", scales.conduct_label("diem_rl")),
            "co_hoc_bong": isnotnull("loai_hoc_bong"),
            "bi_ky_luat": isnotnull("hinh_thuc_kl"),
        }
    )


def clean_finance_keys(records: DataFrame) -> DataFrame:
    """Normalise the student id in finance records. The term is copied as is, so malformed terms won't match."""
    return records.withColumns({STUDENT: clean_id(STUDENT), TERM: col(FEED_TERM)})


def finance(records: DataFrame, buckets: int | None = None) -> DataFrame:
    """Return the latest finance record per student and term, with amounts in whole dong and negatives set to 0."""
    amount_columns = {
        name: greatest(col(name).cast("bigint"), lit(0))
        for name in schemas.FINANCE_AMOUNTS
    }
    other_columns = {
        "duoc_mien_giam": null_to_false("duoc_mien_giam"),
        "ngay_dong_cuoi": day_in_form("ngay_dong_cuoi"),
    }
    return (
        keep_last(
            _bucket_by_student(clean_finance_keys(records), buckets),
            model.FINANCE_FACT.grain,
            schemas.FINANCE_ORDER,
        )
        .drop(FEED_TERM)
        .withColumns(amount_columns | other_columns)
        .withColumn("con_no_flag", col("con_no") > 0)
    )


_DIMENSIONS = {
    model.TERM_DIMENSION.name: terms,
    model.INSTRUCTOR_DIMENSION.name: instructors,
    model.COURSE_DIMENSION.name: courses,
    model.STUDENT_DIMENSION.name: students,
}

# Maps each fact to its transform and input datasets, with the key column that links each input to a student.
_FACTS = {
    model.GRADE_FACT.name: (
        grades,
        {schemas.GRADES: ENROLMENT, schemas.ENROLMENTS: STUDENT},
    ),
    model.ENROLMENT_FACT.name: (enrolments, {schemas.ENROLMENTS: STUDENT}),
    model.CONDUCT_FACT.name: (conduct, {schemas.CONDUCT: STUDENT}),
    model.FINANCE_FACT.name: (finance, {schemas.FINANCE: STUDENT}),
}


def conform_table(
    sources: Datasets, table: str, buckets: int | None = None
) -> DataFrame:
    """Return the conformed rows for a warehouse table. If `buckets` is set, facts are repartitioned by student.

    Repartitioning and deduplication normally share one shuffle. If the source counts reveal a hot key,
    deduplication runs first in a separate shuffle so that duplicates don't skew a single bucket.
    """
    if table in _DIMENSIONS:
        return _DIMENSIONS[table](sources)
    transform, input_keys = _FACTS[table]
    input_dfs = [sources[name] for name in input_keys]
    if buckets and all(
        is_evenly_distributed(df, key, buckets)
        for df, key in zip(input_dfs, input_keys.values())
    ):
        return transform(*input_dfs, buckets)
    return _bucket_by_student(transform(*input_dfs), buckets)
