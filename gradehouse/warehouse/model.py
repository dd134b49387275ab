"""Definitions of the nine warehouse tables: four dimensions, four facts and the student summary."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradehouse.names import (
    COURSE,
    CREDITS,
    FACULTY,
    INSTRUCTOR,
    MAJOR,
    STATUS,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.operators.versions import IS_CURRENT
from gradehouse.storage.clusters import BucketSpec
from gradehouse.storage.files import Location, Manifest
from gradehouse.storage.table import Table

# Number of interleaved sequences used to assign surrogate keys in parallel for growing dimensions.
KEY_LANES = 4096

# By default, a fact table gets one bucket per STUDENTS_PER_BUCKET students, and at least MIN_BUCKETS.
# A single task processes all terms of a bucket.
STUDENTS_PER_BUCKET = 15_000
MIN_BUCKETS = 8

# Maximum row count at which a dimension's business and surrogate keys are broadcast.
SMALL_DIMENSION_ROWS = 1_000_000


@dataclass(frozen=True)
class Dimension:
    """A dimension with business key `code` and surrogate key `key`.

    A merge overwrites the `refresh` columns (SCD Type 1). A change in any `tracked` column creates a new
    version of the member (SCD Type 2).
    """

    name: str
    code: str
    key: str
    staged_schema: str
    refresh: tuple[str, ...]
    tracked: tuple[str, ...] = ()
    key_lanes: int = 1

    @property
    def schema(self) -> str:
        scd2_columns = "phien_ban int, ngay_hieu_luc date, ngay_het_hieu_luc date, la_ban_hien_tai boolean, "
        return f"{self.key} bigint, {self.staged_schema}, {scd2_columns if self.tracked else ''}ngay_tao timestamp"


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per `grain`. `measure` is the column summed for control totals."""

    name: str
    key: str
    grain: tuple[str, ...]
    measure: str
    source: str
    staged_schema: str
    resolved_schema: str = ""

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        """The dimensions this fact references by foreign key."""
        return (
            DIMENSIONS if COURSE in self.grain else (TERM_DIMENSION, STUDENT_DIMENSION)
        )

    @property
    def schema(self) -> str:
        key_columns = f"{self.key} bigint, sinh_vien_key bigint, hoc_ky_key bigint"
        lineage_columns = "nguon_du_lieu string, ngay_load timestamp"
        return ", ".join(
            filter(
                None,
                [
                    key_columns,
                    self.staged_schema,
                    self.resolved_schema,
                    lineage_columns,
                ],
            )
        )


TERM_DIMENSION = Dimension(
    name="dim_hoc_ky",
    code=TERM,
    key="hoc_ky_key",
    staged_schema="""
        ma_hoc_ky string, nam_hoc string, hoc_ky string, ngay_bat_dau date, ngay_ket_thuc date,
        nam_bat_dau int, nam_ket_thuc int""",
    refresh=(
        "nam_hoc",
        "hoc_ky",
        "ngay_bat_dau",
        "ngay_ket_thuc",
        "nam_bat_dau",
        "nam_ket_thuc",
    ),
)
INSTRUCTOR_DIMENSION = Dimension(
    name="dim_giang_vien",
    code=INSTRUCTOR,
    key="giang_vien_key",
    staged_schema="""
        ma_giang_vien string, ho string, ten string, ho_ten string, email string, so_dien_thoai string,
        chuc_danh string, trang_thai_cong_tac string, ma_khoa string, ten_khoa string""",
    refresh=("ho_ten", "chuc_danh", "trang_thai_cong_tac", FACULTY, "ten_khoa"),
    key_lanes=KEY_LANES,
)
COURSE_DIMENSION = Dimension(
    name="dim_hoc_phan",
    code=COURSE,
    key="hoc_phan_key",
    staged_schema="""
        ma_hoc_phan string, ma_mon string, ten_mon string, so_tin_chi int, so_gio_ly_thuyet int,
        so_gio_thuc_hanh int, hoc_ky_de_xuat int, bat_buoc boolean, loai_hoc_phan string, ma_khoa string,
        ten_khoa string""",
    refresh=("ten_mon", CREDITS, FACULTY, "ten_khoa"),
)
STUDENT_DIMENSION = Dimension(
    name="dim_sinh_vien",
    code=STUDENT,
    key="sinh_vien_key",
    staged_schema="""
        ma_sinh_vien string, ho string, ten string, ho_ten string, ngay_sinh date, gioi_tinh string,
        email string, khoa_hoc string, trang_thai_hoc_tap string, ma_nganh string, ten_nganh string,
        ma_khoa string, ten_khoa string, ma_lop string, ten_lop string, ma_co_van string, ten_co_van string""",
    refresh=(
        "ho_ten",
        "email",
        "ten_nganh",
        "ten_khoa",
        "ten_lop",
        "ma_co_van",
        "ten_co_van",
    ),
    tracked=(STATUS, MAJOR, "ma_lop", FACULTY),
    key_lanes=KEY_LANES,
)
DIMENSIONS = (TERM_DIMENSION, INSTRUCTOR_DIMENSION, COURSE_DIMENSION, STUDENT_DIMENSION)

GRADE_FACT = Fact(
    name="fact_hoc_tap",
    key="hoc_tap_key",
    grain=(STUDENT, COURSE, TERM),
    measure=TOTAL,
    source="postgresql",
    staged_schema="""
        ma_sinh_vien string, ma_hoc_phan string, ma_hoc_ky string, ma_giang_vien string, ma_dang_ky bigint,
        diem_chuyen_can decimal(4,2), diem_bai_tap decimal(4,2), diem_giua_ky decimal(4,2),
        diem_cuoi_ky decimal(4,2), diem_tong_ket decimal(4,2), diem_chu string, diem_he_4 decimal(3,2),
        dat_mon boolean, hoc_lai boolean""",
    resolved_schema="hoc_phan_key bigint, giang_vien_key bigint, so_tin_chi int, diem_chat_luong decimal(12,2)",
)
ENROLMENT_FACT = Fact(
    name="fact_dang_ky",
    key="dang_ky_key",
    grain=(STUDENT, COURSE, TERM),
    measure=CREDITS,
    source="postgresql",
    staged_schema="""
        ma_sinh_vien string, ma_hoc_phan string, ma_hoc_ky string, ma_dang_ky bigint, ma_giang_vien string,
        trang_thai string, ngay_dang_ky date""",
    resolved_schema="hoc_phan_key bigint, giang_vien_key bigint, so_tin_chi int",
)
CONDUCT_FACT = Fact(
    name="fact_ctsv",
    key="ctsv_key",
    grain=(STUDENT, TERM),
    measure="diem_rl",
    source="csv_ctsv",
    staged_schema="""
        ma_sinh_vien string, ma_hoc_ky string, diem_rl bigint, xep_loai_rl string, loai_hoc_bong string,
        muc_tien_hb bigint, hinh_thuc_kl string, ly_do_kl string, co_hoc_bong boolean, bi_ky_luat boolean""",
)
FINANCE_FACT = Fact(
    name="fact_tai_chinh",
    key="tai_chinh_key",
    grain=(STUDENT, TERM),
    measure="con_no",
    source="api_portal",
    staged_schema="""
        ma_sinh_vien string, ma_hoc_ky string, hoc_phi_phai_dong bigint, da_dong bigint, con_no bigint,
        so_tien_mien_giam bigint, con_no_flag boolean, duoc_mien_giam boolean, ly_do_mien_giam string,
        ngay_dong_cuoi date""",
)
FACTS = (GRADE_FACT, ENROLMENT_FACT, CONDUCT_FACT, FINANCE_FACT)

SUMMARY = "agg_student_summary"
SUMMARY_SCHEMA = """
    sinh_vien_key bigint, ma_sinh_vien string, gpa_he_4 decimal(3,2), gpa_he_10 decimal(4,2),
    xep_loai_hoc_luc string, tong_tin_chi_dang_ky bigint, tin_chi_dat bigint, tin_chi_khong_dat bigint,
    ty_le_dat decimal(5,2), tong_mon_dang_ky bigint, so_mon_dat bigint, so_mon_khong_dat bigint,
    so_mon_hoc_lai bigint, diem_rl_trung_binh decimal(14,1), xep_loai_rl_gan_nhat string,
    tong_no_hoc_phi bigint, co_no_hoc_phi boolean, duoc_mien_giam boolean, muc_do_rui_ro string,
    canh_bao_hoc_vu boolean, hoc_ky_gan_nhat string, hoc_ky_key_gan_nhat bigint, tc_rot_lan_dau bigint,
    ty_le_tc_rot decimal(9,2), xep_loai_bang_goc string, xep_loai_bang_chinh_thuc string,
    bi_ha_bac_bang boolean, ngay_cap_nhat timestamp"""

STUDENT_KEY = STUDENT_DIMENSION.key
TERM_KEY = TERM_DIMENSION.key

# Schemas of the tables in a staging run: one conformed table per dimension and fact.
STAGED = {table.name: table.staged_schema for table in (*DIMENSIONS, *FACTS)}


def compute_bucket_count(num_students: int) -> int:
    """Return the number of fact table buckets needed for the given number of students."""
    return max(num_students // STUDENTS_PER_BUCKET, MIN_BUCKETS)


class Warehouse:
    """The star schema stored under one path. Facts are partitioned by term and bucketed by student.

    `buckets` overrides the default bucket count. `repointed` holds the high-water mark: the student key up to
    which facts have been repointed to current versions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        def get_bucket_count() -> int:
            return buckets or compute_bucket_count(
                self.tables[STUDENT_DIMENSION.name].rows_last_written()
            )

        def make_table_entry(
            name: str, schema: str, *layout, clustered: bool = False
        ) -> tuple[str, Table]:
            return name, Table(
                spark, f"{path}/{name}", schema, *layout, clustered=clustered
            )

        self.spark, self._buckets = spark, buckets
        self.repointed = Manifest(Location(spark, f"{path}/repointed"))
        self.tables = dict(
            [
                *(
                    make_table_entry(dimension.name, dimension.schema)
                    for dimension in DIMENSIONS
                ),
                *(
                    make_table_entry(
                        fact.name,
                        fact.schema,
                        TERM_KEY,
                        STUDENT,
                        get_bucket_count,
                        clustered=True,
                    )
                    for fact in FACTS
                ),
                make_table_entry(SUMMARY, SUMMARY_SCHEMA),
            ]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table. A table that doesn't exist yet reads as empty and is created on first write."""
        return self.tables[name].read()

    def members(self, dimension: Dimension) -> DataFrame:
        """Return one row per dimension member, using the current version for SCD Type 2 dimensions."""
        df = self.read(dimension.name)
        return df.filter(IS_CURRENT) if dimension.tracked else df

    def as_lookup(self, dimension: Dimension, keys: DataFrame) -> DataFrame:
        """Add a broadcast hint to a narrow projection of a dimension, unless the dimension has too many rows."""
        return (
            keys.hint("broadcast")
            if self.tables[dimension.name].rows_last_written() <= SMALL_DIMENSION_ROWS
            else keys
        )

    def clusterings(self, num_students: int) -> dict[str, BucketSpec]:
        """Return each fact table's bucket spec. Empty tables get the spec for an initial load of `num_students`."""
        tables = {fact.name: self.tables[fact.name] for fact in FACTS}
        initial_buckets = self._buckets or compute_bucket_count(num_students)
        return {
            name: BucketSpec(
                STUDENT, table.buckets() if table.folders() else initial_buckets
            )
            for name, table in tables.items()
        }
