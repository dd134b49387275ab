"""Merge conformed records into the dimension tables."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp

from gradehouse.names import FACULTY, MAJOR, STATUS, STUDENT
from gradehouse.operators.joins import broadcast_if_small
from gradehouse.operators.merge import ACTION, INSERTED, fill_surrogate_keys, upsert
from gradehouse.operators.tally import RowCounters
from gradehouse.operators.versions import (
    VERSIONED,
    any_tracked_change,
    has_changed,
    merge_versions,
    replay_versions,
)
from gradehouse.session import run_concurrently
from gradehouse.warehouse import conform
from gradehouse.warehouse.model import (
    DIMENSIONS,
    STUDENT_DIMENSION,
    Dimension,
    Warehouse,
)

log = logging.getLogger(__name__)

CREATED = "ngay_tao"

STUDENT_HISTORY_SCHEMA = """
    ma_sinh_vien string, phien_ban int, trang_thai_hoc_tap string, ma_nganh string, ma_lop string,
    ma_khoa string, email string, from_run string, to_run string"""


def merge_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    source_df: DataFrame,
    effective_date: date | None = None,
) -> dict[str, int]:
    """Merge one row per natural key into a dimension and return the `rows`, `inserted` and `versioned` counts.

    Existing rows keep their surrogate keys, and members missing from the source are left unchanged. New SCD Type 2
    versions start on `effective_date` (today by default); `repoint_facts` updates the facts' foreign keys afterwards.
    """
    target_df = warehouse.read(dimension.name)
    source_df = source_df.drop(CREATED)
    if dimension.tracked:
        merged_df = merge_versions(
            target_df,
            source_df,
            dimension.code,
            effective_date or date.today(),
            changed=any_tracked_change(dimension.tracked),
            refresh=dimension.refresh,
            per_version=[dimension.key, CREATED],
        )
    else:
        merged_df = upsert(target_df, source_df, [dimension.code], dimension.refresh)
    return _write_dimension(warehouse, dimension, target_df, merged_df)


def merge_dimensions(
    warehouse: Warehouse,
    sources: conform.Datasets,
    dimensions: Iterable[Dimension] = DIMENSIONS,
    effective_date: date | None = None,
) -> None:
    """Conform and merge several dimensions concurrently, directly from the sources."""

    def conform_and_merge(dimension: Dimension) -> None:
        merge_dimension(
            warehouse,
            dimension,
            conform.conform_table(sources, dimension.name),
            effective_date,
        )

    run_concurrently(warehouse.spark, conform_and_merge, dimensions)


def sync_statuses(
    warehouse: Warehouse,
    registrar_students: DataFrame,
    effective_date: date | None = None,
) -> int:
    """Add an SCD Type 2 version for each student whose status differs from the registrar's, and return the count.

    Statuses are compared without normalisation. No other attributes are synced and no new students are inserted.
    """
    target_df = warehouse.read(STUDENT_DIMENSION.name)
    merged_df = merge_versions(
        target_df,
        registrar_students.select(STUDENT, STATUS),
        STUDENT,
        effective_date or date.today(),
        changed=has_changed(col(f"old_{STATUS}"), col(f"new_{STATUS}")),
        per_version=[STUDENT_DIMENSION.key, CREATED],
        add_new=False,
    )
    return _write_dimension(warehouse, STUDENT_DIMENSION, target_df, merged_df)[
        VERSIONED
    ]


def _write_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    target_df: DataFrame,
    merged_df: DataFrame,
) -> dict[str, int]:
    keyed_df = fill_surrogate_keys(
        merged_df, target_df, dimension.key, dimension.code, dimension.key_lanes
    )
    timestamped_df = keyed_df.withColumn(
        CREATED, coalesce(CREATED, current_timestamp())
    )
    counters = RowCounters()
    observed_df = counters.watch(
        timestamped_df,
        inserted=col(ACTION) == INSERTED,
        versioned=col(ACTION) == VERSIONED,
    )
    counts = {
        "rows": warehouse.tables[dimension.name].replace(observed_df),
        **counters.counts(),
    }
    log.info("%s: %s", dimension.name, counts)
    return counts


def student_history(extracts: DataFrame, majors: DataFrame) -> DataFrame:
    """Rebuild each student's version history from the archived extracts, with validity ranges given as run ids."""
    extracts_with_faculty = extracts.join(
        broadcast_if_small(majors.select(MAJOR, FACULTY)), MAJOR, "left"
    )
    return replay_versions(
        extracts_with_faculty, STUDENT, "run_id", STUDENT_DIMENSION.tracked, ["email"]
    )
