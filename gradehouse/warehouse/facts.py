"""Load conformed rows into the fact tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, isnotnull, lit, when

from gradehouse.names import COURSE, CREDITS, ENROLMENT, INSTRUCTOR, STUDENT, TERM
from gradehouse.operators.dedup import keep_first
from gradehouse.operators.joins import (
    broadcast_if_small,
    materialise_join_side,
    hint_sort_merge_if_large,
)
from gradehouse.operators.merge import (
    ACTION,
    INSERTED,
    UNCHANGED,
    UPDATED,
    assign_interleaved_keys,
    upsert,
)
from gradehouse.operators.tally import RowCounters
from gradehouse.operators.versions import IS_CURRENT, VERSION
from gradehouse.session import run_concurrently
from gradehouse.storage.clusters import BucketSpec, enable_bucketed_joins
from gradehouse.storage.scratch import materialise_in_buckets
from gradehouse.storage.table import BUCKET, Table
from gradehouse.warehouse import conform
from gradehouse.warehouse.model import (
    COURSE_DIMENSION,
    ENROLMENT_FACT,
    FACTS,
    GRADE_FACT,
    INSTRUCTOR_DIMENSION,
    STUDENT_DIMENSION,
    STUDENT_KEY,
    SUMMARY,
    TERM_DIMENSION,
    TERM_KEY,
    Fact,
    Warehouse,
)

log = logging.getLogger(__name__)

REPOINTED = "repointed"

# Maximum number of changed rows for which the keys (eight bytes each) are broadcast.
FEW_CHANGES = 1_000_000


def _assign_fact_keys(warehouse: Warehouse, fact: Fact, rows: DataFrame) -> DataFrame:
    """Assign surrogate keys to new fact rows, using one key sequence per student version to preserve bucketing."""
    table = warehouse.tables[fact.name]
    sequence_id = col(STUDENT_KEY) - 1
    num_sequences = (
        warehouse.read(STUDENT_DIMENSION.name).agg(F.max(STUDENT_KEY)).scalar()
    )
    order_by = [TERM_KEY, COURSE_DIMENSION.key] if COURSE in fact.grain else [TERM_KEY]
    return assign_interleaved_keys(
        rows.to(table.schema),
        table.read(),
        fact.key,
        sequence_id,
        num_sequences,
        order_by,
        within=[STUDENT],
    )


def resolve_keys(warehouse: Warehouse, fact: Fact, conformed: DataFrame) -> DataFrame:
    """Add dimension surrogate keys, course credits, source system and load timestamp to conformed rows.

    Rows with an unknown student, course or term are dropped. An unknown instructor is set to null. The result is
    partitioned to match the fact table's buckets, which needs no shuffle if the input is already partitioned that way.
    """
    df = conformed
    if COURSE in fact.grain:
        courses = warehouse.members(COURSE_DIMENSION).select(
            COURSE, COURSE_DIMENSION.key, CREDITS
        )
        instructors = warehouse.members(INSTRUCTOR_DIMENSION).select(
            INSTRUCTOR, INSTRUCTOR_DIMENSION.key
        )
        df = (
            df.join(broadcast_if_small(courses), COURSE)
            .join(
                warehouse.as_lookup(INSTRUCTOR_DIMENSION, instructors),
                INSTRUCTOR,
                "left",
            )
            .withColumn(
                INSTRUCTOR, when(isnotnull(INSTRUCTOR_DIMENSION.key), col(INSTRUCTOR))
            )
        )
    df = df.repartition(warehouse.tables[fact.name].buckets(), STUDENT)
    df = df.join(
        broadcast_if_small(warehouse.members(TERM_DIMENSION).select(TERM, TERM_KEY)),
        TERM,
    )
    if fact == GRADE_FACT:
        df = conform.with_quality_points(df)
    return df.join(
        warehouse.members(STUDENT_DIMENSION).select(STUDENT, STUDENT_KEY), STUDENT
    ).withColumns({"nguon_du_lieu": lit(fact.source), "ngay_load": current_timestamp()})


def upsert_fact(
    warehouse: Warehouse, fact: Fact, conformed: DataFrame
) -> dict[str, int]:
    """Upsert conformed rows into a fact table and return `inserted`, `updated`, `unchanged` and `unresolved` counts.

    Existing rows keep their surrogate key, enrolment id and original load timestamp. Rows whose student has a new
    version are repointed to it and also counted as `repointed`. Only terms present in `conformed` are compared;
    finding them takes an extra scan, so `conformed` should ideally be materialised.
    """
    table = warehouse.tables[fact.name]
    counters = RowCounters()
    incoming = resolve_keys(warehouse, fact, counters.watch(conformed, offered=True))
    action_filters = {
        action: col(ACTION) == action for action in (INSERTED, UPDATED, UNCHANGED)
    }
    counts = dict.fromkeys([*action_filters, REPOINTED], 0)
    if table.folders():
        existing = table.read().filter(
            col(TERM_KEY).isin(_term_keys(warehouse, conformed.select(TERM).distinct()))
        )
        existing = existing.withColumn("earlier_version", col(STUDENT_KEY))
        merged = upsert(
            existing,
            incoming,
            fact.grain,
            set(incoming.columns) - {ENROLMENT, "ngay_load"},
            [STUDENT_KEY],
        )
        is_repointed = col("earlier_version") != col(STUDENT_KEY)
        merged = counters.watch(merged, **action_filters, **{REPOINTED: is_repointed})
        with enable_bucketed_joins(warehouse.spark):
            _apply_changes(
                warehouse,
                fact,
                merged.filter(
                    action_filters[INSERTED] | action_filters[UPDATED] | is_repointed
                ).to(table.schema),
            )
        counts = {outcome: counters[outcome] for outcome in counts}
    else:
        counts[INSERTED] = table.replace(_assign_fact_keys(warehouse, fact, incoming))
    counts["unresolved"] = counters["offered"] - sum(
        counts[action] for action in action_filters
    )
    log.info("%s: %s", fact.name, counts)
    return counts


def _apply_changes(warehouse: Warehouse, fact: Fact, changes: DataFrame) -> None:
    """Rewrite only the (term, bucket) folders that contain changed rows.

    A nightly load delivers a full snapshot, but usually few rows change. In that case their keys are broadcast
    for the anti-join. Changes are merged with the unchanged rows bucket by bucket, which avoids a shuffle and
    still writes one file per folder.
    """
    table = warehouse.tables[fact.name]
    changes = materialise_in_buckets(
        changes, "changes", BucketSpec(STUDENT, table.buckets())
    )
    if counts_by_folder := dict(
        changes.withColumn(BUCKET, table.bucket())
        .groupBy(table.folder())
        .count()
        .collect()
    ):
        should_broadcast = sum(counts_by_folder.values()) <= FEW_CHANGES
        changed_keys = changes.select(STUDENT, fact.key).hint(
            "broadcast" if should_broadcast else "merge"
        )
        existing = table.read_with_bucket().filter(
            table.folder().isin(*counts_by_folder)
        )
        unchanged = existing.drop(BUCKET).join(
            changed_keys, [STUDENT, fact.key], "left_anti"
        )
        keyed = _assign_fact_keys(warehouse, fact, changes)
        table.replace_folders(
            upsert(unchanged, keyed, [STUDENT, fact.key], keyed.columns),
            counts_by_folder,
        )


def replace_term(
    warehouse: Warehouse, fact: Fact, conformed: DataFrame, term: str
) -> int:
    """Overwrite one term's partition with its conformed rows and return the number of rows written."""
    terms = warehouse.members(TERM_DIMENSION).filter(col(TERM) == term).select(TERM)
    incoming = _assign_fact_keys(
        warehouse,
        fact,
        resolve_keys(warehouse, fact, conformed.filter(col(TERM) == term)),
    )
    return warehouse.tables[fact.name].replace_partitions(
        incoming, _term_keys(warehouse, terms)
    )


def _term_keys(warehouse: Warehouse, codes: DataFrame) -> list[int]:
    """Collect the surrogate keys of the known terms in `codes` (at most one per calendar term)."""
    terms = warehouse.members(TERM_DIMENSION).select(TERM, TERM_KEY)
    return [
        row[TERM_KEY] for row in codes.join(broadcast_if_small(terms), TERM).collect()
    ]


def repoint_facts(warehouse: Warehouse) -> dict[str, int]:
    """Repoint fact and summary rows from expired to current student versions and return row counts per table.

    Pending changes are read from the dimension: the versions created since the last successful run. An interrupted
    job that already merged the dimension is therefore recovered by the next run, and no fact table is read when
    there are no new versions. Only the affected students' buckets are read, and only folders containing their
    rows are rewritten.
    """
    counts = dict.fromkeys([*(fact.name for fact in FACTS), SUMMARY], 0)
    students = warehouse.read(STUDENT_DIMENSION.name)
    watermark = warehouse.repointed.current() or {STUDENT_KEY: 0}
    new_versions = students.filter(
        col(IS_CURRENT)
        & (col(VERSION) > 1)
        & (col(STUDENT_KEY) > watermark[STUDENT_KEY])
    )
    if max_key := new_versions.agg(F.max(STUDENT_KEY)).first()[0]:
        expired = students.filter(~col(IS_CURRENT)).select(STUDENT, STUDENT_KEY)
        key_map = materialise_join_side(
            expired.join(
                new_versions.select(STUDENT, col(STUDENT_KEY).alias("current_key")),
                STUDENT,
            ),
            "moves",
        )
        with enable_bucketed_joins(warehouse.spark):
            counts = run_concurrently(
                warehouse.spark,
                lambda name: _repoint(warehouse.tables[name], key_map),
                counts,
            )
        warehouse.repointed.commit({STUDENT_KEY: max_key})
    log.info("rows moved to current student versions: %s", counts)
    return counts


def _repoint(table: Table, key_map: DataFrame) -> int:
    df = table.read_buckets_of(key_map)
    join_keys = [STUDENT, STUDENT_KEY]
    stale_counts = dict(
        df.join(key_map, join_keys).groupBy(table.folder()).count().collect()
    )
    if stale_counts:
        repointed = (
            df.filter(table.folder().isin(*stale_counts))
            .join(key_map, join_keys, "left")
            .withColumn(STUDENT_KEY, coalesce("current_key", STUDENT_KEY))
        )
        table.replace_folders(repointed, stale_counts)
    return sum(stale_counts.values())


def append_new_enrolments(table: Table, batch: DataFrame) -> dict[str, int]:
    """Append enrolments with a new (student, course, term) key and return `added` and `ignored` counts.

    Existing rows are never updated. The batch is deduplicated by key, keeping the first row by enrolment id.
    Rows with an incomplete key are ignored.
    """
    counters = RowCounters()
    keys = list(ENROLMENT_FACT.grain)
    valid = conform.clean_enrolment_keys(counters.watch(batch, offered=True)).dropna(
        subset=keys
    )
    added = table.append(
        keep_first(valid, keys, [ENROLMENT]).join(
            hint_sort_merge_if_large(table.read()), keys, "left_anti"
        )
    )
    counts = {"added": added, "ignored": counters["offered"] - added}
    log.info("enrolments: %s", counts)
    return counts
