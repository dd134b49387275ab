"""Type 2 slowly changing dimensions (SCD2), with one row per version."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    get,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from gradehouse.functions.text import stated
from gradehouse.operators.merge import ACTION, INSERTED, KEPT, join_stored_and_incoming

VERSION = "phien_ban"
VALID_FROM = "ngay_hieu_luc"
VALID_TO = "ngay_het_hieu_luc"
IS_CURRENT = "la_ban_hien_tai"

VERSIONED = "versioned"


def has_changed(old: Column, new: Column) -> Column:
    """Return whether a value has changed. Null to non-null counts as a change; non-null to null does not."""
    return new.isNotNull() & ~new.eqNullSafe(old)


def any_tracked_change(tracked_cols: Sequence[str]) -> Column:
    """Build a `merge_versions` condition that detects changes to tracked columns, ignoring padding and placeholders."""
    return reduce(
        or_,
        [
            has_changed(stated(f"old_{name}"), stated(f"new_{name}"))
            for name in tracked_cols
        ],
    )


def merge_versions(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    natural_key: str,
    effective_date: date,
    changed: Column,
    refresh: Collection[str] = (),
    per_version: Collection[str] = (),
    add_new: bool = True,
) -> DataFrame:
    """Merge one incoming row per `natural_key` and return the full dimension with an `action` column.

    `changed` compares a member's `old_` and `new_` columns. Where it is true, the current version is closed on
    `effective_date` and a new one opens with the incoming values, inheriting columns missing from `incoming_df`,
    except those in `per_version`, which start as null. Otherwise only the `refresh` columns are overwritten.
    """
    incoming_cols = set(incoming_df.columns) - {natural_key}
    date_literal = f"DATE '{effective_date.isoformat()}'"
    stored_exprs = {name: f"old_{name}" for name in stored_df.columns} | {
        natural_key: natural_key
    }
    existing_version = {
        **stored_exprs,
        **{
            name: f"IF(is_incoming AND NOT opens, new_{name}, old_{name})"
            for name in refresh
        },
        VALID_TO: f"IF(opens, {date_literal}, NULL)",
        IS_CURRENT: "NOT opens",
        ACTION: f"'{KEPT}'",
    }
    new_version = {
        **stored_exprs,
        **{name: f"new_{name}" for name in incoming_cols if name in stored_exprs},
        **dict.fromkeys(per_version, "NULL"),
        VERSION: f"coalesce(old_{VERSION}, 0) + 1",
        VALID_FROM: date_literal,
        VALID_TO: "NULL",
        IS_CURRENT: "true",
        ACTION: f"IF(is_stored, '{VERSIONED}', '{INSERTED}')",
    }
    merged_df = (
        join_stored_and_incoming(
            stored_df.filter(IS_CURRENT),
            incoming_df,
            [natural_key],
            "full" if add_new else "left",
        )
        .withColumn("opens", isnull("is_stored") | changed)
        .withColumn("is_opened", explode(array(lit(False), lit(True))))
        .filter("IF(is_opened, opens, is_stored)")
        .selectExpr(
            *[
                f"IF(is_opened, {new_version[name]}, {existing_version[name]}) AS {name}"
                for name in existing_version
            ]
        )
    )
    return merged_df.unionByName(
        stored_df.filter(~col(IS_CURRENT)).withColumn(ACTION, lit(KEPT))
    )


def replay_versions(
    extracts_df: DataFrame,
    natural_key: str,
    run_col: str,
    tracked_cols: Sequence[str],
    refresh: Sequence[str],
) -> DataFrame:
    """Rebuild the version history that merging the extracts run by run would produce, using a single shuffle.

    Whether a row opens a version depends on the row that opened the previous version, so each member's states are
    folded in run order. A member has one state per run, and duplicates are removed before the shuffle.
    """
    comparison_values = struct(
        *[stated(name).alias(name) for name in tracked_cols]
    ).alias("compared")
    state = struct(
        col(run_col).alias("from_run"), *tracked_cols, *refresh, comparison_values
    )
    histories_df = extracts_df.groupBy(natural_key).agg(
        sort_array(collect_set(state)).alias("states")
    )

    def apply_state(versions: Column, new_state: Column) -> Column:
        current = element_at(versions, -1)
        is_changed = reduce(
            or_,
            [
                has_changed(current["compared"][name], new_state["compared"][name])
                for name in tracked_cols
            ],
        )
        refreshed = reduce(
            lambda version, name: version.withField(name, new_state[name]),
            refresh,
            current,
        )
        closed_versions = F.slice(versions, 1, size(versions) - 1)
        return when(is_changed, concat(versions, array(new_state))).otherwise(
            concat(closed_versions, array(refreshed))
        )

    initial_versions = array(get("states", 0))
    remaining_states = F.slice("states", 2, size("states"))
    return (
        histories_df.select(
            natural_key,
            aggregate(remaining_states, initial_versions, apply_state).alias(
                "versions"
            ),
        )
        .select(
            natural_key,
            col("versions.from_run").alias("starts"),
            posexplode_outer("versions"),
        )
        .select(
            natural_key,
            (col("pos") + 1).alias(VERSION),
            "col.*",
            expr("get(starts, pos + 1) AS to_run"),
        )
        .drop("compared")
    )
