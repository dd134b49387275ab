"""Tests for the generic operators, compared with plain Python reference implementations on random rows."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import asc, col, desc

from gradehouse.operators.dedup import keep_first, keep_last
from gradehouse.operators.joins import anti_join
from gradehouse.operators.merge import fill_surrogate_keys, upsert
from gradehouse.operators.ranking import rank_large_groups
from gradehouse.operators.tally import RowCounters
from gradehouse.operators.versions import (
    any_tracked_change,
    merge_versions,
    replay_versions,
)
from gradehouse.session import run_concurrently
from tests.support import assert_same_rows, collect_by_key, create_df, settings, values


@pytest.mark.parametrize("order", [["line"], ["file", "line"]])
def test_deduplication_keeps_one_entire_row_per_key(spark, order):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.choice([1, None]),
            rng.choice("xy"),
            line,
            rng.choice([str(line), None]),
        )
        for line in rng.sample(range(200), 200)
    ]
    ordered = sorted(rows, key=lambda row: row[4 - len(order) : 4])
    df = create_df(
        spark, "id string, term int, file string, line int, note string", *rows
    ).repartition(5)

    assert_same_rows(
        keep_last(df, ["id", "term"], order).collect(),
        [*{row[:2]: row for row in ordered}.values()],
    )
    first_by_key = {row[:2]: row for row in reversed(ordered)}
    assert_same_rows(
        keep_first(df, ["id", "term"], order).collect(), [*first_by_key.values()]
    )


def test_upsert_overwrites_only_update_columns_even_with_nulls(spark):
    target_df = create_df(
        spark,
        "id int, name string, born int, serial int",
        (1, "old", 1990, 7),
        (2, "old", 1991, 8),
        [4],
    )
    source_df = create_df(
        spark,
        "id int, name string, born int",
        (2, None, 2001),
        (3, "new", 2002),
        (4, None, 2003),
    )
    assert values(upsert(target_df, source_df, ["id"], update=["name"])) == [
        (1, "old", 1990, 7, "kept"),
        (2, None, 1991, 8, "updated"),
        (3, "new", 2002, None, "inserted"),
        (4, None, None, None, "unchanged"),
    ]


def test_single_bucket_assigns_consecutive_surrogate_keys_in_natural_key_order(spark):
    df = create_df(spark, "code string, key bigint", ("c", None), ("b", 5), ("a", None))
    assert collect_by_key(
        fill_surrogate_keys(df, df, "key", "code", lanes=1), "code", "key"
    ) == {"a": 6, "b": 5, "c": 7}


def test_parallel_buckets_assign_unused_surrogate_keys_regardless_of_partitioning(
    spark,
):
    df = spark.range(500).selectExpr(
        "string(id) AS code", "IF(id < 100, id + 1000, NULL) AS key"
    )
    keys, repartitioned_keys = (
        collect_by_key(
            fill_surrogate_keys(
                df.repartition(num_partitions), df, "key", "code", lanes=16
            ),
            "code",
            "key",
        )
        for num_partitions in (1, 7)
    )
    assert keys == repartitioned_keys and len(set(keys.values())) == 500
    assert all(
        key == int(code) + 1000 if int(code) < 100 else key > 1099
        for code, key in keys.items()
    )


def test_scd2_merge_adds_version_only_when_tracked_value_changes(spark):
    start_date = date(2025, 1, 1)
    today = date(2026, 1, 1)
    changes = {
        "same": ("A", " A "),
        "lost": ("A", "nan"),
        "gained": (None, "A"),
        "moved": ("A", "B"),
    }
    target_df = create_df(
        spark,
        "id string, class string, mail string, phien_ban int, ngay_hieu_luc date, ngay_het_hieu_luc date, "
        "la_ban_hien_tai boolean",
        *[
            (code, old, "old", 1, start_date, None, True)
            for code, (old, _) in {**changes, "absent": "AA"}.items()
        ],
    )
    source_rows = [
        (code, new, "new") for code, (_, new) in {**changes, "joined": "AA"}.items()
    ]
    source_df = create_df(spark, "id string, class string, mail string", *source_rows)

    assert values(
        merge_versions(
            target_df, source_df, "id", today, any_tracked_change(["class"]), ["mail"]
        )
    ) == [
        ("absent", "A", "old", 1, start_date, None, True, "kept"),
        ("gained", None, "old", 1, start_date, today, False, "kept"),
        ("gained", "A", "new", 2, today, None, True, "versioned"),
        ("joined", "A", "new", 1, today, None, True, "inserted"),
        ("lost", "A", "new", 1, start_date, None, True, "kept"),
        ("moved", "A", "old", 1, start_date, today, False, "kept"),
        ("moved", "B", "new", 2, today, None, True, "versioned"),
        ("same", "A", "new", 1, start_date, None, True, "kept"),
    ]


def test_replay_matches_applying_runs_sequentially(spark):
    rng = random.Random(2)
    variants = ["A", " A", "B", None, "None", ""]
    snapshots = [
        (
            member_id,
            f"run{run}",
            rng.choice(variants),
            rng.choice(variants),
            f"mail{run}",
        )
        for member_id in range(60)
        for run in range(7)
        if rng.random() < 0.8
    ]

    def normalise(value):
        return None if value in (None, "None", "") else value.strip()

    versions = {}
    for member_id, run, *tracked, mail in snapshots:
        history = versions.setdefault(member_id, [])
        if history and all(
            normalise(new) in (None, normalise(old))
            for old, new in zip(history[-1][3:5], tracked)
        ):
            history[-1][5] = mail
            continue
        if history:
            history[-1][6] = run
        history.append([member_id, len(history) + 1, run, *tracked, mail, None])

    extracts_df = create_df(
        spark,
        "id int, run string, x string, y string, mail string",
        *snapshots[::-1],
        *snapshots[::5],
    )
    replayed_df = replay_versions(
        extracts_df.repartition(4), "id", "run", ["x", "y"], ["mail"]
    )
    assert_same_rows(
        replayed_df.collect(),
        [version for history in versions.values() for version in history],
    )


def test_ranks_are_consecutive_across_partitions_of_a_large_group(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["big"] * 8 + ["small", None]), rng.randrange(5), row_id)
        for row_id in range(400)
    ]
    group_sizes = Counter(group for group, _, _ in rows)
    rank_by_group = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        rank_by_group[row[0]] += 1
        expected.append((*row, rank_by_group[row[0]], group_sizes[row[0]]))

    df = create_df(spark, "team string, score int, id int", *rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            rank_large_groups(df, ["team"], [desc("score"), asc("id")]).collect(),
            expected,
        )


def test_anti_join_treats_null_keys_as_unmatched(spark):
    left_df = create_df(spark, "a int, b int", (1, 1), (1, 2), (1, 2), (1, None))
    right_df = create_df(spark, "a int, b int", (1, 1), (1, 1), (1, None))
    assert values(anti_join(left_df, right_df, ["a", "b"])) == [
        (1, None),
        (1, 2),
        (1, 2),
    ]


def test_row_counters_observe_rows_and_report_zero_for_empty_branch(spark):
    counters, df = RowCounters(), spark.range(10)
    observed_df = counters.watch(df, rows=True, large=col("id") > 6)
    empty_df = counters.watch(df.filter("id < 0"), negative=True).join(
        df.limit(0), "id"
    )
    observed_df.union(empty_df).collect()
    assert counters.counts() == {"rows": 10, "large": 3, "negative": 0}


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
