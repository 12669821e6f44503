"""Tests that sliced windows and salted joins spread skewed keys without changing results."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from thermofleet.plans import broadcasts, skew
from thermofleet.plans.joins import null_safe_join, lookup_join, salted_join
from thermofleet.plans.ordered import (
    carried,
    earlier,
    build_ordered_groups,
    later,
    group_aggregate,
    running_aggregate,
)

_rng = Random(3)
ROWS = [
    (
        _rng.choice(["hot"] * 6 + [None, None, f"cold{index % 40}"]),
        _rng.choice([None, 5, _rng.randrange(30)]),
        index,
        _rng.choice([None, index]),
        _rng.choice([None] * 70 + [index]),
    )
    for index in range(2000)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        ROWS, "key string, time int, id int, dense int, rare int"
    )


def sorted_groups():
    groups = {}
    for row in sorted(ROWS, key=lambda row: (row[1] is not None, row[1], row[2])):
        groups.setdefault(row[0], []).append(row)
    return groups.values()


def nth_non_null(values, n):
    non_null_values = [value for value in values if value is not None]
    return non_null_values[n - 1] if len(non_null_values) >= n else None


@pytest.mark.parametrize("limit", [8, 40, 400, 4000])
def test_neighbours_and_running_counts_match_brute_force(rows, setting, limit):
    setting(skew.LONG_GROUP_SETTING, limit)
    groups = build_ordered_groups(rows, ["key"], ["time", "id"])
    assert groups.is_sliced == (limit < len(ROWS))
    lookups = {
        "carried": carried("rare"),
        "third_before": earlier("dense", steps=3),
        "second_after": later("rare", steps=2),
        "next_place": later("seq", known="rare"),
    }
    actual_df = groups.with_neighbours(lookups, {"seq": "1", "known": "dense"})

    expected = []
    for group in sorted_groups():
        _, _, ids, dense, rare = zip(*group, strict=True)
        positions = [
            None if value is None else position
            for position, value in enumerate(rare, 1)
        ]
        expected += [
            (
                ids[i],
                i + 1,
                i + 1 - dense[: i + 1].count(None),
                nth_non_null(rare[i::-1], 1),
                nth_non_null(dense[:i][::-1], 3),
                nth_non_null(rare[i + 1 :], 2),
                nth_non_null(positions[i + 1 :], 1),
            )
            for i in range(len(group))
        ]
    assert collect_sorted_rows(
        actual_df.select("id", "seq", "known", *lookups)
    ) == sorted(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_aggregates_match_unsliced(rows, setting, keys):
    aggregates = {
        "sum": running_aggregate("sum", "dense"),
        "most": running_aggregate("max", "rare"),
    }
    aggregates |= {
        "rows": group_aggregate("sum", "1"),
        "least": group_aggregate("min", "rare"),
    }
    expected = collect_sorted_rows(
        build_ordered_groups(rows, keys, ["time", "id"]).with_totals(aggregates)
    )
    setting(skew.LONG_GROUP_SETTING, 40)
    assert (
        collect_sorted_rows(
            build_ordered_groups(rows, keys, ["time", "id"]).with_totals(aggregates)
        )
        == expected
    )


def test_slice_size_is_bounded_with_duplicate_or_null_times(rows):
    sliced_df, _ = skew.assign_slices(rows, ["key"], ["time", "id"], limit=200)
    assert (
        sliced_df.groupBy("key", skew.SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )
    assert collect_sorted_rows(
        sliced_df.dropna(subset=skew.SLICE_COLUMN).select("key").distinct()
    ) == [(None,), ("hot",)]


def test_assign_slices_without_keys_avoids_nested_loop_join(rows, capsys):
    skew.assign_slices(rows, [], ["id"], limit=200)[0].explain()
    assert "NestedLoop" not in capsys.readouterr().out


def test_assign_slices_uses_sort_merge_join_above_broadcast_limit(
    rows, monkeypatch, setting, capsys
):
    broadcast_df, _ = skew.assign_slices(rows, ["key"], ["time", "id"], limit=200)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(broadcasts, "BROADCAST_ROWS", 10)
    shuffled_df, num_slices = skew.assign_slices(
        rows, ["key"], ["time", "id"], limit=200
    )
    shuffled_df.explain()
    assert num_slices > 10 and "SortMergeJoin" in capsys.readouterr().out
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)


def test_long_group_limit_is_capped_for_large_tables(spark, setting):
    sizes_df = spark.createDataFrame([(10**12,), (2 * 10**12,)], [skew.SIZE_COLUMN])
    assert skew.long_group_limit(sizes_df) == 2_000_000
    setting(skew.LONG_GROUP_SETTING, 1234)
    assert skew.long_group_limit(sizes_df) == 1234


def test_salted_join_spreads_hot_key_and_preserves_rows(rows, setting):
    setting(skew.LONG_GROUP_SETTING, 200)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts_df = rows.groupBy("key").count()
    joined_df = salted_join(rows, counts_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        null_safe_join(rows, counts_df, ["key"])
    )
    partitions = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("count").alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) < len(ROWS) / 3


@pytest.mark.parametrize(("how", "counted_in"), [("inner", "count"), ("left", None)])
def test_lookup_join_spreads_hot_key_above_broadcast_limit(
    rows, setting, monkeypatch, how, counted_in
):
    monkeypatch.setattr(broadcasts, "BROADCAST_ROWS", 10)
    setting(skew.LONG_GROUP_SETTING, 200)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_df = rows.filter("NOT key <=> 'cold1'").groupBy("key").count()
    joined_df = lookup_join(rows, lookup_df, "key", how, counted_in)
    expected_df = rows.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns and collect_sorted_rows(
        joined_df
    ) == collect_sorted_rows(expected_df)
    partitions = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("count").alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) < len(ROWS) / 3
