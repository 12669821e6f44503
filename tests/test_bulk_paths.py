"""Tests that large-input code paths return the same rows while shuffling and storing less data."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import at, frame, series, collect_sorted_rows, write_tables
from thermofleet.history import requests
from thermofleet.history.heaters import heater_history
from thermofleet.ingest.queries import export_report_records
from thermofleet.operators.columns import with_event_time
from thermofleet.operators.gapfill import fill_gaps
from thermofleet.plans import broadcasts, sieve, skew, sliding
from thermofleet.plans.ordered import build_ordered_groups
from thermofleet.quality import backtest
from thermofleet.signals.grids import resample_to_grid
from thermofleet.sources import stored_table
from thermofleet.sources.stored_table import StoredTable
from thermofleet.sources.tables import read_reports
from thermofleet.streaming import summaries


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def large_layers(monkeypatch, setting):
    monkeypatch.setattr(stored_table, "LARGE_LAYER_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def rows_shuffled(setting):
    """Return a function that executes a DataFrame and counts the shuffle records written."""
    setting("spark.sql.adaptive.enabled", "false")

    def count_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    def measure_shuffle(df):
        df.collect()
        return count_shuffle_records(df._jdf.queryExecution().executedPlan())

    return measure_shuffle


def make_keyed_df(spark, ids, value):
    return spark.createDataFrame([(key, value) for key in ids], "id long, value string")


@pytest.mark.parametrize(("limit", "by_time"), [(24, False), (10_000, True)])
def test_vectorized_gap_fill_matches_window_gap_fill(
    spark, awkward_dir, setting, limit, by_time
):
    reports = with_event_time(read_reports(spark, awkward_dir))
    options = {
        "number_as": "seq",
        "axis": F.unix_micros("event_time") if by_time else None,
    }
    expected = fill_gaps(reports, **options).toArrow().sort_by("record_id")
    setting(skew.LONG_GROUP_SETTING, limit)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    actual = (
        fill_gaps(reports, **options, vectorized=True).toArrow().sort_by("record_id")
    )
    assert (
        actual.column_names == expected.column_names
        and actual.columns == expected.columns
    )


def test_reading_large_layer_shuffles_few_rows(
    spark, tmp_path, large_layers, rows_shuffled
):
    table = StoredTable(spark, tmp_path, ["id"], F.col("id"))
    layers = {
        "old": [None, 7, *range(2000)],
        "newer": [None, 7, 8],
        "newest": [8, 9, 2000],
    }
    for value, ids in layers.items():
        table.put(make_keyed_df(spark, ids, value))
    expected = {key: value for value, ids in layers.items() for key in ids}
    assert collect_sorted_rows(table.read()) == [
        (key, expected[key]) for key in (None, *range(2001))
    ]
    assert 0 < rows_shuffled(table.read()) < 100


def test_saturated_bloom_filter_drops_no_rows(
    spark, tmp_path, large_layers, monkeypatch
):
    monkeypatch.setattr(sieve, "_MOST_BLOCKS", 1)
    table = StoredTable(spark, tmp_path, ["id"], F.col("id"))
    table.put(make_keyed_df(spark, range(600), "old"))
    table.put(make_keyed_df(spark, range(0, 600, 2), "new"))
    assert collect_sorted_rows(table.read()) == [
        (key, "old" if key % 2 else "new") for key in range(600)
    ]


def test_wide_rows_lower_slicing_threshold_and_increase_task_count(spark):
    reports = frame(spark, series(ambientt=[1, 2]))
    sizes = spark.range(200).select(F.lit(600_000).alias(skew.SIZE_COLUMN))
    groups = build_ordered_groups(reports, ["mac_address"], ["record_id"], sizes)
    assert groups.is_sliced and groups.least_tasks > 200
    assert (
        skew.max_rows_per_task(reports.select("mac_address", "record_id")) == 2_000_000
    )


def test_stint_numbering_continues_across_slices_for_overlapping_modules(
    spark, any_group_length
):
    minutes_by_mac = {"A": [0, 1, 3, 6, 7, 8], "B": [2, 4, 5, 9]}
    rows = [
        row
        for mac, minutes in minutes_by_mac.items()
        for row in series(
            mac, timestamp_text=list(map(at, minutes)), prodsern=["S1"] * len(minutes)
        )
    ]
    history = heater_history(frame(spark, rows)).select("seq", "stint")
    assert collect_sorted_rows(history) == list(
        enumerate([1, 1, 2, 3, 4, 4, 5, 5, 5, 6], 1)
    )


def test_resampling_explodes_grid_steps_after_shuffles(
    spark, monkeypatch, rows_shuffled
):
    hours = range(50)
    reports = frame(
        spark, series(timestamp_text=[at(60 * n) for n in hours], ambientt=[*hours])
    )
    assert rows_shuffled(resample_to_grid(reports)) < 3 * len(hours)

    monkeypatch.setattr(sliding, "_STEPS_PER_BLOCK", 3)
    monkeypatch.setattr(sliding, "_COPIES_PER_TASK", 10)
    grid = resample_to_grid(reports, ["ambientt"])
    assert grid.rdd.getNumPartitions() >= 20
    assert [row[2:] for row in collect_sorted_rows(grid)] == [
        (1, hour) for hour in hours for _ in range(4)
    ]


def test_exported_reports_are_compressed_and_keep_every_field(spark, tmp_path):
    data_dir = write_tables(tmp_path, telemetry=series(ambientt=[*range(200)]))
    exported_df = export_report_records(spark, data_dir)
    compressed = b"".join(
        Path(f.removeprefix("file://")).read_bytes() for f in exported_df.inputFiles()
    )
    text = gzip.decompress(compressed)
    assert len(compressed) < len(text) / 10
    assert [len(json.loads(line)) for line in text.splitlines()] == [45] * 200
    assert collect_sorted_rows(exported_df.select("ambientt", "comp_rly")) == [
        (n, None) for n in range(200)
    ]


def test_bulk_requests_shuffle_only_matching_reports(
    spark, monkeypatch, rows_shuffled, plan
):
    monkeypatch.setattr(broadcasts, "BROADCAST_ROWS", 0)
    request = {"request_id": 1, "mac_address": "A", "signal_name": "ambientt"}
    request |= {"start_date": "2024-01-10", "end_date": "2024-01-11"}
    requests_df = frame(spark, [request], "history_requests")
    reports = frame(
        spark, series(ambientt=[0, None, 10]) + series("B", ambientt=[1] * 500)
    )
    history = requests.requested_history(requests_df, reports)
    assert rows_shuffled(history) < 20 and "SortMergeJoin" in plan(history)
    series_df = requests.requested_series(requests_df, reports)
    assert collect_sorted_rows(series_df.select("seq", "signal_value")) == [
        (1, 0),
        (2, 5),
        (3, 10),
    ]
    assert "Join" not in plan(series_df)


def test_backtest_sorts_only_two_numeric_columns(spark, any_group_length, monkeypatch):
    captured_dtypes = []
    original_summary = backtest.signal_summary

    def summary_spy(errors, *columns):
        captured_dtypes.extend(dtype for _, dtype in errors.dtypes)
        return original_summary(errors, *columns)

    monkeypatch.setattr(backtest, "signal_summary", summary_spy)
    times = [at(minutes) for minutes in (0, 30, 60, 30 + 24 * 60, 61 + 24 * 60)]
    rows = series(timestamp_text=times, evaptemp=[0, 1, 3, 6, 10]) + series(
        "B", evaptemp=[5, 7]
    )
    result_df = backtest.gap_fill_backtest(frame(spark, rows), ["ambientt", "evaptemp"])
    assert collect_sorted_rows(
        result_df.filter("fill_rule = 'carry'").drop("fill_rule")
    ) == [
        ("evaptemp", "day", 1, 2, 2),
        ("evaptemp", "hour", 1, 1, 1),
        ("evaptemp", "longer", 1, 3, 3),
    ]
    assert captured_dtypes == ["int", "double"]


def test_batch_explodes_sliding_windows_after_shuffles(
    spark, monkeypatch, rows_shuffled
):
    monkeypatch.setattr(
        summaries, "_merging", lambda df, _, summarize, *args: summarize(df)
    )
    hours = range(50)
    reports = frame(
        spark, series(timestamp_text=[at(60 * n) for n in hours], powrwatt=[*hours])
    )
    windows = summaries.signal_windows(reports, "unused")
    assert rows_shuffled(windows) < 3 * len(hours)
    means = [
        mean
        for _, mean in collect_sorted_rows(
            windows.select("window_start", "mean_powrwatt")
        )
    ]
    assert means == [hour for hour in hours for _ in range(4)]


def test_merge_does_not_materialize_changed_keys(spark, tmp_path, monkeypatch):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(
        stored_table, "materialize", lambda df: pytest.fail("keys were copied")
    )
    table = StoredTable(spark, tmp_path, ["id"], F.col("id"))
    for batch_id, ids in enumerate([[None, 1, 2], [None, 2, 2, 3]]):
        table.merge(
            make_keyed_df(spark, ids, "").select("id", F.lit(1).alias("n")),
            sum_by_id,
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [(None, 2), (1, 1), (2, 3), (3, 1)]


def test_lookup_on_large_table_shuffles_few_rows(
    spark, tmp_path, large_layers, rows_shuffled
):
    table = StoredTable(spark, tmp_path, ["id"], F.lit(0))
    table.put(make_keyed_df(spark, [None, *range(2000)], "old"))
    table.put(make_keyed_df(spark, range(1000), "new"))
    keys_df = spark.createDataFrame([(None,), (0,), (0,), (1999,), (5000,)], "id int")
    assert collect_sorted_rows(table.matching(keys_df)) == [
        (None, "old"),
        (0, "new"),
        (1999, "old"),
    ]
    assert 0 < rows_shuffled(table.matching(keys_df)) < 100
    assert table.matching(keys_df.limit(0)).isEmpty()
