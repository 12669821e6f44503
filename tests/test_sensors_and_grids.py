"""Boundary tests for sensor quality checks and time grids, with hand-computed expected values."""

import pytest

from tests.builders import at, frame, series, collect_sorted_rows
from thermofleet.quality import sensors
from thermofleet.quality.backtest import gap_fill_backtest
from thermofleet.signals import grids


def test_stuck_sensor_requires_ten_equal_readings_ignoring_nulls(spark):
    rows = series(ambientt=[*[60] * 9, *[61] * 5, None, *[61] * 5, 60])
    runs_df = sensors.stuck_sensor_runs(frame(spark, rows))
    actual_df = runs_df.selectExpr(
        "signal_value", "readings", "minute(started_at)", "minute(ended_at)"
    )
    assert collect_sorted_rows(actual_df) == [(61, 10, 9, 19)]


def test_spike_requires_eleven_prior_readings_and_deviation_over_90_degrees(spark):
    rows = series(ambientt=[*[60] * 10, 400, 150, -30, 150.5, -31])
    spikes_df = sensors.temperature_spikes(frame(spark, rows), ["ambientt"])
    assert collect_sorted_rows(spikes_df.select("signal_value", "baseline")) == [
        (-31, 60),
        (150.5, 60),
    ]


def test_signal_correlations_use_pairwise_complete_observations(spark):
    rows = series(
        lohtrtmp=[1, 2, 3, 4], uphtrtmp=[6, 4, 2, None], ambientt=[None, None, 5, 5]
    )
    assert collect_sorted_rows(
        sensors.signal_correlations(frame(spark, rows)).drop("mac_address")
    ) == [
        ("ambientt", "lohtrtmp", 2, None),
        ("ambientt", "uphtrtmp", 1, None),
        ("lohtrtmp", "uphtrtmp", 3, pytest.approx(-1)),
    ]


def test_leading_nulls_count_as_filled_only_for_identity_signals(spark):
    rows = series(comp_rly=[None, None, 1, None], sw_versn=[None, None, "1", None])
    coverage_df = sensors.signal_fill_coverage(frame(spark, rows))
    counts = {
        name: tuple(rest) for _, _, name, *rest in collect_sorted_rows(coverage_df)
    }
    assert counts["comp_rly"] == (1, 1, 2, 2)
    assert counts["sw_versn"] == (1, 3, 0, 2)
    assert counts["ambientt"] == (0, 0, 4, 4)


def test_backtest_reports_holdout_error_for_each_fill_method(spark):
    timestamps = [at(minutes) for minutes in (0, 10, 15, 60, 60)]
    rows = series(timestamp_text=timestamps, ambientt=[0, None, 10, 24, 99])
    assert collect_sorted_rows(
        gap_fill_backtest(frame(spark, rows), ["ambientt"]).drop("signal_name")
    ) == [
        ("hour", "carry", 1, 10, 10),
        ("hour", "position", 1, 6, 6),
        ("hour", "time", 1, 4, 4),
    ]


def test_resample_one_hour_lookback_excludes_start_and_includes_end(spark):
    rows = series(timestamp_text=[at(0), at(46)], ambientt=[60, None])
    grid = collect_sorted_rows(grids.resample_to_grid(frame(spark, rows), ["ambientt"]))
    assert [row[2:] for row in grid] == [(1, 60)] * 4 + [(1, None)] * 4


def test_downsampling_keeps_endpoints_and_earliest_min_and_max(spark):
    timestamps = [at(minutes) for minutes in (0, 10, 20, 30, 40, 59, 60)]
    rows = series(timestamp_text=timestamps, ambientt=[5, 9, 1, 9, 1, 4, 7])
    downsampled = collect_sorted_rows(
        grids.chart_downsample(frame(spark, rows)).select("record_id")
    )
    assert [int(record_id[-1]) for (record_id,) in downsampled] == [0, 1, 2, 5, 6]


def test_rollups_weight_readings_equally_at_every_grain(spark):
    rows = series(timestamp_text=[at(0), at(59), at(60)], powrwatt=[1, 3, 8])
    rollups_df = grids.signal_rollups(frame(spark, rows + series("B", powrwatt=[20])))
    assert collect_sorted_rows(
        rollups_df.select("grain", "mac_address", "n", "mean")
    ) == [
        ("device_day", "A", 3, 4),
        ("device_day", "B", 1, 20),
        ("device_hour", "A", 1, 8),
        ("device_hour", "A", 2, 2),
        ("device_hour", "B", 1, 20),
        ("fleet_day", None, 4, 8),
    ]


def test_device_state_uses_latest_values_before_snapshot_date(spark):
    timestamps = [at(-2), at(-1), at(0)]
    readings = {
        "sw_versn": ["2", "1", "3"],
        "alarm_01": ["A1", " ", "A2"],
        "comp_rly": [1, None, 0],
    }
    state_df = grids.latest_device_state(
        frame(spark, series(timestamp_text=timestamps, **readings)), "2024-01-10"
    )
    assert collect_sorted_rows(state_df.select(*readings)) == [("1", "", 1)]
