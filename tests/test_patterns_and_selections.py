"""Boundary tests for alarm patterns and map selections, with hand-computed expected values."""

import pytest

from tests.builders import at, frame, series, collect_sorted_rows
from thermofleet.alarms import patterns
from thermofleet.fleet import selections

MINUTES_PER_DAY = 24 * 60


def test_cooccurrence_counts_each_pair_once_per_report_across_registers(spark):
    rows = series(
        alarm_01=["A x", "B", "A", "C", ""], alarm_02=["B y", "A", "A z", None, " "]
    )
    pairs_df = patterns.alarm_cooccurrence(frame(spark, rows))
    assert collect_sorted_rows(pairs_df) == [
        ("A", "B", 2, 1, 3, 2, pytest.approx(2 * 4 / (3 * 2)))
    ]


def test_daily_trend_counts_modules_over_trailing_seven_days(spark):
    rows = series("A", alarm_01=["X", "X"])
    rows += series(
        "B",
        timestamp_text=[at(0), at(6 * MINUTES_PER_DAY), at(7 * MINUTES_PER_DAY)],
        alarm_01=["", "X", "X"],
    )
    trend = collect_sorted_rows(patterns.daily_alarm_trend(frame(spark, rows)))
    assert [row[2:] for row in trend] == [(2, 1, 2, 1), (1, 1, 1, 2), (1, 1, 1, 1)]


def test_alarm_rate_by_version_counts_only_reports_with_alarm_registers(spark):
    rows = series(
        sw_versn=[None, "1", None, "2", None], alarm_01=["X", None, "", None, " "]
    )
    rates_df = patterns.alarm_rate_by_version(
        frame(spark, rows + series("B", alarm_01=["X"]))
    )
    assert collect_sorted_rows(rates_df) == [
        (None, 1, 1, 1, 1, 1),
        ("1", 2, 1, 0.5, 1, 1),
        ("2", 1, 0, 0, 1, 0),
    ]


def test_survival_counts_unit_as_at_risk_on_its_censoring_day(spark):
    lifetimes = {
        "A": (MINUTES_PER_DAY - 1, "X"),
        "B": (MINUTES_PER_DAY, ""),
        "C": (MINUTES_PER_DAY, "X"),
        "D": (5 * MINUTES_PER_DAY, ""),
    }
    rows = [
        row
        for mac, (minutes, alarm) in lifetimes.items()
        for row in series(
            mac, timestamp_text=[at(0), at(minutes)], alarm_01=["", alarm]
        )
    ]
    survival_df = patterns.alarm_free_survival(
        frame(spark, rows), "2024-01-01", "2024-03-01"
    )
    assert collect_sorted_rows(survival_df.drop("model")) == [
        (0, 4, 1, 0, 0.75),
        (1, 3, 1, 1, pytest.approx(0.5)),
        (5, 1, 0, 1, pytest.approx(0.5)),
    ]


@pytest.fixture
def fleet(spark):
    """Return the map selection, device and telemetry DataFrames.

    The selections are one point, one bounding box crossing the antimeridian, three empty
    selections and one unknown device.
    """
    boxes = {1: (0, 10, 179, -179), 2: (10, 0, -180, 180)}
    edges = ("south", "north", "west", "east")
    selection_rows = [
        {"selection_id": n, "bounds": dict(zip(edges, box))} for n, box in boxes.items()
    ]
    labels_by_id = {
        0: ["u</br>A", "v</br>A"],
        3: [],
        4: [None, "A"],
        5: ["u</br>unknown"],
    }
    selection_rows += [
        {"selection_id": n, "point_labels": labels}
        for n, labels in labels_by_id.items()
    ]
    locations = [("A", 5.0, 0.0), ("B", 10.0, -179.0), ("B", 0.0, 179.0)]
    devices = [
        dict(zip(("mac_address", "lat", "lon"), location)) for location in locations
    ]
    reports = series("A", sw_versn=["1"], alarm_01=["X"], hrs_comp=[4])
    reports += series("B", sw_versn=["2"], alarm_01=[""]) + series(
        None, alarm_01=["Y"] * 3
    )
    tables = {
        "map_selections": selection_rows,
        "devices": devices,
        "telemetry": reports,
    }
    return [frame(spark, rows, name) for name, rows in tables.items()]


def test_bounding_box_is_inclusive_and_empty_device_list_matches_nothing(fleet):
    selections_df, devices_df, reports_df = fleet
    assert collect_sorted_rows(
        selections.devices_in_bounds(selections_df, devices_df)
    ) == [(1, "B", 2)]
    counters = collect_sorted_rows(
        selections.listed_device_counters(selections_df, reports_df)
    )
    assert [row[0] for row in counters] == [0] * 5 and (0, "hrs_comp", 4, 1) in counters


def test_empty_selection_falls_back_to_whole_fleet_but_unknown_device_does_not(fleet):
    fleet_rows = [(n, *row) for n in (2, 3, 4) for row in (("A", "1"), ("B", "2"))]
    assert collect_sorted_rows(selections.selection_versions(*fleet)) == [
        (0, "A", "1"),
        (1, "B", "2"),
        *fleet_rows,
    ]
    fleet_rows = [
        (n, *row) for n in (2, 3, 4) for row in (("X", 1, 0.25), ("Y", 3, 0.75))
    ]
    assert collect_sorted_rows(selections.selection_alarm_breakdown(*fleet)) == [
        (0, "X", 1, 1),
        *fleet_rows,
    ]
