"""Tests for fleet maxima, alarm counts and the validation job, using hand-computed results."""

import pytest
from pyspark.sql import functions as F

from tests.builders import at, frame, series, collect_sorted_rows, write_files
from thermofleet.alarms import counts
from thermofleet.alarms.events import alarm_onset_context
from thermofleet.fleet.counters import compute_device_counters
from thermofleet.fleet.overview import refresh_fleet_overview
from thermofleet.fleet.versions import fleet_versions, max_software_version
from thermofleet.operators.filters import filter_bounding_box
from thermofleet.quality.reports import validate_reports
from thermofleet.sources.outputs import read_output


@pytest.fixture
def alarmed(spark):
    rows = series(
        alarm_01=["A001 Sensor open", "A001 Sensor shorted"],
        alarm_02=["A001 Sensor open\t", "A003"],
        alarm_03=["", "  "],
        alarm_04=[None, " A002 Fan fault"],
    )
    return frame(spark, rows)


@pytest.fixture
def versioned(spark):
    rows = series(
        device_base_address=[4736, 4736, 4737, 4768],
        sw_versn=["1.9", "1.10", "2.0", "9.9"],
        hrs_comp=[120, 5, 999, 999],
    )
    return frame(spark, rows + series("B", sw_versn=[None]))


def test_alarm_breakdown_groups_by_trimmed_text(alarmed):
    assert collect_sorted_rows(counts.fleet_alarm_breakdown(alarmed)) == [
        ("A001 Sensor open", 2, 0.4),
        ("A001 Sensor shorted", 1, 0.2),
        ("A002 Fan fault", 1, 0.2),
        ("A003", 1, 0.2),
    ]
    assert counts.fleet_alarm_breakdown(alarmed, ["other"]).isEmpty()


def test_alarm_counts_exclude_codes_without_description(alarmed):
    assert collect_sorted_rows(counts.device_alarm_totals(alarmed)) == [
        ("A", "A001", 3, 1),
        ("A", "A002", 1, 2),
    ]
    assert collect_sorted_rows(counts.device_alarm_totals(alarmed, ["alarm_04"])) == [
        ("A", "A002", 1, 1)
    ]
    raw_counts = counts.alarm_counts_by_code(alarmed)
    assert counts.sort_alarm_counts(raw_counts).collect() == [("A001", 3), ("", 2)]
    assert counts.sort_alarm_counts(raw_counts, by_count=False).collect() == [
        ("", 2),
        ("A001", 3),
    ]


def test_onset_context_window_includes_start_and_excludes_onset(
    spark, any_group_length
):
    rows = series(
        timestamp_text=[at(29.99), at(30), at(59), at(61), at(90), at(90)],
        disctemp=[500, 150, 100, None, 500, 500],
        powrwatt=[9, 1, None, 3, 9, 9],
        comp_rly=[9, 1, 0, None, 9, 9],
        alarm_01=["", None, None, None, None, "A1 x"],
    )
    context = alarm_onset_context(frame(spark, rows))
    assert collect_sorted_rows(context.select(context.columns[4:])) == [
        (3, 150.0, 2.0, 0)
    ]


def test_max_software_version_compares_lexicographically(spark, versioned):
    assert collect_sorted_rows(max_software_version(versioned)) == [
        ("A", "1.9"),
        ("A", "2.0"),
        ("B", None),
    ]
    entries = [{"mac_address": "A"}, {"mac_address": "B", "lat": 1.0, "lon": 1.0}]
    registry = frame(spark, entries, "devices")
    selection, empty_selection = (
        filter_bounding_box(registry, 0, north, 0, 2) for north in (2, 0)
    )
    assert collect_sorted_rows(fleet_versions(versioned, registry, selection)) == [
        ("B", None)
    ]
    assert fleet_versions(versioned, registry, empty_selection).count() == 3


def test_device_counters_support_counter_and_module_filters(versioned):
    expected = [("A", "hrs_comp", 120.0), ("B", "hrs_comp", None)]
    assert (
        collect_sorted_rows(compute_device_counters(versioned, ["hrs_comp"]))
        == expected
    )
    assert (
        collect_sorted_rows(compute_device_counters(versioned, ["hrs_comp"], "A"))
        == expected[:1]
    )


def test_refresh_fleet_overview_is_idempotent(spark, alarmed, tmp_path):
    files = {"good": '{"field_test_user_info": [{"mac_address": "A"}]}', "bad": "{"}
    input_dir = write_files(tmp_path / "in", files)
    for _ in range(2):
        refresh_fleet_overview(alarmed, input_dir, f"{tmp_path}/out")
    expected_counts = {"versions": 1, "alarms": 4, "locations": 1, "unusable_files": 1}
    assert {
        name: read_output(spark, f"{tmp_path}/out/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_validation_rejects_schema_drift_and_quarantines_invalid_rows(
    spark, versioned, tmp_path
):
    drifted = versioned.drop("alarm_04").withColumn("comp_rly", F.lit("on"))
    with pytest.raises(
        ValueError, match="comp_rly should be int but is string; alarm_04"
    ):
        validate_reports(drifted, tmp_path)
    assert not any(tmp_path.iterdir())

    validate_reports(versioned, tmp_path)
    assert collect_sorted_rows(read_output(spark, f"{tmp_path}/verdicts")) == [
        ("foreign_address", 1),
        ("ok", 4),
    ]
    assert read_output(spark, f"{tmp_path}/quarantine").first().sw_versn == "9.9"
    assert read_output(spark, f"{tmp_path}/accepted").count() == 4
