"""Tests for device histories, the persisted cleaned history and the device view."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_fleet import document
from tests.builders import (
    START,
    at,
    bson,
    column,
    frame,
    series,
    collect_sorted_rows,
    write_files,
)
from tests.compare import assert_same_rows
from thermofleet.history import devices, lookups
from thermofleet.history.heaters import heater_history
from thermofleet.history.requests import publish_requested_series, requested_density
from thermofleet.history.view import chart_dumps, refresh_device_view
from thermofleet.operators.gapfill import clean_telemetry
from thermofleet.sources.outputs import read_output
from thermofleet.sources.tables import read_reports

DAY_RANGE = "2024-01-10", "2024-01-11"


def test_forward_fill_ignores_values_outside_date_range(spark):
    reports = frame(
        spark, series(timestamp_text=[at(-1), at(1), at(2)], comp_rly=[1, None, 0])
    )
    assert column(
        devices.signal_series(reports, "comp_rly", *DAY_RANGE), "comp_rly", "seq"
    ) == [None, 0]


def test_filters_and_row_limit_apply_before_gap_filling(spark):
    rows = series(
        "A", 4737, ambientt=[0, None, 50, 10], syscloud=["on", "on", "off", "on"]
    )
    reports = frame(
        spark, rows + series("A", ambientt=[99]) + series("B", 4737, ambientt=[99])
    )

    def get_ambient_temps(**options):
        history = devices.device_history(
            reports, *DAY_RANGE, mac="A", base=4737, **options
        )
        return column(history.select("seq", "ambientt"), "ambientt", "seq")

    assert get_ambient_temps() == [0, 25, 50, 10]
    assert get_ambient_temps(where="syscloud = 'on'") == [0, 5, 10]
    assert get_ambient_temps(cap=2) == [0, 0]


def test_single_module_history_matches_filtered_fleet_history(spark, awkward_dir):
    reports = read_reports(spark, awkward_dir)
    date_range = ("2024-01-05", "2024-02-15")
    fleet_history = devices.device_history(reports, *date_range)
    module_history = devices.device_history(reports, *date_range, "M2")
    assert_same_rows(module_history, fleet_history.filter("mac_address = 'M2'"))
    empty_history = devices.device_history(reports, *reversed(date_range))
    assert empty_history.isEmpty() and empty_history.dtypes == fleet_history.dtypes


def test_requests_with_invalid_signal_are_rejected(spark, tmp_path):
    requests = [
        {"request_id": index, "mac_address": "A", "signal_name": signal}
        | {"start_date": DAY_RANGE[0], "end_date": DAY_RANGE[1]}
        for index, signal in enumerate(["comp_rly", "COMP_RLY", None])
    ]
    reports = frame(spark, series(comp_rly=[1, None]))
    published = publish_requested_series(
        frame(spark, requests, "history_requests"), reports, tmp_path
    )
    assert collect_sorted_rows(published.select("request_id", "signal_value")) == [
        (0, 1.0),
        (0, 1.0),
    ]
    assert collect_sorted_rows(
        read_output(spark, f"{tmp_path}/rejected").select("request_id")
    ) == [(1,), (2,)]


def test_device_view_covers_registered_modules_and_overwrites_on_rerun(spark, tmp_path):
    rows = series("A", ambientt=[60, None, 64], hrs_comp=[7, 5, None])
    rows += series("unregistered", ambientt=[1, 2])
    registry = frame(
        spark, [{"mac_address": mac} for mac in ("A", "A", "silent", None)], "devices"
    )
    for signal in ("comp_rly", "ambientt"):
        summary = refresh_device_view(
            frame(spark, rows), registry, tmp_path, "2024-01-10", signal
        )
    assert collect_sorted_rows(
        summary.select("mac_address", "history_rows", "signal_mean", "hrs_comp")
    ) == [
        ("A", 3, 62.0, 7.0),
        ("silent", 0, None, None),
    ]
    expected_counts = {"series": 3, "panels": 3 * 14, "distribution": 50, "counters": 1}
    assert {
        name: read_output(spark, f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts
    with pytest.raises(ValueError, match="sw_versn"):
        refresh_device_view(
            frame(spark, rows), registry, tmp_path, "2024-01-10", "sw_versn"
        )


def test_requested_density_spans_value_range_and_skips_constant_signals(spark):
    requests = [
        {"request_id": index, "mac_address": "A", "signal_name": signal}
        | {"start_date": DAY_RANGE[0], "end_date": DAY_RANGE[1]}
        for index, signal in enumerate(["ambientt", "comp_rly"])
    ]
    reports = frame(spark, series(ambientt=[60, None, 64], comp_rly=[1, None, 1]))
    curve = collect_sorted_rows(
        requested_density(frame(spark, requests, "history_requests"), reports)
    )
    # The gap-filled values are 60, 62 and 64, so the interquartile range is 2.
    bandwidth = 0.9 * (2 / 1.34) * 3**-0.2
    assert [row[:3] for row in curve] == [(0, "ambientt", index) for index in range(50)]
    assert (curve[0][3], curve[-1][3]) == pytest.approx(
        (60 - 2 * bandwidth, 64 + 2 * bandwidth)
    )
    assert (
        curve[0][4] == pytest.approx(curve[-1][4]) == pytest.approx(0.016763, abs=1e-6)
    )


def test_chart_dumps_keeps_duplicates_and_handles_mixed_timestamp_types(
    spark, tmp_path
):
    first, gap, last, out_of_range = series(
        timestamp_text=[START, at(1), at(2), at(24 * 60)],
        ambientt=[60.0, None, 66.0, 99.0],
    )
    files = {
        "a": [last, gap, out_of_range],
        "b": [gap, first | {"record_id": None, "hrs_comp": 5.0}],
    }
    dumps = {
        name: b"".join(bson(document(row)) for row in rows)
        for name, rows in files.items()
    }
    input_dir = write_files(tmp_path / "in", dumps)
    output_dir = f"{tmp_path}/out"
    charted = chart_dumps(spark, input_dir, output_dir, "2024-01-10", "ambientt")
    assert collect_sorted_rows(charted.select("seq", "file_name", "ambientt")) == [
        (1, "b", 60),
        (2, "a", 62),
        (3, "b", 64),
        (4, "a", 66),
    ]
    expected_counts = {
        "series": 4,
        "panels": 4 * 14,
        "distribution": 50,
        "counters": 1,
        "quarantine": 0,
    }
    assert {
        name: read_output(spark, f"{output_dir}/{name}").count()
        for name in expected_counts
    } == expected_counts
    ambient_series = devices.signal_series(
        read_output(spark, f"{output_dir}/reports"), "ambientt", *DAY_RANGE
    )
    assert_same_rows(ambient_series, read_output(spark, f"{output_dir}/series"))


def test_lookup_prunes_date_partitions_and_files_are_sorted_by_module(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    timestamps = [
        at(-1),
        *(at(minute) for minute in range(20)),
        at(24 * 60),
        "2024-01-10 junk",
        None,
    ]
    reports = frame(
        spark, [row for mac in "DCBA" for row in series(mac, timestamp_text=timestamps)]
    )
    for _ in range(2):
        stored = lookups.store_history(reports, tmp_path)
    assert_same_rows(stored, reports)

    mac_addresses = []
    for file in sorted(
        Path(name.removeprefix("file://")) for name in stored.inputFiles()
    ):
        if file.parent.name.endswith(DAY_RANGE[0]):
            mac_addresses += pq.ParquetFile(file).read()["mac_address"].to_pylist()
        elif not file.parent.name.endswith("none"):
            # Corrupt the file so the lookup fails unless this partition is pruned.
            file.write_bytes(b"not parquet")
    assert mac_addresses == sorted(mac_addresses)
    module_reports = lookups.read_module_reports(spark, tmp_path, "B", *DAY_RANGE)
    assert_same_rows(
        devices.device_history(module_reports, *DAY_RANGE),
        devices.device_history(reports, *DAY_RANGE, "B"),
    )


def test_heater_history_continues_across_module_swap(spark):
    rows = series(
        "old",
        timestamp_text=[at(0), at(1)],
        prodsern=[None, "S1 "],
        ambientt=[60, None],
    )
    rows += series(
        "new", timestamp_text=[at(2), at(3)], prodsern=["S1", "S2"], ambientt=[64, None]
    )
    rows += series("nameless", prodsern=["", None])
    reports = frame(spark, rows)
    columns = ("heater_serial", "seq", "stint", "ambientt")
    expected_s1 = [("S1", 1, 1, 60), ("S1", 2, 1, 62), ("S1", 3, 2, 64)]
    assert collect_sorted_rows(heater_history(reports).select(*columns)) == [
        *expected_s1,
        ("S2", 1, 1, None),
    ]
    assert (
        collect_sorted_rows(heater_history(reports, "S1").select(*columns))
        == expected_s1
    )
