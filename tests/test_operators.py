"""Tests for the filtering, column selection, reshaping and ordering operators."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import at, column, frame, series, collect_sorted_rows
from thermofleet.operators import columns, filters, ordering, reshape


def test_address_filters(spark):
    base_addresses = [4735, 4736, 4767, 4768, None]
    reports = frame(
        spark, series(device_base_address=base_addresses) + series(None, comp_rly=[1])
    )
    assert column(filters.filter_heaters(reports), "device_base_address") == [
        4736,
        4767,
    ]
    in_range = filters.filter_address_range(reports, 4767, 2)
    assert column(in_range, "device_base_address") == [4767, 4768]
    assert column(filters.filter_device(reports), "mac_address") == ["A", None]
    assert column(filters.filter_device(reports, "A", 4768), "device_base_address") == [
        4768
    ]
    assert column(filters.main_units(reports), "mac_address") == ["A"]


def test_date_range_includes_start_and_excludes_end(spark):
    included = ["2024-01-02T00:00:00", "2024-01-03T23:59:59"]
    excluded = ["2024-01-02", "2024-01-01T23:59:59", "2024-01-04T00:00:00", None]
    reports = frame(spark, series(timestamp_text=included + excluded))
    date_range = "2024-01-02T15:00:00", "2024-01-04T15:00:00"
    assert (
        column(filters.filter_date_range(reports, *date_range), "timestamp_text")
        == included
    )
    assert (
        column(filters.filter_trailing_days(reports, "2024-01-03", 1), "timestamp_text")
        == included
    )

    parsed = columns.with_event_time(reports).drop("timestamp_text")
    assert filters.filter_date_range(parsed, *date_range).count() == 3


def test_transaction_filter_compares_lexicographically_not_by_prefix(spark):
    ids = ["A1", "9", "", "CLOUD", "CLOUD-1", "DEV", "app", None]
    reports = frame(spark, series(transaction_id=ids))
    assert column(filters.filter_transaction(reports), "transaction_id") == [
        "A1",
        "9",
        "",
    ]


def test_empty_device_set_matches_no_rows_but_empty_selection_matches_all(spark):
    reports = frame(spark, series(mac_address=["A", "B", None]))
    duplicate_devices = frame(
        spark, [{"mac_address": "B"}, {"mac_address": "B"}, {}], "devices"
    )
    null_devices = frame(spark, [{}], "devices")
    assert filters.filter_device_set(reports, []).count() == 0
    assert filters.restrict_to_devices(reports, null_devices).count() == 0
    for empty_selection in (None, [], null_devices):
        assert filters.filter_selection(reports, empty_selection).count() == 3
    for selection in (["B"], duplicate_devices):
        assert column(filters.filter_selection(reports, selection), "mac_address") == [
            "B"
        ]


def test_bounding_box_is_inclusive_and_can_cross_antimeridian(spark):
    locations = [{"lat": 10.0, "lon": lon} for lon in (-179.0, 0.0, 170.0, None)]
    devices = frame(spark, locations, "devices")
    assert column(
        filters.filter_bounding_box(devices, 10, 10, 0, 170), "lon", "lon"
    ) == [0, 170]
    wrapped = filters.filter_bounding_box(devices, 0, 20, 170, -170)
    assert column(wrapped, "lon", "lon") == [-179, 170]
    assert filters.filter_bounding_box(devices, 20, 0, -180, 180).count() == 0


def test_selects_columns_by_name_prefix_or_type(spark):
    reports = frame(spark, [])
    assert columns.select_by_rule(reports, ["absent", "comp_rly"]).columns == [
        "comp_rly"
    ]
    assert columns.select_by_rule(reports, prefix="whtr", dtype="double").columns == [
        "whtrsetp"
    ]
    assert len(columns.drop_envelope(reports).columns) == 45
    with pytest.raises(AnalysisException):
        columns.select_signals(reports, ["mac_address"], ["absent"])


def test_rename_columns_extracts_nested_field(spark):
    nested = spark.range(1).select(F.struct(F.lit("A").alias("mac")).alias("key"), "id")
    renamed = columns.rename_columns(
        nested, {"key.mac": "mac_address", "id": "Row number"}
    )
    assert renamed.drop("key").first().asDict() == {"Row number": 0, "mac_address": "A"}


def test_unpivot_preserves_nulls_and_string_signals(spark):
    reports = frame(spark, series(comp_rly=[1], sw_versn=["1.9"], alarm_02=["A1"]))
    unpivoted = reshape.unpivot_alarms(reports)
    assert column(unpivoted, "alarm_text", "alarm_register") == [None, "A1", None, None]
    groups = {"state": ["comp_rly", "hotwater"], "identity": ["sw_versn"]}
    assert collect_sorted_rows(reshape.unpivot_signal_groups(reports, [], groups)) == [
        ("identity", "sw_versn", None, "1.9"),
        ("state", "comp_rly", 1.0, None),
        ("state", "hotwater", None, None),
    ]


def test_history_limit_keeps_earliest_rows_and_can_be_disabled(spark, any_group_length):
    timestamps = [at(3), at(1), "junk", at(2)]
    reports = frame(
        spark,
        series(timestamp_text=timestamps) + series(None, timestamp_text=timestamps),
    )
    capped = ordering.limit_history(reports, 2).select(
        "seq", "timestamp_text", "series_reports"
    )
    assert collect_sorted_rows(capped) == [(1, "junk", 4), (2, at(1), 4)]
    assert column(ordering.limit_history(reports, None), "seq") == [4, 2, 1, 3]
