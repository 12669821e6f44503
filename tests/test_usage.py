"""Boundary tests for energy, run hours, cycles, modes and demand, with hand-computed results."""

from datetime import date

import pytest

from tests.builders import at, column, frame, series, collect_sorted_rows
from thermofleet.usage import demand, meters, operation

HOUR, DAY = 60, 24 * 60
MINUTES_PER_SECOND = 1 / 60


def unit(minutes, mac="A", **readings):
    return series(mac, timestamp_text=[at(minute) for minute in minutes], **readings)


def test_run_hours_allow_gaps_up_to_42_days_and_treat_decrease_as_reset(spark):
    rows = unit(
        [0, 42 * DAY, 43 * DAY, 44 * DAY, 86 * DAY + MINUTES_PER_SECOND],
        hrs_comp=[10, 30, 2, 5, 900],
    )
    hours_df = meters.compute_run_hours_across_resets(frame(spark, rows))
    assert collect_sorted_rows(hours_df) == [("A", "hrs_comp", 5, 20 + 3, 1, 900)]


def test_daily_energy_is_prorated_and_interval_ending_at_midnight_excludes_next_day(
    spark,
):
    rows = unit(
        [18 * HOUR, DAY + 12 * HOUR, DAY + 12 * HOUR, 2 * DAY],
        totalkwh=[100, 109, 110, 3],
    )
    assert collect_sorted_rows(meters.compute_daily_energy(frame(spark, rows))) == [
        ("A", date(2024, 1, 10), pytest.approx(3), 6 * 3600),
        ("A", date(2024, 1, 11), pytest.approx(6 + 1), 24 * 3600),
    ]


def test_compressor_cycle_allows_gaps_up_to_30_minutes(spark):
    rows = unit(
        [0, 30, 60, 90, 100, 130 + MINUTES_PER_SECOND, 140],
        comp_rly=[0, 1, 2, 0, 1, 1, 0],
    )
    cycles_df = operation.compressor_cycles(frame(spark, rows))
    assert collect_sorted_rows(
        cycles_df.selectExpr(
            "minute(started_at)", "readings", "run_seconds", "isnull(stopped_at)"
        )
    ) == [
        (10, 1, None, False),
        (30, 2, 3600, False),
        (40, 1, None, True),
    ]


def test_time_in_mode_caps_each_interval_at_24_hours(spark):
    minutes = [-1, 0, DAY, 3 * DAY, 3 * DAY + 12 * HOUR]
    rows = unit(
        minutes, whtrmode=[None, 1, None, 2, 3], powrwatt=[999, 100, 300, None, 50]
    )
    assert collect_sorted_rows(operation.compute_time_in_mode(frame(spark, rows))) == [
        ("A", 1, 48 * 3600, 0.8, 200),
        ("A", 2, 12 * 3600, 0.2, None),
        ("A", 3, 0, 0, 50),
    ]


def test_setting_changes_exclude_first_reading_nulls_and_cloud_writes(spark):
    transaction_ids = ["A1", "A1", "CLOUD-1", "A1", "A1"]
    rows = series(whtrsetp=[120, None, 140, 120, 125], transaction_id=transaction_ids)
    changes_df = operation.detect_setting_changes(frame(spark, rows))
    actual_df = changes_df.selectExpr(
        "minute(previous_at)", "minute(changed_at)", "old_value", "new_value"
    )
    assert collect_sorted_rows(actual_df) == [(3, 4, 120, 125)]


def test_setpoint_confirmation_must_follow_write_within_one_hour(spark):
    rows = unit(
        [0, 0, HOUR, 2 * HOUR, 3 * HOUR + MINUTES_PER_SECOND],
        whtrsetp=[120, 120, 120, 130, 130],
        transaction_id=["CLOUD-1", "A1", "A1", "CLOUD-2", "A1"],
    )
    confirmations_df = operation.match_setpoint_confirmations(frame(spark, rows))
    assert column(confirmations_df, "delay_seconds") == [3600, None]


def test_shortage_ends_at_next_reading_with_hot_water(spark):
    shortages_df = operation.detect_hot_water_shortages(
        frame(spark, series(hotwater=[5, 0, None, 0, 1, 0]))
    )
    assert collect_sorted_rows(shortages_df.select("readings", "recovery_seconds")) == [
        (1, None),
        (2, 180),
    ]


def test_demand_response_uses_other_days_as_baseline_and_keeps_units_without_one(spark):
    minutes = [0, 30, DAY + 59, 2 * DAY, 5 * HOUR]
    rows = unit(
        minutes, dresover=[1, 0, 0, None, 1], powrwatt=[100, 9000, 400, 600, 300]
    )
    rows += unit([0, 30], "alone", dresover=[1, 0], powrwatt=[50, 70])
    assert collect_sorted_rows(
        operation.compute_demand_response_effect(frame(spark, rows))
    ) == [
        ("A", 2, 200, 1, 500, 400),
        ("alone", 1, 50, 0, None, None),
    ]


def test_peak_demand_sums_only_concurrent_readings(spark):
    rows = unit([0, 5, 10], powrwatt=[900, 90, 7777])
    rows += unit([5, 5, 3 * HOUR], "B", powrwatt=[5555, 450, 7777])
    periods_df = demand.compute_fleet_peak_demand(frame(spark, rows))
    assert [row[1:] for row in collect_sorted_rows(periods_df)] == [
        (2, 1200, 300 + 30 + 300, 900),
        *[(1, 900, 450, 450)] * 3,
        (1, 300, 150, 450),
    ]


def test_standby_heat_loss_excludes_intervals_with_heating_or_water_draw(spark):
    tank_temps = [121, 120, None, 110, None, 100, 99, 300, 99.5]
    rows = unit(
        [0, 30, 35, 40, 45, 50, 80 + MINUTES_PER_SECOND, 90, 110 + MINUTES_PER_SECOND],
        lohtrtmp=tank_temps,
        uphtrtmp=tank_temps,
        comp_rly=[0, None, 1, 0, *[None] * 5],
        heatctrl=[0, *[None] * 8],
        hotwater=[90, None, None, None, 80, 95, None, None, None],
    )
    losses_df = demand.compute_standby_heat_loss(
        frame(spark, rows + series("silent", timestamp_text=["junk"]))
    )
    assert collect_sorted_rows(losses_df) == [
        ("A", 4736, 2, 1.0, 1 - 0.5),
        ("silent", 4736, 0, 0, None),
    ]
