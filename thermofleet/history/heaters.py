"""Heater history keyed by serial number, tracked across Wi-Fi module swaps."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.text import blank_to_null, strip_text
from thermofleet.operators.filters import filter_heaters, timed
from thermofleet.operators.gapfill import (
    DEFAULT_RULES,
    fill_both_ways,
    fill_gaps,
    strip_alarm_registers,
)
from thermofleet.plans.broadcasts import broadcast_if_small
from thermofleet.plans.joins import null_safe_join
from thermofleet.plans.ordered import earlier, build_ordered_groups
from thermofleet.plans.skew import group_sizes
from thermofleet.plans.workspace import materialize
from thermofleet.schema import SERIES_KEYS, SIGNALS, TIME_ORDER

_HEATER_KEYS = ["heater_serial"]
_REPORT_KEYS = [*_HEATER_KEYS, *SERIES_KEYS, *TIME_ORDER]
_FILL_RULES = replace(DEFAULT_RULES, forward=(*DEFAULT_RULES.forward, "stint"))


def heater_history(reports: DataFrame, serial: str | None = None) -> DataFrame:
    """Return timestamped reports for one or all heaters, gap-filled per heater across modules.

    ``heater_serial`` is forward-filled, then backfilled, within each series; series that never
    reported a serial are dropped. ``seq`` numbers a heater's reports in time order, and ``stint``
    increments whenever the series key changes.
    """
    reported_serial = blank_to_null(strip_text("prodsern"))
    heater_reports = filter_heaters(reports)
    if serial is not None:
        matching_series = (
            heater_reports.filter(reported_serial == serial)
            .select(*SERIES_KEYS)
            .distinct()
        )
        heater_reports = heater_reports.join(
            materialize(matching_series), list(SERIES_KEYS), "left_semi"
        )
    columns = ["record_id", *SERIES_KEYS, "event_time", *SIGNALS]
    timestamped = timed(heater_reports).select(
        reported_serial.alias("heater_serial"), *columns
    )
    serial_filter = (
        F.isnotnull("heater_serial")
        if serial is None
        else F.col("heater_serial") == serial
    )
    with_serial = materialize(
        fill_both_ways(timestamped, _HEATER_KEYS).filter(serial_filter)
    )

    report_counts = materialize(group_sizes(with_serial, _HEATER_KEYS))
    swaps = broadcast_if_small(
        materialize(_find_module_swaps(with_serial, report_counts))
    )
    with_swaps = strip_alarm_registers(
        null_safe_join(with_serial, swaps, _REPORT_KEYS, "left")
    )
    filled = fill_gaps(
        with_swaps,
        _FILL_RULES,
        _HEATER_KEYS,
        number_as="seq",
        sizes=report_counts,
        vectorized=True,
    )
    return filled.select(
        *_HEATER_KEYS, "seq", F.coalesce("stint", F.lit(1)).alias("stint"), *columns
    )


def _find_module_swaps(reports: DataFrame, report_counts: DataFrame) -> DataFrame:
    """Find the reports that start a heater's second or later ``stint``, using only key columns."""
    series_key = f"struct({', '.join(SERIES_KEYS)})"
    heater_groups = build_ordered_groups(
        reports.select(*_REPORT_KEYS), _HEATER_KEYS, TIME_ORDER, report_counts
    )
    with_previous = heater_groups.with_neighbours({"came_through": earlier(series_key)})
    stint_starts = with_previous.filter(f"NOT came_through <=> {series_key}").drop(
        "came_through"
    )
    numbered_stints = heater_groups.narrowed(stint_starts).with_neighbours(
        {}, counts={"stint": "1"}
    )
    return (
        numbered_stints.filter("stint > 1")
        .groupBy(*_REPORT_KEYS)
        .agg(F.max("stint").alias("stint"))
    )
