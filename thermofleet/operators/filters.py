"""Filters for selecting reports by device, time and origin."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.geo import in_bounding_box
from thermofleet.functions.times import (
    in_date_range,
    parse_timestamp_utc,
    trailing_range,
)
from thermofleet.plans.barriers import pushdown_barrier
from thermofleet.schema import (
    CLOUD_PREFIX,
    HEATER_ADDRESS_COUNT,
    MAIN_BASE_ADDRESS,
    TRAILING_DAYS,
)


def is_heater(
    first_address: int = MAIN_BASE_ADDRESS, n: int = HEATER_ADDRESS_COUNT
) -> Column:
    """Check whether the base address is among the ``n`` starting at ``first_address``."""
    return F.col("device_base_address").between(first_address, first_address + n - 1)


def is_sent_by_device(upper_bound: str = CLOUD_PREFIX) -> Column:
    """Check whether a report's transaction id sorts before those of cloud writes."""
    return F.col("transaction_id") < upper_bound


def filter_device(
    reports: DataFrame, mac: str | None = None, base_address: int = MAIN_BASE_ADDRESS
) -> DataFrame:
    """Filter reports by base address and, optionally, by module MAC address."""
    filtered_df = reports.filter(F.col("device_base_address") == base_address)
    return (
        filtered_df if mac is None else filtered_df.filter(F.col("mac_address") == mac)
    )


def filter_address_range(
    reports: DataFrame,
    first_address: int = MAIN_BASE_ADDRESS,
    n: int = HEATER_ADDRESS_COUNT,
) -> DataFrame:
    """Filter reports to ``n`` base addresses starting at ``first_address`` (default: heaters)."""
    return reports.filter(is_heater(first_address, n))


def drop_missing_series_keys(reports: DataFrame) -> DataFrame:
    """Drop reports with a null MAC address or base address."""
    return reports.filter("mac_address IS NOT NULL AND device_base_address IS NOT NULL")


def main_units(reports: DataFrame, mac: str | None = None) -> DataFrame:
    """Return main-unit reports with a non-null MAC address, optionally for a single module."""
    return filter_device(drop_missing_series_keys(reports), mac)


def filter_heaters(reports: DataFrame) -> DataFrame:
    """Keep heater reports with a non-null MAC address."""
    return filter_address_range(drop_missing_series_keys(reports))


def timed(reports: DataFrame) -> DataFrame:
    """Add ``event_time`` if absent and drop reports without a valid timestamp."""
    if "event_time" not in reports.columns:
        event_time = pushdown_barrier(parse_timestamp_utc("timestamp_text"))
        reports = reports.withColumn("event_time", event_time)
    return reports.filter("event_time IS NOT NULL")


def filter_any_not_null(reports: DataFrame, signals: Collection[str]) -> DataFrame:
    """Keep reports in which at least one of the signals is non-null."""
    return reports.dropna(how="all", subset=list(signals))


def filter_device_set(df: DataFrame, macs: Collection[str]) -> DataFrame:
    """Keep rows whose MAC address is in ``macs``. An empty collection matches no rows."""
    return df.filter(F.col("mac_address").isin(list(macs)))


def restrict_to_devices(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Semi-join to ``devices`` on MAC address. Duplicates in ``devices`` have no effect."""
    # With no aggregation on either side, Spark can split a hot key's skewed partition.
    return df.join(devices.select("mac_address"), "mac_address", "left_semi").select(
        *df.columns
    )


def filter_selection(
    df: DataFrame, selection: Collection[str] | DataFrame | None
) -> DataFrame:
    """Filter to the selected modules. As on the map, an empty selection means the whole fleet."""
    if isinstance(selection, DataFrame):
        selected_devices = selection.filter(F.col("mac_address").isNotNull())
        return (
            df
            if selected_devices.isEmpty()
            else restrict_to_devices(df, selected_devices)
        )
    return filter_device_set(df, selection) if selection else df


def filter_date_range(
    reports: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Keep reports from ``start`` (inclusive) to ``end`` (exclusive), ignoring time of day.

    Raw timestamp strings are compared, so the predicate is pushed down to the scan and uses each
    device's local date. Falls back to ``event_time`` if there is no ``timestamp_text`` column.
    """
    lower, upper = str(start)[:10], str(end)[:10]
    if "timestamp_text" not in reports.columns:
        return reports.filter(in_date_range("event_time", lower, upper))
    return reports.filter(
        (F.col("timestamp_text") > lower) & (F.col("timestamp_text") < upper)
    )


def filter_trailing_days(
    reports: DataFrame, as_of: date | str, days: int = TRAILING_DAYS
) -> DataFrame:
    """Keep reports from ``days`` days before ``as_of`` through ``as_of``, inclusive."""
    return filter_date_range(reports, *trailing_range(as_of, days))


def filter_transaction(
    reports: DataFrame, upper_bound: str = CLOUD_PREFIX
) -> DataFrame:
    """Keep reports sent by devices, dropping cloud writes and reports of unknown origin."""
    return reports.filter(is_sent_by_device(upper_bound))


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or an empty string."""
    return df.filter(F.col(column) != "")


def filter_positive_counts(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where the count in ``column`` is positive."""
    return df.filter(F.col(column) > 0)


def filter_bounding_box(
    devices: DataFrame, south: float, north: float, west: float, east: float
) -> DataFrame:
    """Keep registry rows inside a bounding box, which wraps the antimeridian if west > east."""
    return devices.filter(
        in_bounding_box(F.col("lat"), F.col("lon"), south, north, west, east)
    )
