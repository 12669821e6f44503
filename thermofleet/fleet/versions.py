"""Current and historical heater software versions. Versions are compared lexicographically."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.times import start_of_day, utc_day
from thermofleet.operators.distributions import with_share
from thermofleet.operators.filters import (
    filter_selection,
    filter_heaters,
    restrict_to_devices,
    timed,
)
from thermofleet.operators.ordering import timeline
from thermofleet.operators.runs import summarize_runs
from thermofleet.plans.ordered import earlier, later, group_aggregate, running_aggregate
from thermofleet.schema import SERIES_KEYS, TIME_ORDER


def max_software_version(reports: DataFrame) -> DataFrame:
    """Return the maximum version per heater. A module with several heaters has several rows."""
    max_version = F.max("sw_versn").alias("software_version")
    return (
        filter_heaters(reports)
        .groupBy(*SERIES_KEYS)
        .agg(max_version)
        .drop("device_base_address")
    )


def fleet_versions(
    reports: DataFrame,
    devices: DataFrame,
    selection: Collection[str] | DataFrame | None = None,
) -> DataFrame:
    """Return the maximum version per registered heater, optionally filtered by ``selection``."""
    return filter_selection(
        restrict_to_devices(max_software_version(reports), devices), selection
    )


def version_history(reports: DataFrame) -> DataFrame:
    """Return each heater's versions as numbered validity periods showing upgrades and rollbacks."""
    readings = timeline(
        filter_heaters(reports).filter("sw_versn IS NOT NULL"), SERIES_KEYS, "sw_versn"
    )
    version = F.col("sw_versn")
    with_boundaries = readings.with_neighbours(
        {
            "previous": earlier("sw_versn"),
            "next": later("struct(sw_versn, event_time)"),
        },
        counts={"position": "1"},
    ).withColumns(
        {
            "starts": ~version.eqNullSafe(F.col("previous")),
            "ends": ~version.eqNullSafe(F.col("next.sw_versn")),
        }
    )
    periods = readings.narrowed(summarize_runs(readings, with_boundaries)).with_totals(
        {
            "period_number": running_aggregate("sum", "1"),
            "greatest": group_aggregate("max", "sw_versn"),
        }
    )
    return periods.select(
        *SERIES_KEYS,
        F.col("period_number").cast("int"),
        version.alias("software_version"),
        F.col("started_at").alias("valid_from"),
        F.col("next.event_time").alias("valid_to"),
        F.col("run_length").alias("readings"),
        (version == F.col("greatest")).alias("is_greatest"),
    )


def version_rollout(
    reports: DataFrame, devices: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Count registered heaters per end-of-day version for each day in ``[start, end)``."""
    start_day = F.lit(str(start)).cast("date")
    end_day = F.lit(str(end)).cast("date")
    readings = timed(filter_heaters(reports).filter("sw_versn IS NOT NULL"))
    # Clamp earlier readings to the start day, so a heater has at most one row per day in the range.
    daily_versions = (
        readings.filter(F.col("event_time") < start_of_day(end))
        .groupBy(
            *SERIES_KEYS, F.greatest(utc_day("event_time"), start_day).alias("since")
        )
        .agg(F.max_by("sw_versn", F.struct(*TIME_ORDER)).alias("software_version"))
    )
    next_report_day = F.lead("since").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("since")
    )
    interval_counts = (
        restrict_to_devices(daily_versions, devices)
        .withColumn("until", F.date_sub(F.coalesce(next_report_day, end_day), 1))
        .filter("since <= until")
        .groupBy("software_version", "since", "until")
        .count()
    )
    daily_counts = (
        interval_counts.withColumn("event_day", F.explode(F.sequence("since", "until")))
        .groupBy("event_day", "software_version")
        .agg(F.sum("count").alias("units"))
    )
    return with_share(daily_counts, "units", ["event_day"])
