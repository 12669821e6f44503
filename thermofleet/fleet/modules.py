"""Registry coverage, module swap groups and active module counts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.text import blank_to_null, strip_text
from thermofleet.functions.times import start_of_day, trailing_range, utc_day
from thermofleet.operators.columns import with_event_time
from thermofleet.operators.components import with_component
from thermofleet.operators.filters import timed
from thermofleet.plans.joins import salted_join
from thermofleet.plans.workspace import materialize
from thermofleet.schema import TRAILING_DAYS

# Sketches of 2^14 buckets take 16 KiB at most and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def registry_coverage(
    reports: DataFrame, devices: DataFrame, as_of: date | str
) -> DataFrame:
    """Classify each module's ``status`` as unregistered, never reported, active or silent."""
    start, end = trailing_range(as_of)
    event_time = F.col("event_time")
    activity = (
        with_event_time(reports.filter(_has_module()))
        .groupBy("mac_address")
        .agg(
            F.count("*").alias("reports"),
            F.max(F.when(event_time < start_of_day(end), event_time)).alias(
                "last_seen"
            ),
        )
    )
    registered = (
        devices.filter(_has_module())
        .groupBy("mac_address")
        .agg(F.count("*").alias("entries"))
    )
    status = (
        F.when(F.col("entries") == 0, "unregistered")
        .when(F.col("reports") == 0, "never_reported")
        .when(F.col("last_seen") >= start_of_day(start), "active")
        .otherwise("silent")
    )
    modules = registered.join(activity, "mac_address", "full").fillna(
        0, ["entries", "reports"]
    )
    return modules.withColumn("status", status)


def module_swap_groups(reports: DataFrame) -> DataFrame:
    """Group modules into connected components linked by shared heater serial numbers."""
    raw_serials = (
        reports.filter(_has_module()).select("mac_address", "prodsern").distinct()
    )
    module_serials = materialize(
        raw_serials.select(
            "mac_address", blank_to_null(strip_text("prodsern")).alias("serial")
        )
    )
    # Link each module to its serial's minimum MAC address to avoid generating all pairwise edges.
    with_serial = module_serials.filter("serial IS NOT NULL")
    hubs = with_serial.groupBy("serial").agg(F.min("mac_address").alias("b"))
    edges = salted_join(with_serial, hubs, ["serial"]).select(
        F.col("mac_address").alias("a"), "b"
    )

    members = materialize(with_component(module_serials, "mac_address", edges))
    groups = members.groupBy("component").agg(
        F.min("mac_address").alias("group_id"),
        F.count_distinct("mac_address").alias("group_modules"),
        F.count_distinct("serial").alias("group_serials"),
    )
    modules = members.select("mac_address", "component").distinct()
    return salted_join(modules, groups, ["component"]).drop("component")


def daily_module_sketches(reports: DataFrame) -> DataFrame:
    """Return each day's count of ``reports`` and a HyperLogLog ``sketch`` of their modules."""
    return (
        timed(reports.filter(_has_module()))
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            F.count("*").alias("reports"),
            # Hash first so that an empty address is counted; the sketch skips empty strings.
            F.hll_sketch_agg(F.xxhash64("mac_address"), _HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )


def estimate_active_modules(
    sketches: DataFrame, days_back: int = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct modules per day and per trailing window from the daily sketches."""
    is_current_day = F.col("age") == 0
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days_back)))
    )
    estimates = exploded.groupBy(F.date_add("event_day", "age").alias("event_day")).agg(
        F.max(F.when(is_current_day, F.col("reports"))).alias("reports"),
        F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
            "modules_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
            f"modules_{days_back + 1}d"
        ),
    )
    return estimates.filter("reports IS NOT NULL")


def _has_module() -> Column:
    return F.col("mac_address").isNotNull()
