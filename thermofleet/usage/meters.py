"""Energy and run-hour totals that account for counter resets and clock errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
)
from thermofleet.operators.filters import main_units, filter_any_not_null
from thermofleet.operators.ordering import timeline
from thermofleet.operators.reshape import unpivot_fields
from thermofleet.plans.ordered import earlier
from thermofleet.schema import COUNTERS, MODULE_KEYS

# Longer gaps between consecutive readings indicate a device clock error.
MAX_GAP_DAYS = 42

MICROS_PER_DAY = DAY * MICROS_PER_SECOND


def compute_meter_deltas(reports: DataFrame, meters: Sequence[str]) -> DataFrame:
    """Return each main unit's timestamped meter readings with the delta from the previous reading.

    The columns are ``mac_address``, ``event_time``, ``signal_name`` and ``signal_value``, plus
    ``previous_time``, ``micros`` and ``change``, which are null for a meter's first reading.
    """
    readings = timeline(
        filter_any_not_null(main_units(reports), meters), MODULE_KEYS, *meters
    )
    previous = {
        f"{m}_before": earlier(f"struct(event_time, {m} AS value)", m) for m in meters
    }
    deltas = unpivot_fields(
        readings.with_neighbours(previous),
        [*MODULE_KEYS, "event_time"],
        meters,
        signal_value="{0}",
        previous_time="{0}_before.event_time",
        change="{0} - {0}_before.value",
    )
    non_null_readings = deltas.filter("signal_value IS NOT NULL")
    return non_null_readings.withColumn(
        "micros", micros_between("previous_time", "event_time")
    )


def compute_run_hours_across_resets(
    reports: DataFrame, counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Compute each component's run hours (the sum of positive counter deltas) and reset count."""
    delta = F.when(F.col("micros") <= MAX_GAP_DAYS * MICROS_PER_DAY, F.col("change"))
    return (
        compute_meter_deltas(reports, counters)
        .groupBy("mac_address", F.col("signal_name").alias("counter_name"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(F.greatest(delta, F.lit(0.0))).alias("run_hours"),
            F.count_if(delta < 0).alias("resets"),
            F.max("signal_value").alias("max_hours"),
        )
    )


def compute_daily_energy(reports: DataFrame) -> DataFrame:
    """Compute each main unit's daily energy use, prorating meter increases across days by time."""
    deltas = compute_meter_deltas(reports, ["totalkwh"]).filter(
        F.col("micros") <= MAX_GAP_DAYS * MICROS_PER_DAY
    )
    days = F.sequence(
        period_number("previous_time", DAY), period_number("event_time", DAY)
    )
    day_start = F.col("day") * MICROS_PER_DAY
    overlap = F.least(
        F.unix_micros("event_time"), day_start + MICROS_PER_DAY
    ) - F.greatest(F.unix_micros("previous_time"), day_start)
    overlap_fraction = F.coalesce(F.try_divide("overlap", "micros"), F.lit(1.0))
    return (
        deltas.withColumn("day", F.explode(days))
        .withColumn("overlap", overlap)
        .filter("overlap > 0 OR micros = 0")
        .groupBy("mac_address", F.date_from_unix_date("day").alias("event_day"))
        .agg(
            F.sum(F.greatest("change", F.lit(0.0)) * overlap_fraction).alias("kwh"),
            (F.sum("overlap") / MICROS_PER_SECOND).alias("covered_seconds"),
        )
    )
