"""Lifetime run hours of the fans, heating elements and compressors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.operators.filters import main_units
from thermofleet.operators.reshape import unpivot_accumulators
from thermofleet.schema import COUNTERS, MODULE_KEYS


def device_accumulators(
    reports: DataFrame, counters: Sequence[str] = COUNTERS, mac: str | None = None
) -> DataFrame:
    """Return one row per main unit with the maximum of each counter. Resets are not handled."""
    max_exprs = (F.max(counter).alias(counter) for counter in counters)
    return main_units(reports, mac).groupBy(*MODULE_KEYS).agg(*max_exprs)


def compute_device_counters(
    reports: DataFrame, counters: Sequence[str] = COUNTERS, mac: str | None = None
) -> DataFrame:
    """Return one row per main unit and counter with its lifetime ``hours``."""
    return unpivot_accumulators(
        device_accumulators(reports, counters, mac), MODULE_KEYS, counters
    )


def max_by_counter(counters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of :func:`compute_device_counters` by group and counter.

    Returns the maximum ``hours`` and the number of ``modules`` with a non-null value.
    """
    return counters.groupBy(*by, "counter_name").agg(
        F.max("hours").alias("hours"), F.count("hours").alias("modules")
    )
