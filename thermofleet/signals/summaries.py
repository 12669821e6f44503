"""Per-unit and fleet-wide distributions of the numeric signals."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import HOUR, MICROS_PER_SECOND
from thermofleet.operators.distributions import (
    QUARTILES,
    with_cumulative_counts,
    normal_density,
    signal_summary,
)
from thermofleet.operators.filters import (
    filter_transaction,
    main_units,
    filter_any_not_null,
)
from thermofleet.operators.ordering import timeline
from thermofleet.operators.reshape import unpivot_fields, unpivot_readings
from thermofleet.plans.ordered import later
from thermofleet.plans.workspace import materialize
from thermofleet.schema import MODULE_KEYS, NUMERIC_SIGNALS, TEMPERATURES

# Bin resolution and kernel truncation radius (in bandwidths) for the fleet density estimate.
# The combined approximation error is below 0.1% of the peak density plus 1e-8.
_BINS_PER_BANDWIDTH = 40
_KERNEL_RADIUS = 6


def summarize_fleet_signals(
    reports: DataFrame, signals: Sequence[str] = NUMERIC_SIGNALS
) -> DataFrame:
    """Compute exact statistics per signal over all readings sent by main units.

    Signals with no readings are included with a count of 0.
    """
    values = unpivot_readings(filter_transaction(main_units(reports)), [], signals)
    summary = signal_summary(values, "signal_value", ["signal_name"])
    all_signals = reports.sparkSession.tvf.explode(F.lit(list(signals))).toDF(
        "signal_name"
    )
    return all_signals.join(summary, "signal_name", "left").fillna({"n": 0})


def compute_time_weighted_summary(
    reports: DataFrame,
    signals: Sequence[str] = TEMPERATURES,
    max_duration_seconds: int = HOUR,
) -> DataFrame:
    """Compute the time-weighted mean and median per main unit and signal.

    Each reading is weighted by the time until the next one, capped at ``max_duration_seconds``.
    """
    readings = timeline(
        filter_any_not_null(main_units(reports), signals), MODULE_KEYS, *signals
    )
    durations = unpivot_fields(
        readings.with_neighbours(
            {f"{s}_until": later("event_time", known=s) for s in signals}
        ),
        MODULE_KEYS,
        signals,
        signal_value="{0}",
        micros="unix_micros({0}_until) - unix_micros(event_time)",
    )
    keys = [*MODULE_KEYS, "signal_name"]
    weights = materialize(
        durations.filter("signal_value IS NOT NULL AND micros > 0")
        .groupBy(*keys, "signal_value")
        .agg(
            F.sum(
                F.least("micros", F.lit(max_duration_seconds * MICROS_PER_SECOND))
            ).alias("n")
        )
    )
    at_or_above_median = 2 * F.col("n_so_far") >= F.col("n_total")
    return (
        with_cumulative_counts(weights, keys)
        .groupBy(*keys)
        .agg(
            (F.sum("n") / MICROS_PER_SECOND).alias("covered_seconds"),
            F.max("mean").alias("weighted_mean"),
            F.min(F.when(at_or_above_median, F.col("signal_value"))).alias(
                "weighted_median"
            ),
        )
    )


def estimate_signal_quartiles(
    reports: DataFrame,
    signals: Sequence[str] = NUMERIC_SIGNALS,
    sketch_size: int = 1200,
) -> DataFrame:
    """Estimate quartiles per main unit and fleet-wide. Fleet rows have a null ``mac_address``.

    Tasks shuffle one KLL sketch per unit and signal instead of raw values, and the unit sketches
    are merged into the fleet sketch. At the default size, the rank error rarely reaches 0.25%.
    """
    sketch_exprs = (
        f"struct(count({s}) AS n, min({s}) AS min_value, max({s}) AS max_value,"
        f" kll_sketch_agg_double(double({s}), {sketch_size}) AS sketch) AS {s}"
        for s in signals
    )
    unit_sketches = materialize(
        filter_any_not_null(filter_transaction(main_units(reports)), signals)
        .groupBy("mac_address")
        .agg(*map(F.expr, sketch_exprs))
        .unpivot("mac_address", list(signals), "signal_name", "summary")
        .select("mac_address", "signal_name", "summary.*")
        .filter("n > 0")
    )
    fleet_sketches = unit_sketches.groupBy("signal_name").agg(
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    quartiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name)
        for name, p in QUARTILES.items()
    )
    return unit_sketches.unionByName(fleet_sketches, allowMissingColumns=True).select(
        "mac_address", "signal_name", "n", "min_value", *quartiles, "max_value"
    )


def estimate_fleet_density(
    reports: DataFrame,
    signals: Sequence[str] = TEMPERATURES,
    low: int = -50,
    high: int = 250,
    bandwidth: float = 2.0,
) -> DataFrame:
    """Estimate each signal's fleet-wide Gaussian kernel density at the integers in ``[low, high]``.

    Values are binned first, so the cost of evaluating the kernel does not grow with the row count.
    """
    radius = math.ceil(_KERNEL_RADIUS * bandwidth) + 1
    value = F.col("signal_value")
    clamped_value = F.greatest(
        F.least(value, F.lit(high + radius)), F.lit(low - radius)
    )
    bins = materialize(
        unpivot_readings(main_units(reports), [], signals)
        .withColumn("signal_value", clamped_value)
        .groupBy(
            "signal_name", F.floor(value * _BINS_PER_BANDWIDTH / bandwidth).alias("bin")
        )
        .agg(F.count("*").alias("n"), F.avg(value).alias("centre"))
    )
    nearest_x = F.round("centre").cast("int")
    kernel = normal_density(F.col("x") - F.col("centre"), bandwidth)
    kernel_sums = (
        bins.withColumn(
            "x", F.explode(F.sequence(nearest_x - radius, nearest_x + radius))
        )
        .groupBy("signal_name", "x")
        .agg(F.sum(F.col("n") * kernel).alias("mass"))
    )
    grid = (
        bins.groupBy("signal_name")
        .agg(F.sum("n").alias("n"))
        .withColumn("x", F.explode(F.sequence(F.lit(low), F.lit(high))))
    )
    density = F.coalesce(F.col("mass") / F.col("n"), F.lit(0.0)).alias("density")
    return grid.join(kernel_sums, ["signal_name", "x"], "left").select(
        "signal_name", "x", "n", density
    )
