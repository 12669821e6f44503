"""Resampling, downsampling, rollups and latest-state snapshots of irregular readings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.readings import last_reading
from thermofleet.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    QUARTER_HOUR,
    start_of_day,
    period_number,
    period_start,
)
from thermofleet.operators.filters import (
    filter_transaction,
    drop_missing_series_keys,
    main_units,
    timed,
    filter_any_not_null,
)
from thermofleet.operators.gapfill import strip_alarm_registers
from thermofleet.operators.reshape import unpivot_fields
from thermofleet.plans.sliding import sliding_window_aggregates
from thermofleet.schema import (
    MODULE_KEYS,
    NUMERIC_SIGNALS,
    SERIES_KEYS,
    SIGNALS,
    TEMPERATURES,
)


def resample_to_grid(
    reports: DataFrame,
    signals: Sequence[str] = TEMPERATURES,
    step_seconds: int = QUARTER_HOUR,
    lookback_steps: int = 4,
) -> DataFrame:
    """Resample each main unit to a regular grid using the latest readings in a lookback window.

    Grid times with no report in their window are omitted. Reports are pre-aggregated to one row
    per step before being replicated to later grid times.
    """
    step_micros = step_seconds * MICROS_PER_SECOND
    event_micros = "unix_micros(event_time)"
    per_step = (
        timed(main_units(reports))
        .groupBy(
            *MODULE_KEYS,
            F.expr(
                f"({event_micros} + pmod(-{event_micros}, {step_micros})) div {step_micros} AS step"
            ),
        )
        .agg(F.count("*").alias("reports"), *map(last_reading, signals))
        .withColumns({s: F.col(s)["value"] for s in signals})
    )
    latest_values = (
        F.max_by(s, F.when(F.isnotnull(s), F.col("step"))).alias(s) for s in signals
    )
    agg_exprs = [F.sum("reports").alias("reports"), *latest_values]
    grid = sliding_window_aggregates(
        per_step, MODULE_KEYS, lookback_steps, agg_exprs, reports.count()
    )
    grid_time = F.timestamp_micros(F.col("last_step") * step_micros).alias("grid_time")
    return grid.select(*MODULE_KEYS, grid_time, "reports", *signals)


def chart_downsample(
    reports: DataFrame,
    signals: Sequence[str] = TEMPERATURES,
    period_seconds: int = HOUR,
) -> DataFrame:
    """Downsample to the first, last, minimum and maximum reading of each period.

    This is M4 aggregation (Jugel et al., 2014), which preserves the rendered line chart.
    """

    def build_m4_expr(signal: str) -> Column:
        reading = f"struct(event_time, record_id, {signal} AS signal_value)"
        endpoints = [
            f"{agg}(IF(isnull({signal}), NULL, {reading}))" for agg in ("min", "max")
        ]
        extremes = [
            f"min(IF(isnull({signal}), NULL, struct({sign}{signal}, {reading} AS reading))).reading"
            for sign in ("", "-")
        ]
        return F.expr(f"array({', '.join(endpoints + extremes)}) AS {signal}")

    periods = (
        timed(filter_any_not_null(main_units(reports), signals))
        .groupBy("mac_address", period_number("event_time", period_seconds))
        .agg(*map(build_m4_expr, signals))
    )
    return (
        periods.unpivot("mac_address", list(signals), "signal_name", "kept")
        .filter("kept[0] IS NOT NULL")
        .select("mac_address", "signal_name", F.inline(F.array_distinct("kept")))
        .select("record_id", "mac_address", "signal_name", "event_time", "signal_value")
    )


def signal_rollups(
    reports: DataFrame, signals: Sequence[str] = NUMERIC_SIGNALS
) -> DataFrame:
    """Compute main units' count, min, max and mean at device-hour, device-day and fleet-day grain.

    Each grain is rolled up from the previous one, so the reports are scanned only once.
    """
    device_reports = timed(filter_transaction(main_units(reports)))
    device_reports = device_reports.withColumn(
        "period_start", period_start("event_time", HOUR)
    )
    # With DataFrame.unpivot, Spark would not reuse the first shuffle exchange across grains.
    values = unpivot_fields(
        device_reports, ["mac_address", "period_start"], signals, signal_value="{0}"
    )
    device_hours = (
        values.filter("signal_value IS NOT NULL")
        .groupBy("mac_address", "period_start", "signal_name")
        .agg(
            F.count("*").alias("n"),
            F.min("signal_value").alias("min_value"),
            F.max("signal_value").alias("max_value"),
            F.sum("signal_value").alias("total"),
        )
    )

    def roll_up_to_day(df: DataFrame, *keys: str) -> DataFrame:
        day = period_start("period_start", DAY).alias("period_start")
        return df.groupBy(*keys, day, "signal_name").agg(
            F.sum("n").alias("n"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("total").alias("total"),
        )

    def with_grain_and_mean(grain: str, df: DataFrame) -> DataFrame:
        mean = (F.col("total") / F.col("n")).alias("mean")
        return df.select(F.lit(grain).alias("grain"), "*", mean).drop("total")

    device_days = roll_up_to_day(device_hours, "mac_address")
    return (
        with_grain_and_mean("device_hour", device_hours)
        .unionByName(with_grain_and_mean("device_day", device_days))
        .unionByName(
            with_grain_and_mean("fleet_day", roll_up_to_day(device_days)),
            allowMissingColumns=True,
        )
    )


def latest_device_state(
    reports: DataFrame, before: date | str, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Return each series' latest non-null value of every signal sent before the given date."""
    snapshots = (
        timed(filter_transaction(drop_missing_series_keys(reports)))
        .filter(F.col("event_time") < start_of_day(before))
        .groupBy(*SERIES_KEYS)
        .agg(F.max("event_time").alias("last_seen"), *map(last_reading, signals))
    )
    values = snapshots.selectExpr(
        *SERIES_KEYS, "last_seen", *(f"{s}.value AS {s}" for s in signals)
    )
    return strip_alarm_registers(values)
