"""Per-unit trends: anode wear and energy use."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import (
    DAY,
    in_date_range,
    start_of_day,
    seconds_between,
)
from thermofleet.operators.filters import main_units, timed, filter_any_not_null
from thermofleet.plans.workspace import materialize
from thermofleet.usage.meters import MICROS_PER_DAY, compute_meter_deltas

# Minimum number of days that readings must span to compute a rate.
_MIN_DAYS = 3

# No heater draws 6 kW continuously, so a larger delta, beyond a tolerance for imprecise
# timestamps, indicates a replaced meter.
_MAX_KWH_PER_DAY = 6 * 24
_TOLERANCE_KWH = 1

# Weight, in days, of the fleet-wide rate when it is blended with a unit's own rate.
_FLEET_PRIOR_DAYS = 1

Day = date | str


def anode_wear_trend(reports: DataFrame, start: Day, end: Day) -> DataFrame:
    """Fit a linear trend to each main unit's anode readings, returning its end level and slope.

    Both are null if the readings span less than a day.
    """
    days_from_end = seconds_between(start_of_day(end), "event_time") / DAY
    spans_a_day = seconds_between(F.min("event_time"), F.max("event_time")) >= DAY
    return (
        timed(filter_any_not_null(main_units(reports), ["anodea2d"]))
        .filter(in_date_range("event_time", start, end))
        .groupBy("mac_address")
        .agg(
            F.count("*").alias("readings"),
            F.when(spans_a_day, F.regr_intercept("anodea2d", days_from_end)).alias(
                "level_at_end"
            ),
            F.when(spans_a_day, F.regr_slope("anodea2d", days_from_end)).alias(
                "slope_per_day"
            ),
        )
    )


def forecast_energy_use(
    reports: DataFrame, start: Day, forecast_from: Day, end: Day
) -> DataFrame:
    """Return each main unit's past, forecast and actual daily energy, split at ``forecast_from``.

    The forecast excludes implausibly large meter deltas, and shrinks towards the fleet-wide rate
    for units with little history.
    """
    delta_kwh = F.greatest("change", F.lit(0.0))
    micros = F.col("micros")

    def is_within(lower: Day, upper: Day) -> Column:
        return in_date_range("previous_time", lower, upper) & in_date_range(
            "event_time", lower, upper
        )

    def sum_kwh(condition: Column) -> Column:
        return F.sum(F.when(condition, delta_kwh).otherwise(0.0))

    def sum_days(condition: Column) -> Column:
        return F.sum(F.when(condition, micros).otherwise(0)) / MICROS_PER_DAY

    def daily_rate(condition: Column) -> Column:
        return F.when(
            sum_days(condition) >= _MIN_DAYS, sum_kwh(condition) / sum_days(condition)
        )

    in_history = is_within(start, forecast_from)
    in_valid_history = in_history & (
        delta_kwh <= _TOLERANCE_KWH + _MAX_KWH_PER_DAY * (micros / MICROS_PER_DAY)
    )
    unit_usage = materialize(
        compute_meter_deltas(reports, ["totalkwh"])
        .groupBy("mac_address")
        .agg(
            daily_rate(in_history).alias("past_kwh_per_day"),
            daily_rate(is_within(forecast_from, end)).alias("actual_kwh_per_day"),
            sum_kwh(in_valid_history).alias("kwh"),
            sum_days(in_valid_history).alias("days"),
        )
        .filter("past_kwh_per_day IS NOT NULL")
    )
    fleet_rate = unit_usage.agg(
        F.coalesce(F.try_divide(F.sum("kwh"), F.sum("days")), F.lit(0.0))
    )
    forecast = (F.col("kwh") + _FLEET_PRIOR_DAYS * fleet_rate.scalar()) / (
        F.col("days") + _FLEET_PRIOR_DAYS
    )
    return unit_usage.withColumn("forecast_kwh_per_day", forecast).drop("kwh", "days")
