"""Fleet-wide peak power demand and tank standby heat loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import (
    HALF_HOUR,
    HOUR,
    MICROS_PER_SECOND,
    QUARTER_HOUR,
    micros_between,
)
from thermofleet.operators.filters import filter_heaters, filter_any_not_null
from thermofleet.operators.ordering import timeline
from thermofleet.plans.ordered import (
    carried,
    earlier,
    build_ordered_groups,
    later,
    running_aggregate,
)
from thermofleet.plans.workspace import materialize
from thermofleet.schema import SERIES_KEYS

# Tank temperatures below freezing or above boiling (in Fahrenheit) indicate a faulty sensor.
_LIQUID_WATER_RANGE_F = (32, 212)


def compute_fleet_peak_demand(
    reports: DataFrame, period_seconds: int = QUARTER_HOUR, max_hold_seconds: int = HOUR
) -> DataFrame:
    """Compute the fleet's mean and peak load and the count of ``units`` reporting power per period.

    Each reading is forward-filled until the unit's next one, for at most ``max_hold_seconds``. The
    resulting intervals are split at period boundaries, so each period's load is a running sum of
    only the deltas within that period.
    """
    period_micros = period_seconds * MICROS_PER_SECOND
    readings = timeline(
        filter_any_not_null(filter_heaters(reports), ["powrwatt"]),
        SERIES_KEYS,
        "powrwatt",
    )
    valid_from = F.unix_micros("event_time")
    next_time = F.unix_micros("next_time")
    valid_to = F.least(next_time, valid_from + max_hold_seconds * MICROS_PER_SECOND)
    intervals = materialize(
        readings.with_neighbours({"next_time": later("event_time")})
        .filter(next_time > valid_from)
        .select(
            *SERIES_KEYS, "powrwatt", valid_from.alias("since"), valid_to.alias("until")
        )
    )
    period_starts = F.expr(
        f"explode(sequence(since - pmod(since, {period_micros}), until - 1, {period_micros}L))"
    )
    segments = intervals.withColumn("start", period_starts).withColumns(
        {
            "since": F.greatest("since", "start"),
            "until": F.least("until", F.col("start") + period_micros),
        }
    )

    duration_micros = F.col("until") - F.col("since")
    mean_loads = (
        segments.groupBy("start", *SERIES_KEYS)
        .agg(
            F.sum(duration_micros).alias("micros"),
            F.sum(duration_micros * F.col("powrwatt")).alias("energy"),
        )
        .groupBy("start")
        .agg(
            F.count("*").alias("units"),
            F.sum(F.col("micros") / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum("energy") / period_micros).alias("mean_watts"),
        )
    )
    return mean_loads.join(
        _compute_peak_loads(segments, period_micros), "start"
    ).select(
        F.timestamp_micros("start").alias("period_start"),
        *mean_loads.columns[1:],
        "peak_watts",
    )


def _compute_peak_loads(segments: DataFrame, period_micros: int) -> DataFrame:
    deltas_expr = (
        "stack(2, since, powrwatt, 1, until, -powrwatt, -1) AS (instant, watts, units)"
    )
    deltas = materialize(
        segments.selectExpr("start", deltas_expr)
        .filter(F.col("instant") < F.col("start") + period_micros)
        .groupBy("start", "instant")
        .agg(F.sum("watts").alias("watts"), F.sum("units").alias("units"))
    )
    loads = build_ordered_groups(deltas, ["start"], ["instant"]).with_totals(
        {
            "load": running_aggregate("sum", "watts"),
            "holding": running_aggregate("sum", "units"),
        }
    )
    peak_expr = (
        "greatest(max(IF(holding > 0, load, 0)), IF(min(instant) > start, 0, NULL))"
    )
    return loads.groupBy("start").agg(F.expr(peak_expr).alias("peak_watts"))


def compute_standby_heat_loss(
    reports: DataFrame, max_gap_seconds: int = HALF_HOUR
) -> DataFrame:
    """Compute each heater's standby ``cooling_rate`` in degrees Fahrenheit per hour.

    Uses intervals between consecutive tank readings at most ``max_gap_seconds`` apart. An interval
    counts as standby if the compressor and heating elements were off throughout, and the hot water
    level was known and never decreased.
    """
    lower_temp = F.col("lohtrtmp")
    upper_temp = F.col("uphtrtmp")
    tank_temp = F.when(
        lower_temp.between(*_LIQUID_WATER_RANGE_F)
        & upper_temp.between(*_LIQUID_WATER_RANGE_F),
        (lower_temp + upper_temp) / 2,
    )
    state_cols = ["comp_rly", "heatctrl", "hotwater"]
    heater_reports = filter_any_not_null(
        filter_heaters(reports), [*state_cols, "uphtrtmp"]
    )
    readings = timeline(
        heater_reports, SERIES_KEYS, *state_cols, tank_temp.alias("tank")
    )
    lookups = {f"{state}_now": carried(state) for state in state_cols} | {
        "left": earlier("hotwater")
    }
    idle_expr = (
        "(comp_rly_now = 0 AND heatctrl_now = 0 AND hotwater_now IS NOT NULL) <=> true"
    )
    flagged = (
        readings.with_neighbours(lookups)
        .withColumn("idle", F.expr(idle_expr))
        .withColumn(
            "disturbed", F.expr("IF(NOT idle OR hotwater < `left`, true, NULL)")
        )
        .dropna(how="all", subset=["tank", "disturbed"])
        .drop(*state_cols, *lookups)
    )
    previous = earlier("struct(event_time, tank, idle, disturbances)", known="tank")
    gap_micros = micros_between("previous.event_time", "event_time")
    standby_hours = F.sum(gap_micros) / (HOUR * MICROS_PER_SECOND)
    standby_stats = (
        readings.narrowed(flagged)
        .with_neighbours({"previous": previous}, counts={"disturbances": "disturbed"})
        .filter(
            "tank IS NOT NULL AND previous.idle AND previous.disturbances = disturbances"
        )
        .filter(gap_micros.between(1, max_gap_seconds * MICROS_PER_SECOND))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("standby_steps"),
            standby_hours.alias("standby_hours"),
            (F.sum(F.col("previous.tank") - F.col("tank")) / standby_hours).alias(
                "cooling_rate"
            ),
        )
    )
    all_heaters = filter_heaters(reports).select(*SERIES_KEYS).distinct()
    return all_heaters.join(standby_stats, list(SERIES_KEYS), "left").fillna(
        0, standby_stats.columns[2:4]
    )
