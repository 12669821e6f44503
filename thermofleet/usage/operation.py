"""Compressor cycles, operating modes, settings, overrides and hot water supply."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.times import (
    DAY,
    HALF_HOUR,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    seconds_between,
)
from thermofleet.operators.columns import with_event_time
from thermofleet.operators.filters import (
    filter_transaction,
    drop_missing_series_keys,
    main_units,
    is_sent_by_device,
    timed,
    filter_any_not_null,
)
from thermofleet.operators.ordering import timeline
from thermofleet.operators.reshape import unpivot_fields
from thermofleet.operators.runs import summarize_runs
from thermofleet.plans.ordered import carried, earlier, build_ordered_groups, later
from thermofleet.plans.skew import group_sizes
from thermofleet.schema import CLOUD_PREFIX, MODULE_KEYS, SERIES_KEYS

SETTINGS = ("whtrcnfg", "whtrenab", "whtrmode", "whtrsetp")


def compressor_cycles(
    reports: DataFrame, max_gap_seconds: int = HALF_HOUR
) -> DataFrame:
    """Group consecutive compressor-on readings into cycles.

    ``run_seconds`` is null unless the unit reported the compressor off within ``max_gap_seconds``
    both before and after the cycle.
    """
    is_on = (F.col("comp_rly") != 0).alias("is_on")
    readings = timeline(
        filter_any_not_null(main_units(reports), ["comp_rly"]), MODULE_KEYS, is_on
    )
    reading_expr = "struct(event_time, is_on)"
    previous_within_gap = (
        seconds_between("previous.event_time", "event_time") <= max_gap_seconds
    )
    next_within_gap = (
        seconds_between("event_time", "next.event_time") <= max_gap_seconds
    )
    flagged = (
        readings.with_neighbours(
            {"previous": earlier(reading_expr), "next": later(reading_expr)},
            counts={"position": "1"},
        )
        .filter("is_on")
        .withColumns(
            {
                "starts": ~(previous_within_gap & F.col("previous.is_on")).eqNullSafe(
                    True
                ),
                "ends": ~(next_within_gap & F.col("next.is_on")).eqNullSafe(True),
                "seen_starting": previous_within_gap,
                "stopped_at": F.when(next_within_gap, F.col("next.event_time")),
            }
        )
        .drop("previous", "next")
    )
    run_seconds = F.when(
        F.col("seen_starting"), seconds_between("started_at", "stopped_at")
    )
    return summarize_runs(readings, flagged, from_start=["seen_starting"]).select(
        "mac_address",
        "first_record_id",
        "started_at",
        F.col("event_time").alias("last_on_at"),
        "stopped_at",
        F.col("run_length").alias("readings"),
        run_seconds.alias("run_seconds"),
    )


def compute_time_in_mode(reports: DataFrame, max_hold_seconds: int = DAY) -> DataFrame:
    """Compute the total time and mean power per main unit and operating mode."""
    readings = timeline(
        filter_transaction(main_units(reports)), MODULE_KEYS, "whtrmode", "powrwatt"
    )
    gap_micros = F.coalesce(micros_between("event_time", "next_time"), F.lit(0))
    duration_micros = F.least(gap_micros, F.lit(max_hold_seconds * MICROS_PER_SECOND))
    mode_stats = (
        readings.with_neighbours(
            {"mode": carried("whtrmode"), "next_time": later("event_time")}
        )
        .filter("mode IS NOT NULL")
        .groupBy("mac_address", F.col("mode").alias("whtrmode"))
        .agg(
            (F.sum(duration_micros) / MICROS_PER_SECOND).alias("seconds_in_mode"),
            F.avg("powrwatt").alias("mean_powrwatt"),
        )
    )
    unit_total = F.sum("seconds_in_mode").over(Window.partitionBy("mac_address"))
    share = F.try_divide("seconds_in_mode", unit_total).alias("share")
    return mode_stats.select(
        "mac_address", "whtrmode", "seconds_in_mode", share, "mean_powrwatt"
    )


def detect_setting_changes(
    reports: DataFrame, settings: Sequence[str] = SETTINGS
) -> DataFrame:
    """Return each setting reading that differs from the unit's previous value."""
    readings = timeline(
        filter_any_not_null(
            filter_transaction(drop_missing_series_keys(reports)), settings
        ),
        SERIES_KEYS,
        *settings,
    )
    previous = {
        f"{s}_before": earlier(f"struct(event_time, {s} AS value)", s) for s in settings
    }
    value_pairs = unpivot_fields(
        readings.with_neighbours(previous),
        ["record_id", *SERIES_KEYS],
        settings,
        changed_at="event_time",
        previous_at="{0}_before.event_time",
        old_value="double({0}_before.value)",
        new_value="double({0})",
    )
    return value_pairs.filter("old_value != new_value")


def match_setpoint_confirmations(
    reports: DataFrame, max_delay_seconds: int = HOUR
) -> DataFrame:
    """Match each cloud setpoint write to the first later device report that confirms its value.

    Writes and confirmations are partitioned by unit and setpoint and ordered together, so each
    write only needs to look up the next confirmation.
    """
    keys = [*SERIES_KEYS, "whtrsetp"]
    is_write = F.col("transaction_id").startswith(CLOUD_PREFIX)
    setpoint_reports = filter_any_not_null(
        drop_missing_series_keys(reports), ["whtrsetp"]
    ).filter(is_write | is_sent_by_device())
    events = timed(setpoint_reports).select(
        *keys, "event_time", "record_id", is_write.alias("is_write")
    )
    # On timestamp ties, a device report sorts before the write and so cannot confirm it.
    order_by = ["event_time", "is_write", "record_id"]
    ordered_events = build_ordered_groups(
        events, keys, order_by, group_sizes(setpoint_reports, keys)
    )
    next_confirmation = later(
        "struct(record_id, event_time)", known="nullif(is_write, true)"
    )
    delay = seconds_between("event_time", "echo.event_time")
    return (
        ordered_events.with_neighbours({"echo": next_confirmation})
        .filter("is_write")
        .select(
            "record_id",
            *keys,
            F.col("event_time").alias("written_at"),
            F.when(delay <= max_delay_seconds, F.col("echo.record_id")).alias(
                "confirmed_by"
            ),
            F.when(delay <= max_delay_seconds, delay).alias("delay_seconds"),
        )
    )


def detect_hot_water_shortages(
    reports: DataFrame, empty_percent: float = 0.0
) -> DataFrame:
    """Find runs of consecutive readings in which a main unit's tank had no hot water.

    ``recovered_at`` is the next reading's timestamp, so ``recovery_seconds`` is an upper bound.
    """
    is_empty = (F.col("hotwater") <= empty_percent).alias("is_empty")
    readings = timeline(
        filter_any_not_null(main_units(reports), ["hotwater"]), MODULE_KEYS, is_empty
    )
    flagged = (
        readings.with_neighbours(
            {
                "was_empty": earlier("is_empty"),
                "next": later("struct(event_time, is_empty)"),
            },
            counts={"position": "1"},
        )
        .filter("is_empty")
        .withColumns(
            {
                "starts": ~F.col("was_empty").eqNullSafe(True),
                "ends": ~F.col("next.is_empty").eqNullSafe(True),
            }
        )
    )
    return summarize_runs(readings, flagged).select(
        "mac_address",
        "first_record_id",
        "started_at",
        F.col("next.event_time").alias("recovered_at"),
        F.col("run_length").alias("readings"),
        seconds_between("started_at", "next.event_time").alias("recovery_seconds"),
    )


def compute_demand_response_effect(reports: DataFrame) -> DataFrame:
    """Compare each main unit's mean power during demand-response overrides with its baseline.

    Overrides occur at peak hours, so the baseline uses the unit's non-override reports from the
    same hour on other days. ``usual_watts`` and ``saved_watts`` cover only the ``compared_reports``
    that have a baseline, and are null for a unit that has none.
    """
    is_override = F.zeroifnull("dresover") != 0
    power = F.col("powrwatt")
    hourly_stats = (
        with_event_time(filter_any_not_null(main_units(reports), ["powrwatt"]))
        .groupBy("mac_address", period_number("event_time", HOUR).alias("hour"))
        .agg(
            F.count_if(is_override).alias("overrides"),
            F.sum(F.when(is_override, power)).alias("override_sum"),
            F.count_if(~is_override).alias("others"),
            F.zeroifnull(F.sum(F.when(~is_override, power))).alias("other_sum"),
        )
    )
    hour_of_day_window = Window.partitionBy(
        "mac_address", F.pmod("hour", F.lit(DAY // HOUR))
    )
    other_day_totals = (
        F.sum(name).over(hour_of_day_window) - F.col(name)
        for name in ("other_sum", "others")
    )
    baseline_sum = F.col("overrides") * F.try_divide(*other_day_totals)
    compared_count = F.sum(F.expr("IF(isnull(usual_sum), 0, overrides)"))
    return (
        hourly_stats.withColumn("usual_sum", baseline_sum)
        .filter("overrides > 0")
        .groupBy("mac_address")
        .agg(
            F.sum("overrides").alias("override_reports"),
            (F.sum("override_sum") / F.sum("overrides")).alias("override_watts"),
            compared_count.alias("compared_reports"),
            F.try_divide(F.sum("usual_sum"), compared_count).alias("usual_watts"),
            F.try_divide(F.expr("sum(usual_sum - override_sum)"), compared_count).alias(
                "saved_watts"
            ),
        )
    )
