"""Alarm co-occurrence, daily trends, rates by software version and survival by heater model."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.alarms.counts import explode_alarm_registers
from thermofleet.functions.alarms import (
    alarm_code,
    alarm_codes,
    has_alarm,
    has_alarm_registers,
)
from thermofleet.functions.times import DAY, in_date_range, seconds_between, utc_day
from thermofleet.operators.filters import filter_heaters, main_units, timed
from thermofleet.operators.gapfill import fill_both_ways
from thermofleet.plans.workspace import materialize
from thermofleet.schema import SERIES_KEYS


def alarm_cooccurrence(reports: DataFrame) -> DataFrame:
    """Return pairs of alarm codes that occur in the same report, with their ``lift``."""
    code_sets = materialize(
        main_units(reports)
        .filter(has_alarm())
        .groupBy("mac_address", alarm_codes().alias("codes"))
        .count()
    )
    exploded = code_sets.withColumn("code_a", F.explode("codes"))
    # A report has at most one code per register, so the second explode yields few pairs.
    pairs = (
        exploded.withColumn("code_b", F.explode("codes"))
        .filter("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(
            F.sum("count").alias("reports_both"),
            F.count_distinct("mac_address").alias("modules"),
        )
    )
    per_code = exploded.groupBy("code_a").agg(F.sum("count").alias("reports_a"))
    alarm_report_count = code_sets.agg(F.sum("count")).scalar()
    lift = (
        F.col("reports_both")
        / F.col("reports_a")
        * alarm_report_count
        / F.col("reports_b")
    )
    return (
        pairs.join(per_code, "code_a")
        .join(per_code.toDF("code_b", "reports_b"), "code_b")
        .select(*pairs.columns, "reports_a", "reports_b", lift.alias("lift"))
    )


def daily_alarm_trend(reports: DataFrame, days: int = 7) -> DataFrame:
    """Count alarm occurrences and affected modules per day and code.

    Also counts the modules affected over the trailing ``days`` and all modules reporting that day.
    """
    units = main_units(reports)
    event_day = utc_day("event_time").alias("event_day")
    reporting_counts = (
        timed(units)
        .groupBy(event_day)
        .agg(F.count_distinct("mac_address").alias("reporting_modules"))
    )
    alarm_reports = timed(units.filter(has_alarm())).select("*", event_day)
    per_module = (
        explode_alarm_registers(alarm_reports, ["event_day", "mac_address"])
        .groupBy(
            "event_day", alarm_code("alarm_text").alias("alarm_code"), "mac_address"
        )
        .count()
    )
    trailing_modules = (
        per_module.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(
            F.date_add("event_day", "age").alias("event_day"),
            "alarm_code",
            "mac_address",
        )
        .agg(F.sum(F.when(F.col("age") == 0, F.col("count"))).alias("cells"))
    )
    trend = trailing_modules.groupBy("event_day", "alarm_code").agg(
        F.sum("cells").alias("alarm_count"),
        F.count("cells").alias("modules"),
        F.count("*").alias(f"modules_{days}d"),
    )
    return (
        trend.filter("modules > 0")
        .join(reporting_counts, "event_day")
        .select(*trend.columns[:-1], "reporting_modules", f"modules_{days}d")
    )


def alarm_rate_by_version(reports: DataFrame) -> DataFrame:
    """Compute the heater alarm rate by the software version running at report time.

    Only reports that include alarm registers are counted.
    """
    heater_reports = (
        filter_heaters(reports)
        .filter(has_alarm_registers() | F.col("sw_versn").isNotNull())
        .select(
            *SERIES_KEYS,
            "record_id",
            "timestamp_text",
            F.col("sw_versn").alias("software_version"),
            F.when(has_alarm_registers(), has_alarm()).alias("in_alarm"),
        )
    )
    per_module = (
        fill_both_ways(heater_reports, ["software_version"])
        .filter("in_alarm IS NOT NULL")
        .groupBy("software_version", "mac_address")
        .agg(
            F.count("*").alias("observations"), F.count_if("in_alarm").alias("alarmed")
        )
    )
    return per_module.groupBy("software_version").agg(
        F.sum("observations").alias("observations"),
        F.sum("alarmed").alias("alarmed"),
        (F.sum("alarmed") / F.sum("observations")).alias("alarm_rate"),
        F.count("*").alias("modules"),
        F.count_if(F.col("alarmed") > 0).alias("alarmed_modules"),
    )


def alarm_free_survival(
    reports: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to first alarm for each heater model.

    Units with no alarm in the period are censored at their last report.
    """
    event_time = F.col("event_time")
    first_alarm = F.min(F.when(has_alarm(), event_time))
    duration = seconds_between(
        F.min(event_time), F.coalesce(first_alarm, F.max(event_time))
    )
    subjects = (
        timed(main_units(reports))
        .filter(in_date_range("event_time", start, end))
        .groupBy("mac_address")
        .agg(
            F.max("prodmodn").alias("model"),
            F.floor(duration / DAY).cast("int").alias("elapsed_days"),
            first_alarm.isNotNull().alias("failed"),
        )
    )
    event_table = subjects.groupBy("model", "elapsed_days").agg(
        F.count_if("failed").alias("failures"),
        F.count_if(~F.col("failed")).alias("censored"),
    )
    model_window = Window.partitionBy("model")
    exit_count = F.col("failures") + F.col("censored")
    survival_factor = 1 - F.col("failures") / F.col("at_risk")
    return event_table.select(
        "model",
        "elapsed_days",
        F.sum(exit_count)
        .over(model_window.orderBy(F.desc("elapsed_days")))
        .alias("at_risk"),
        "failures",
        "censored",
    ).withColumn(
        "survival",
        F.product(survival_factor).over(model_window.orderBy("elapsed_days")),
    )
