"""Predefined alarm queries that run on a data directory using the field test dates."""

from pyspark.sql import DataFrame, SparkSession

from thermofleet.alarms import counts, events, patterns
from thermofleet.field_test import REPORT_RANGE, TEST_PERIOD
from thermofleet.history.devices import select_history
from thermofleet.operators.filters import filter_device
from thermofleet.operators.gapfill import strip_alarm_registers
from thermofleet.sources.tables import read_reports, read_tables


def fleet_alarm_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alarm's count and share across the fleet."""
    return counts.fleet_alarm_breakdown(read_reports(spark, data_dir))


def alarm_counts_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each alarm text at the main base address, sorted by text."""
    by_text = counts.alarm_counts_by_text(filter_device(read_reports(spark, data_dir)))
    return counts.sort_alarm_counts(by_text, by_count=False)


def alarm_counts_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms with a description by code in the cleaned reports, most frequent first."""
    stripped = strip_alarm_registers(read_reports(spark, data_dir))
    return counts.sort_alarm_counts(counts.alarm_counts_by_code(stripped))


def raw_alarm_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank alarm codes across all raw reports."""
    return counts.rank_alarm_codes(read_reports(spark, data_dir))


def device_alarm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each module's alarm codes over the standard date range."""
    return counts.device_alarm_totals(
        select_history(read_reports(spark, data_dir), *REPORT_RANGE)
    )


def top_devices_per_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten modules by count for each alarm code, with an owner email."""
    return counts.top_devices_per_alarm(
        *read_tables(spark, data_dir, "telemetry", "devices")
    )


def approx_frequent_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent (module, alarm) pairs in the fleet."""
    return counts.frequent_alarms(read_reports(spark, data_dir))


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alarm episode, from onset until the alarm cleared."""
    return events.alarm_episodes(read_reports(spark, data_dir))


def alarm_onset_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each unit's telemetry in the hour before each alarm onset."""
    return events.alarm_onset_context(read_reports(spark, data_dir))


def alarm_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of alarm codes that occur in the same report."""
    return patterns.alarm_cooccurrence(read_reports(spark, data_dir))


def daily_alarm_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the modules affected by each alarm code per day and over the trailing week."""
    return patterns.daily_alarm_trend(read_reports(spark, data_dir))


def alarm_rate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heater alarm rate for each software version."""
    return patterns.alarm_rate_by_version(read_reports(spark, data_dir))


def alarm_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each heater model's alarm-free survival curve over the field test."""
    return patterns.alarm_free_survival(read_reports(spark, data_dir), *TEST_PERIOD)
