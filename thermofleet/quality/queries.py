"""Entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from thermofleet.plans.workspace import new_run_dir
from thermofleet.quality import backtest, reports, sensors
from thermofleet.sources.outputs import publish
from thermofleet.sources.tables import (
    read_reports,
    read_table,
    scan_telemetry,
    table_path,
)


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reports into accepted and quarantined, and return each report's verdict."""
    raw_df = scan_telemetry(spark, table_path(data_dir, "telemetry"), schema=None)
    validated_df = reports.validate_reports(
        raw_df, new_run_dir(spark, "validated-reports")
    )
    return validated_df.select("record_id", "text_day", "event_time", "verdict")


def deduplicate_resent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the deduplicated reports, each with its number of stored copies."""
    deduplicated_df = reports.deduplicate_reports(read_reports(spark, data_dir))
    return publish(deduplicated_df, new_run_dir(spark, "deduplicated-reports"))


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types observed in the report messages."""
    return reports.document_field_census(read_table(spark, data_dir, "report_messages"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each unit's outages longer than a day."""
    return reports.reporting_gaps(read_reports(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion delays and out-of-order arrivals per day."""
    return reports.arrival_delay_profile(read_reports(spark, data_dir))


def signal_fill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed, filled and missing values each unit's signals would have after cleaning."""
    return sensors.signal_fill_coverage(read_reports(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a temperature sensor kept reporting the same value."""
    return sensors.stuck_sensor_runs(read_reports(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature readings that deviate sharply from the sensor's rolling baseline."""
    return sensors.temperature_spikes(read_reports(spark, data_dir))


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each main unit's temperature signals."""
    return sensors.signal_correlations(read_reports(spark, data_dir))


def gap_fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fill rule's error against observed values, by signal and gap length."""
    return backtest.gap_fill_backtest(read_reports(spark, data_dir))
