"""Entry points that run each model on a data directory, using the field test's dates."""

from pyspark.sql import DataFrame, SparkSession

from thermofleet.field_test import FORECAST_FROM, HOLD_OUT_FROM, TEST_PERIOD
from thermofleet.models import (
    alarm_risk,
    anomalies,
    evaporator,
    power_draw,
    profiles,
    signatures,
    trends,
)
from thermofleet.plans.workspace import new_run_dir
from thermofleet.sources.tables import read_reports


def predict_next_day_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each main unit's next-day alarm risk for the holdout days."""
    output = new_run_dir(spark, "alarm-risk")
    return alarm_risk.predict_next_day_alarm(
        read_reports(spark, data_dir), HOLD_OUT_FROM, output
    )


def learned_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the evaporator temperature of the holdout reports from their other signals."""
    output = new_run_dir(spark, "evaporator")
    return evaporator.learned_gap_fill(
        read_reports(spark, data_dir), HOLD_OUT_FROM, output
    )


def power_draw_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the power draw of each heater model's compressor and heating elements."""
    return power_draw.power_draw_model(read_reports(spark, data_dir))


def usage_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the main units by their time-of-day power usage."""
    return profiles.usage_profile_clusters(read_reports(spark, data_dir))


def report_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete report for temperature anomalies relative to the fleet."""
    return anomalies.report_anomaly_scores(read_reports(spark, data_dir))


def forecast_energy_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each main unit's forecast and actual daily energy use for the last ten days."""
    start, end = TEST_PERIOD
    return trends.forecast_energy_use(
        read_reports(spark, data_dir), start, FORECAST_FROM, end
    )


def anode_wear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each main unit's anode wear rate over the test period."""
    return trends.anode_wear_trend(read_reports(spark, data_dir), *TEST_PERIOD)


def discover_fault_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the signal patterns that precede each alarm, and the other units that match them."""
    return signatures.discover_fault_signatures(read_reports(spark, data_dir))
