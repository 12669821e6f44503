"""Entry points for running the usage queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from thermofleet.sources.tables import read_reports
from thermofleet.usage import demand, meters, operation


def run_hours_across_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's run hours, accounting for counter resets from heater replacements."""
    return meters.compute_run_hours_across_resets(read_reports(spark, data_dir))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each main unit's daily energy use."""
    return meters.compute_daily_energy(read_reports(spark, data_dir))


def compressor_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compressor cycles and durations to help detect short cycling or continuous running."""
    return operation.compressor_cycles(read_reports(spark, data_dir))


def time_in_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total time and mean power per main unit and operating mode."""
    return operation.compute_time_in_mode(read_reports(spark, data_dir))


def setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of setting changes for each unit."""
    return operation.detect_setting_changes(read_reports(spark, data_dir))


def match_cloud_setpoint_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cloud setpoint write with its device confirmation and delay, if confirmed."""
    return operation.match_setpoint_confirmations(read_reports(spark, data_dir))


def hot_water_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hot water shortage and its recovery time."""
    return operation.detect_hot_water_shortages(read_reports(spark, data_dir))


def demand_response_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each main unit's power savings during overrides relative to its same-hour baseline."""
    return operation.compute_demand_response_effect(read_reports(spark, data_dir))


def fleet_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's mean and coincident peak power demand per 15-minute period."""
    return demand.compute_fleet_peak_demand(read_reports(spark, data_dir))


def standby_heat_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tank's cooling rate while heating is off and no water is drawn."""
    return demand.compute_standby_heat_loss(read_reports(spark, data_dir))
