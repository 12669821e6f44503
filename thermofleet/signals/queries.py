"""Entry points that run the signal queries on a data directory using the field test dates."""

from pyspark.sql import DataFrame, SparkSession

from thermofleet.field_test import TEST_PERIOD
from thermofleet.plans.workspace import new_run_dir
from thermofleet.signals import baselines, change_points, grids, summaries
from thermofleet.sources.outputs import publish
from thermofleet.sources.tables import read_reports


def resample_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each main unit's temperatures to a common 15-minute grid."""
    return grids.resample_to_grid(read_reports(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each main unit's temperatures for line charts."""
    return grids.chart_downsample(read_reports(spark, data_dir))


def signal_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily rollups of the numeric signals and publish them as a table."""
    rollups = grids.signal_rollups(read_reports(spark, data_dir))
    return publish(rollups, new_run_dir(spark, "signal-rollups"))


def latest_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's latest signal values as of the end of the field test."""
    return grids.latest_device_state(
        read_reports(spark, data_dir), before=TEST_PERIOD[1]
    )


def fleet_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fleet-wide summary statistics for each numeric signal."""
    return summaries.summarize_fleet_signals(read_reports(spark, data_dir))


def time_weighted_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted temperature statistics for each main unit."""
    return summaries.compute_time_weighted_summary(read_reports(spark, data_dir))


def approx_signal_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric signal, per main unit and fleet-wide."""
    return summaries.estimate_signal_quartiles(read_reports(spark, data_dir))


def approx_fleet_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide density of each temperature signal for violin plots."""
    return summaries.estimate_fleet_density(read_reports(spark, data_dir))


def get_clipped_signal_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each main unit's temperature baselines, sigma-clipped to remove sensor spikes."""
    return baselines.clipped_baselines(read_reports(spark, data_dir))


def detect_signal_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each main unit's daily upper tank temperature at its change points."""
    return change_points.signal_change_points(read_reports(spark, data_dir))
