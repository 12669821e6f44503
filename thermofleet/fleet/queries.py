"""Entry points that run the fleet-wide queries on a data directory using the field test dates."""

from pyspark.sql import DataFrame, SparkSession

from thermofleet.field_test import AS_OF
from thermofleet.fleet import counters, modules, overview, places, selections, versions
from thermofleet.functions.times import trailing_range
from thermofleet.plans.workspace import new_run_dir
from thermofleet.sources.files import unpack_table
from thermofleet.sources.outputs import export_records, publish
from thermofleet.sources.tables import read_reports, read_table, read_tables


def fleet_overview_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the overview's versions, alarm counts and map points from the registry files."""
    registry_dir = unpack_table(spark, data_dir, "registry_files")
    output_dir = new_run_dir(spark, "fleet-overview")
    return overview.refresh_fleet_overview(
        read_reports(spark, data_dir), registry_dir, output_dir
    )


def device_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime run hours per main unit and component."""
    return counters.compute_device_counters(read_reports(spark, data_dir))


def device_accumulators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime run hours per main unit, with one column per component."""
    return counters.device_accumulators(read_reports(spark, data_dir))


def max_by_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum run hours per component across all main units."""
    return counters.max_by_counter(
        counters.compute_device_counters(read_reports(spark, data_dir))
    )


def max_software_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum software version per heater, including unregistered heaters."""
    return versions.max_software_version(read_reports(spark, data_dir))


def fleet_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum software version per registered heater."""
    return versions.fleet_versions(
        *read_tables(spark, data_dir, "telemetry", "devices")
    )


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heater's software versions with their validity periods."""
    return versions.version_history(read_reports(spark, data_dir))


def version_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered heaters per version and day over the default trailing range."""
    reports, devices = read_tables(spark, data_dir, "telemetry", "devices")
    return versions.version_rollout(reports, devices, *trailing_range(AS_OF))


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each module as unregistered, never seen, silent or active."""
    return modules.registry_coverage(
        *read_tables(spark, data_dir, "telemetry", "devices"), AS_OF
    )


def module_swap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of modules linked by the heaters they have served."""
    return modules.module_swap_groups(read_reports(spark, data_dir))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active modules per day and trailing range from stored sketches."""
    sketches = modules.daily_module_sketches(read_reports(spark, data_dir))
    return modules.estimate_active_modules(
        publish(sketches, new_run_dir(spark, "module-sketches"))
    )


def device_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled points for the fleet map."""
    return places.device_locations(read_table(spark, data_dir, "devices"))


def device_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a site to each registered module that has coordinates."""
    return places.device_sites(read_table(spark, data_dir, "devices"))


def ambient_versus_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each module's ambient temperature with that of its five nearest neighbours."""
    return places.compare_ambient_to_neighbours(
        *read_tables(spark, data_dir, "telemetry", "devices")
    )


def alarm_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count modules and alarms per map grid cell at three zoom levels."""
    return places.alarm_map_grid(*read_tables(spark, data_dir, "telemetry", "devices"))


def devices_in_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered modules inside each map selection's bounding box."""
    return selections.devices_in_bounds(
        *read_tables(spark, data_dir, "map_selections", "devices")
    )


def listed_device_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum run hours per component for each map selection's clicked points."""
    tables = read_tables(spark, data_dir, "map_selections", "telemetry")
    return selections.listed_device_counters(*tables)


def selection_alarm_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarm counts and shares per map selection."""
    tables = read_tables(spark, data_dir, "map_selections", "devices", "telemetry")
    return selections.selection_alarm_breakdown(*tables)


def selection_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each map selection's version table as JSON Lines and read it back."""
    tables = read_tables(spark, data_dir, "map_selections", "devices", "telemetry")
    output_dir = new_run_dir(spark, "selection-versions")
    return export_records(selections.selection_versions(*tables), output_dir)
