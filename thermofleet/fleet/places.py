"""Geospatial fleet analytics: locations, site clusters, nearest neighbours and grid aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.alarms.counts import alarm_counts_by_text
from thermofleet.functions.text import device_label
from thermofleet.operators.filters import main_units
from thermofleet.operators.spatial import nearest_neighbours, with_cluster
from thermofleet.plans.joins import salted_join
from thermofleet.plans.workspace import materialize
from thermofleet.schema import MODULE_KEYS


def device_locations(devices: DataFrame) -> DataFrame:
    """Return one labelled map point per registry row."""
    label = device_label("user_email", "mac_address").alias("label")
    return devices.select("mac_address", "lat", "lon", label)


def get_module_positions(devices: DataFrame) -> DataFrame:
    """Return one ``place`` per module: its minimum valid (lat, lon) pair in the registry."""
    valid_devices = devices.filter(
        "mac_address IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180"
    )
    return valid_devices.groupBy(*MODULE_KEYS).agg(
        F.min(F.struct("lat", "lon")).alias("place")
    )


def device_sites(devices: DataFrame, link_km: float = 2.0) -> DataFrame:
    """Group modules into sites by single-linkage clustering with distance threshold ``link_km``."""
    members = materialize(
        with_cluster(get_module_positions(devices), link_km).drop("place")
    )
    sites = members.groupBy("component").agg(
        F.min("mac_address").alias("site_id"), F.count("*").alias("site_size")
    )
    return salted_join(members, sites, ["component"]).drop("component")


def compare_ambient_to_neighbours(
    reports: DataFrame,
    devices: DataFrame,
    num_neighbours: int = 5,
    radius_km: float = 25.0,
) -> DataFrame:
    """Compare each module's mean ambient temperature with its nearest neighbours that have one."""
    mean_ambient = (
        main_units(reports)
        .filter("ambientt IS NOT NULL")
        .groupBy(*MODULE_KEYS)
        .agg(F.avg("ambientt").alias("ambient"))
    )
    modules = materialize(
        get_module_positions(devices).join(mean_ambient, "mac_address")
    )
    return nearest_neighbours(modules, "mac_address", num_neighbours, radius_km).select(
        "mac_address",
        "neighbour_rank",
        F.col("neighbour.mac_address").alias("neighbour_mac"),
        "distance_km",
        F.col("ambient").alias("own_ambient"),
        F.col("neighbour.ambient").alias("neighbour_ambient"),
    )


def alarm_map_grid(
    reports: DataFrame, devices: DataFrame, grid_sizes: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Return module and alarm counts and the top alarm per grid cell, for each size in degrees."""
    grid_keys = ["grid_degrees", "south", "west"]
    grid_size = F.col("grid_degrees")
    module_cells = (
        get_module_positions(devices)
        .withColumn("grid_degrees", F.explode(F.lit(list(grid_sizes))))
        .withColumns(
            {
                edge: (F.floor(F.col("place")[axis] / grid_size) * grid_size).cast(
                    "int"
                )
                for edge, axis in (("south", "lat"), ("west", "lon"))
            }
        )
    )
    counts = alarm_counts_by_text(main_units(reports), MODULE_KEYS)
    cell_alarms = materialize(
        module_cells.drop("place").join(counts, "mac_address", "left")
    )

    count = F.col("alarm_count")
    module = F.col("mac_address")
    totals = cell_alarms.groupBy(*grid_keys).agg(
        F.count_distinct(module).alias("modules"),
        F.count_distinct(F.when(count > 0, module)).alias("alarmed_modules"),
        F.coalesce(F.sum(count), F.lit(0)).alias("alarm_count"),
    )
    top_alarms = (
        cell_alarms.filter(count > 0)
        .groupBy(*grid_keys, "alarm_text")
        .agg(F.sum(count).alias("alarm_count"))
        .groupBy(*grid_keys)
        .agg(F.min_by("alarm_text", F.struct(-count, "alarm_text")).alias("top_alarm"))
    )
    return totals.join(top_alarms, grid_keys, "left")
