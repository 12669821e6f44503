"""Batch queries over map selections, each a bounding box, a list of clicked points, or both.

Reports are pre-aggregated to a few rows per module, so selection joins never fan out raw reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.alarms.counts import alarm_counts_by_text, with_alarm_share
from thermofleet.fleet.counters import compute_device_counters, max_by_counter
from thermofleet.fleet.versions import fleet_versions
from thermofleet.functions.geo import in_bounding_box
from thermofleet.functions.text import label_to_mac
from thermofleet.operators.filters import filter_device
from thermofleet.plans.workspace import materialize
from thermofleet.schema import MODULE_KEYS

_BOUNDS_COLUMNS = ("south", "north", "west", "east")

# Size of the map tiles used as the spatial join key between bounding boxes and devices.
_TILE_DEGREES = 10


def devices_in_bounds(selections: DataFrame, devices: DataFrame) -> DataFrame:
    """Count each module's registry ``entries`` inside each selection's bounding box."""
    bounds = (
        F.nanvl(f"bounds.{edge}", F.lit(None)).alias(edge) for edge in _BOUNDS_COLUMNS
    )
    boxes = selections.select("selection_id", *bounds).dropna().filter("south <= north")
    south, north, west, east = map(F.col, _BOUNDS_COLUMNS)

    def tile_range(low: Column, high: Column) -> Column:
        return F.sequence(_tile_index(low), _tile_index(high))

    wrapped_tiles = F.array_union(
        tile_range(west, F.lit(180)), tile_range(F.lit(-180), east)
    )
    tiled_boxes = boxes.withColumn(
        "row", F.explode(tile_range(south, north))
    ).withColumn(
        "column",
        F.explode(F.when(west > east, wrapped_tiles).otherwise(tile_range(west, east))),
    )
    lat, lon = F.col("lat"), F.col("lon")
    tiled_devices = devices.dropna(subset=["mac_address", "lat", "lon"]).withColumns(
        {"row": _tile_index(lat), "column": _tile_index(lon)}
    )
    return (
        tiled_devices.join(tiled_boxes, ["row", "column"])
        .filter(in_bounding_box(lat, lon, south, north, west, east))
        .groupBy("selection_id", "mac_address")
        .agg(F.count("*").alias("entries"))
    )


def get_clicked_modules(selections: DataFrame) -> DataFrame:
    """Return the distinct MAC addresses of each selection's clicked points."""
    labels = selections.select("selection_id", F.explode("point_labels").alias("label"))
    clicked_modules = labels.select(
        "selection_id", label_to_mac("label").alias("mac_address")
    )
    return clicked_modules.dropna().distinct()


def get_selected_modules(selections: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the distinct MAC addresses in each selection's clicked points or bounding box."""
    modules_in_bounds = devices_in_bounds(selections, devices).drop("entries")
    return get_clicked_modules(selections).unionByName(modules_in_bounds).distinct()


def listed_device_counters(selections: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the maximum run hours per component for each selection's clicked points, if any."""
    counters = get_clicked_modules(selections).join(
        compute_device_counters(reports), "mac_address"
    )
    return max_by_counter(counters, ["selection_id"])


def selection_versions(
    selections: DataFrame, devices: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the version table per selection; empty selections default to the whole fleet."""
    versions = materialize(fleet_versions(reports, devices))
    return _rows_per_selection(selections, devices, versions, whole_fleet=versions)


def selection_alarm_breakdown(
    selections: DataFrame, devices: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return alarm counts and shares per selection; empty selections default to the whole fleet."""
    alarm_total = F.sum("alarm_count").alias("alarm_count")
    per_module = materialize(alarm_counts_by_text(filter_device(reports), MODULE_KEYS))
    whole_fleet = per_module.groupBy("alarm_text").agg(alarm_total)
    selection_rows = _rows_per_selection(selections, devices, per_module, whole_fleet)
    counts = materialize(
        selection_rows.groupBy("selection_id", "alarm_text").agg(alarm_total)
    )
    return with_alarm_share(counts, ["selection_id"])


def _rows_per_selection(
    selections: DataFrame,
    devices: DataFrame,
    per_module: DataFrame,
    whole_fleet: DataFrame,
) -> DataFrame:
    """Join each selection to its ``per_module`` rows, or to all of ``whole_fleet`` if empty."""
    selected_modules = materialize(get_selected_modules(selections, devices))
    selected_rows = selected_modules.join(per_module, "mac_address").select(
        "selection_id", *per_module.columns
    )
    # Salt the join between fleet-wide rows and empty selections, using one salt bucket per core.
    num_buckets = selections.sparkSession.sparkContext.defaultParallelism
    empty_selections = (
        selections.select("selection_id")
        .join(
            selected_modules.select("selection_id").distinct(),
            "selection_id",
            "left_anti",
        )
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))))
    )
    salted_fleet = whole_fleet.withColumn(
        "lane", F.pmod(F.hash(*whole_fleet.columns), F.lit(num_buckets))
    )
    fallback_rows = salted_fleet.join(empty_selections, "lane").drop("lane")
    return selected_rows.unionByName(fallback_rows, allowMissingColumns=True)


def _tile_index(degrees: Column) -> Column:
    """Return the tile index of a coordinate, after clamping the coordinate to [-180, 180]."""
    return F.floor(
        F.greatest(F.least(degrees, F.lit(180)), F.lit(-180)) / _TILE_DEGREES
    )
