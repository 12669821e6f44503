"""Job that publishes the fleet overview tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.alarms.counts import alarm_counts_by_text
from thermofleet.fleet.places import device_locations
from thermofleet.fleet.versions import fleet_versions
from thermofleet.operators.filters import filter_device
from thermofleet.sources.outputs import publish_all
from thermofleet.sources.registry import read_registry


def refresh_fleet_overview(
    reports: DataFrame, registry_folder: str, output: str
) -> DataFrame:
    """Publish the ``versions``, ``alarms``, ``locations`` and ``unusable_files`` tables.

    Returns the union of the first three, with ``output_name`` identifying each row's table.
    """
    entries, unusable_files = read_registry(reports.sparkSession, registry_folder)
    tables = {
        "versions": fleet_versions(reports, entries),
        "alarms": alarm_counts_by_text(filter_device(reports)),
        "locations": device_locations(entries),
    }
    *published, _ = publish_all(output, **tables, unusable_files=unusable_files)
    tagged_tables = (
        table.select(F.lit(name).alias("output_name"), "*")
        for name, table in zip(tables, published, strict=True)
    )
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_tables
    )
