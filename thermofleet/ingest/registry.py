"""Load registry files and merge them into the manually maintained device registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.ingest.merging import CORRECTION, merge_base, upsert_changes, version
from thermofleet.operators.ordering import first_per_group
from thermofleet.schema import DEVICES_SCHEMA, MODULE_KEYS
from thermofleet.sources.outputs import publish, publish_all
from thermofleet.sources.registry import read_registry
from thermofleet.sources.stored_table import StoredTable


def load_device_registry(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a folder of registry files into ``entries``, listing invalid files in ``quarantine``."""
    entries, invalid_files = read_registry(spark, folder)
    return publish_all(
        output, entries=entries.drop("modified_at"), quarantine=invalid_files
    )[0]


def upsert_registry(devices: DataFrame, folder: str, output: str) -> DataFrame:
    """Upsert one current entry per module into ``registry``, which is seeded from ``devices``.

    The latest submitted entry takes precedence, regardless of which run loads it. The manually
    maintained ``devices`` rows are deduplicated by keeping the first in ascending order (nulls
    last), and new and changed ones are merged in. Invalid files and entries without a MAC address
    are listed in ``quarantine``.
    """
    entries, invalid_files = read_registry(devices.sparkSession, folder)
    has_address = F.col("mac_address").isNotNull()
    missing_address = (
        entries.unionByName(devices, allowMissingColumns=True)
        .filter(~has_address)
        .withColumn("reason", F.lit("no_address"))
    )
    rejected = invalid_files.unionByName(missing_address, allowMissingColumns=True)
    publish(rejected.drop("mac_address", "modified_at"), f"{output}/quarantine")

    registry = StoredTable(
        devices.sparkSession, f"{output}/registry", MODULE_KEYS, F.col("mac_address")
    )
    dedup_order = [F.asc_nulls_last(column) for column in ("lat", "lon", "user_email")]
    merge_base(
        registry, first_per_group(devices.filter(has_address), MODULE_KEYS, dedup_order)
    )

    latest_first = [F.desc("modified_at"), F.desc("file_name"), F.desc("entry_index")]
    latest_entries = first_per_group(
        entries.filter(has_address), MODULE_KEYS, latest_first
    )
    entry_version = version(CORRECTION, "modified_at", "file_name", "entry_index")
    return upsert_changes(
        registry, latest_entries.select(*DEVICES_SCHEMA.names, entry_version)
    )
