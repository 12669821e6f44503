"""Ingest and export jobs that read from a data directory and write to the shared workspace."""

from pyspark.sql import DataFrame, SparkSession

from thermofleet.ingest import backups, dumps, history, messages, registry
from thermofleet.operators.columns import drop_envelope
from thermofleet.plans.workspace import new_run_dir
from thermofleet.sources.files import unpack_table
from thermofleet.sources.outputs import export_records
from thermofleet.sources.tables import read_reports, read_table


def ingest_bson_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all backup documents into a typed table sorted by record ID."""
    folder = unpack_table(spark, data_dir, "dump_files")
    return dumps.ingest_bson_dump(spark, folder, new_run_dir(spark, "ingested-dumps"))


def ingest_report_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid report messages into a typed table partitioned by day."""
    raw_messages = read_table(spark, data_dir, "report_messages")
    return messages.ingest_messages(
        raw_messages, new_run_dir(spark, "ingested-messages")
    )


def load_device_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every registry entry with its source file and its index in that file."""
    folder = unpack_table(spark, data_dir, "registry_files")
    return registry.load_device_registry(
        spark, folder, new_run_dir(spark, "loaded-registry")
    )


def restore_dumps_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history backfilled with records found only in the backups."""
    folder = unpack_table(spark, data_dir, "dump_files")
    output = new_run_dir(spark, "restored-history")
    return history.restore_dumps(read_reports(spark, data_dir), folder, output).drop(
        "merge_action"
    )


def audit_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each record can be restored from backup and which columns would change."""
    folder = unpack_table(spark, data_dir, "dump_files")
    return backups.audit_backups(
        read_reports(spark, data_dir), folder, new_run_dir(spark, "audit")
    )


def upsert_messages_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after upserting new, replayed and corrected messages."""
    raw_messages = read_table(spark, data_dir, "report_messages")
    output = new_run_dir(spark, "upserted-history")
    return history.upsert_messages(
        read_reports(spark, data_dir), raw_messages, output
    ).drop("origin")


def upsert_device_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the submitted registry files and return the current entry for each module."""
    devices = read_table(spark, data_dir, "devices")
    folder = unpack_table(spark, data_dir, "registry_files")
    return registry.upsert_registry(
        devices, folder, new_run_dir(spark, "merged-registry")
    )


def export_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reports as JSON Lines without their account envelope, then read them back."""
    reports = drop_envelope(read_reports(spark, data_dir))
    return export_records(
        reports, new_run_dir(spark, "exported-reports"), compression="gzip"
    )
