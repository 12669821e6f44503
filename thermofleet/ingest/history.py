"""Maintain the history table by backfilling from backups and upserting messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.ingest.backups import load_documents_with_ids, get_latest_backups
from thermofleet.ingest.merging import (
    BACKUP,
    CORRECTION,
    merge_base,
    upsert_changes,
    version,
)
from thermofleet.ingest.messages import latest_per_record, parse_messages
from thermofleet.plans.concurrency import run_concurrently
from thermofleet.schema import REPORT_COLUMNS
from thermofleet.sources.outputs import publish
from thermofleet.sources.stored_table import StoredTable


def open_record_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a table keyed by record ID and clustered by ID prefix (18-hour insertion windows)."""
    return StoredTable(
        spark, path, ["record_id"], cluster_by=F.substring("record_id", 1, 4)
    )


def restore_dumps(reports: DataFrame, folder: str, output: str) -> DataFrame:
    """Backfill ``history``, a stored copy of ``reports``, with records found only in the dumps.

    If documents share an ID, the latest backup takes precedence, regardless of which run loads it.
    Corrupt files and documents without an ID are listed in ``dump_quarantine``.
    """
    spark = reports.sparkSession
    history, documents = run_concurrently(
        spark,
        lambda: _init_history_table(spark, reports, output),
        lambda: load_documents_with_ids(spark, folder, f"{output}/dump_quarantine"),
    )
    backup_version = version(BACKUP, "modified_at", "file_name", "doc_index")
    return upsert_changes(
        history, _with_origin(get_latest_backups(documents), "dump", backup_version)
    )


def upsert_messages(
    reports: DataFrame | None, messages: DataFrame, output: str
) -> DataFrame:
    """Atomically upsert a batch of messages into ``history``, a stored copy of ``reports``.

    The latest message for a record replaces the entire row, regardless of which batch contains it.
    Invalid messages are listed in ``message_quarantine``. New and changed ``reports`` are merged
    in; once they are stored, pass None so the job reads only the data affected by the batch.
    """
    spark = messages.sparkSession
    history, updates = run_concurrently(
        spark,
        lambda: _init_history_table(spark, reports, output),
        lambda: _extract_message_records(messages, f"{output}/message_quarantine"),
    )
    return upsert_changes(history, updates)


def _extract_message_records(messages: DataFrame, quarantine_path: str) -> DataFrame:
    valid, invalid = parse_messages(messages)
    publish(invalid, quarantine_path)
    message_version = version(CORRECTION, "received_at", number="message_id")
    return _with_origin(latest_per_record(valid), "message", message_version)


def _init_history_table(
    spark: SparkSession, reports: DataFrame | None, output: str
) -> StoredTable:
    history = open_record_table(spark, f"{output}/history")
    if reports is not None:
        merge_base(history, _with_origin(reports, "history"))
    return history


def _with_origin(reports: DataFrame, origin: str, *extra_cols: Column) -> DataFrame:
    return reports.select(*REPORT_COLUMNS, F.lit(origin).alias("origin"), *extra_cols)
