"""Streaming ingestion of report messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from thermofleet.functions.times import WEEK, period_number
from thermofleet.ingest.history import open_record_table
from thermofleet.ingest.messages import latest_per_record, parse_messages
from thermofleet.plans.concurrency import run_concurrently
from thermofleet.sources.stored_table import StoredTable
from thermofleet.streaming.runner import for_each_batch


def ingest_messages(messages: DataFrame, output: str) -> DataStreamWriter:
    """Upsert each record's latest message into ``table`` and invalid messages into ``quarantine``.

    Stored rows keep their received timestamp, so a message that is processed out of order cannot
    overwrite a newer one.
    """

    def process_batch(batch_df: DataFrame, step: int) -> None:
        spark = batch_df.sparkSession
        record_table = open_record_table(spark, f"{output}/table")
        week = period_number("received_at", WEEK)
        quarantine_table = StoredTable(
            spark, f"{output}/quarantine", ["message_id"], week
        )
        valid_df, invalid_df = parse_messages(batch_df)
        run_concurrently(
            spark,
            lambda: record_table.merge(valid_df, latest_per_record, step),
            lambda: quarantine_table.merge(invalid_df, lambda df: df.distinct(), step),
        )

    return for_each_batch(messages, output, process_batch)
