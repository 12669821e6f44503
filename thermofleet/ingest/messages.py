"""Ingest report documents that arrive as JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import parse_timestamp_utc, utc_day
from thermofleet.operators.ordering import first_per_group
from thermofleet.plans.workspace import materialize
from thermofleet.schema import REPORT_COLUMNS, REPORT_MESSAGES_SCHEMA
from thermofleet.sources.json_documents import with_document, with_typed_fields
from thermofleet.sources.outputs import publish


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages, which are exact duplicates of the original row."""
    return messages.select(*REPORT_MESSAGES_SCHEMA.names).distinct()


def parse_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each distinct message once and return ``(valid, invalid)`` DataFrames.

    A message is valid if its payload is a single JSON object with a string ``_id``. Both outputs
    include ``message_id`` and ``received_at``. Valid rows add the report columns; invalid rows add
    the ``payload`` and a rejection ``reason``.
    """
    fields = with_typed_fields(with_document(deduplicate_messages(messages), "payload"))
    reason = (
        F.when(F.coalesce("payload", F.lit("")) == "", "no_payload")
        .when(F.col("document").isNull(), "not_json")
        .when(~F.col("is_object"), "not_an_object")
        .when(F.col("record_id").isNull(), "no_record_id")
    )
    parsed = materialize(
        fields.select(
            *REPORT_COLUMNS,
            "message_id",
            "received_at",
            F.when(F.col("record_id").isNull(), F.col("payload")).alias("payload"),
            reason.alias("reason"),
        )
    )
    valid = parsed.filter("reason IS NULL").drop("payload", "reason")
    return valid, parsed.filter("reason IS NOT NULL").drop(*REPORT_COLUMNS)


def latest_per_record(valid: DataFrame) -> DataFrame:
    """Return the most recently received valid message for each record."""
    return first_per_group(
        valid, ["record_id"], [F.desc("received_at"), F.desc("message_id")]
    )


def ingest_messages(messages: DataFrame, output: str) -> DataFrame:
    """Publish valid messages to ``reports``, partitioned by day, and the rest to ``quarantine``.

    The reports are published only if the two tables' combined row count equals the number of
    distinct input messages.
    """
    valid, invalid = parse_messages(messages)
    quarantined = publish(invalid, f"{output}/quarantine")

    def validate_row_counts(staged: DataFrame) -> None:
        input_count = messages.select("message_id").distinct().count()
        output_count = (
            staged.select("message_id").union(quarantined.select("message_id")).count()
        )
        if output_count != input_count:
            raise ValueError(
                f"{input_count} distinct messages came in, but {output_count} went out"
            )

    event_day = utc_day(parse_timestamp_utc("timestamp_text")).alias("event_day")
    reports = valid.select("message_id", *REPORT_COLUMNS, event_day)
    return publish(
        reports, f"{output}/reports", ["event_day"], check=validate_row_counts
    )
