"""Ingest BSON backups of the report store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermofleet.functions.times import parse_timestamp_utc
from thermofleet.operators.columns import drop_envelope, rename_columns
from thermofleet.operators.ordering import sort_by_record_id
from thermofleet.schema import DUMP_ENVELOPE, TELEMETRY_SCHEMA
from thermofleet.sources.dumps import read_dumps
from thermofleet.sources.outputs import publish_all


def ingest_bson_dump(
    spark: SparkSession, folder: str, output: str, schema: StructType = TELEMETRY_SCHEMA
) -> DataFrame:
    """Ingest a folder of dumps into ``reports``, sorted by record ID.

    Corrupt files are listed in ``quarantine``. ``timestamp_text`` is parsed and renamed to
    ``event_time``. No gap filling or deduplication is applied.
    """
    documents, corrupt_files = read_dumps(spark, folder, schema=schema)
    parsed = documents.withColumn(
        "timestamp_text", parse_timestamp_utc("timestamp_text")
    )
    reports = rename_columns(parsed, {"timestamp_text": "event_time"}).drop(
        "modified_at"
    )
    ordered = sort_by_record_id(
        drop_envelope(reports, DUMP_ENVELOPE), ["file_name", "doc_index"]
    )
    return publish_all(output, reports=ordered, quarantine=corrupt_files)[0]
