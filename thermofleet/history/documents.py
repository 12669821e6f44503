"""Load cleaned history directly from a JSON export of the report store."""

from pyspark.sql import Column, DataFrame, SparkSession

from thermofleet.operators.columns import drop_envelope
from thermofleet.operators.filters import filter_device
from thermofleet.operators.gapfill import clean_telemetry
from thermofleet.plans.workspace import materialize
from thermofleet.schema import QUERY_ENVELOPE
from thermofleet.sources.tables import scan_telemetry


def load_history_from_documents(
    spark: SparkSession, input_dir: str, where: Column | str | None = None
) -> DataFrame:
    """Load and clean JSON Lines documents, dropping all envelope columns except ``record_id``.

    ``where`` is a predicate on the report columns, applied before gap filling. By default, only
    documents for the main base address are kept.
    """
    reports = scan_telemetry(spark, input_dir, "json")
    selected = filter_device(reports) if where is None else reports.filter(where)
    envelope_columns = [column for column in QUERY_ENVELOPE if column != "record_id"]
    return clean_telemetry(materialize(drop_envelope(selected, envelope_columns)))
