"""Read registry files: JSON objects that list modules with their locations and owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.functions.names import quoted
from thermofleet.plans.workspace import materialize
from thermofleet.schema import DEVICES_SCHEMA, REGISTRY_ARRAY, REGISTRY_FIELDS
from thermofleet.sources.files import read_files
from thermofleet.sources.json_documents import with_document, with_typed_fields


def read_registry(
    spark: SparkSession, registry_dir: str, array_field: str = REGISTRY_ARRAY
) -> tuple[DataFrame, DataFrame]:
    """Flatten all registry files under a directory and return the entries and the rejected files.

    Entries are the objects in ``array_field``. They have ``file_name``, ``modified_at``,
    ``entry_index`` and the registry columns; rejected files have ``file_name`` and
    ``reason``.
    """
    text = F.try_validate_utf8(F.col("content").cast("string"))
    files_df = read_files(spark, registry_dir).select(
        "file_name", "modified_at", text.alias("text")
    )
    document_schema = f"struct<{quoted(array_field)}: array<variant>>"
    entry_array = F.col("document").try_cast(document_schema)[array_field]
    reject_reason = F.when(F.isnull("document"), "not_json").when(
        F.isnull("entries"), "no_entry_array"
    )
    file_cols = ["file_name", "modified_at"]
    exploded_df = (
        with_document(files_df, "text")
        .withColumn("entries", entry_array)
        .withColumn("reason", reject_reason)
        .select(
            *file_cols,
            "reason",
            F.posexplode_outer("entries").alias("entry_index", "document"),
        )
    )
    parsed_df = materialize(
        with_typed_fields(exploded_df, DEVICES_SCHEMA, REGISTRY_FIELDS).drop("document")
    )
    entries_df = parsed_df.filter("is_object").select(
        *file_cols, "entry_index", *DEVICES_SCHEMA.names
    )
    return entries_df, parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "reason"
    )
