"""Strict parsing of JSON documents into typed columns.

Spark's JSON reader coerces numbers to strings and ignores trailing content. Parsing to a variant
preserves each value's JSON type, so a type mismatch nulls only the affected field.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from thermofleet.functions.names import quoted
from thermofleet.plans.barriers import pushdown_barrier
from thermofleet.schema import DOCUMENT_FIELDS, TELEMETRY_SCHEMA
from thermofleet.sources.json_second_reading import read_as_variants

# The variant types accepted for each column type. Objects and arrays never cast to a number.
_TYPE_PREDICATES = {
    "string": "= 'STRING'",
    "int": "= 'BIGINT'",
    "double": "NOT IN ('STRING', 'BOOLEAN')",
}


def with_document(df: DataFrame, json_col: str) -> DataFrame:
    """Add a ``document`` variant column, null unless ``json_col`` holds exactly one JSON value.

    For duplicate object keys, the last value is kept. Only strings that Spark's parser rejects
    are sent to the Python fallback parser.
    """
    # Spark's parser stops after the first value. To detect trailing content, wrap the input in an
    # array and check that a sentinel comes next. The input cannot forge it, as it is its own hash.
    sentinel = F.xxhash64(json_col)
    wrapped = F.concat(
        F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_fully_parsed = F.try_variant_get("_wrapped", "$[1]", "long") == sentinel
    fallback_udf = F.arrow_udf(read_as_variants, VariantType())
    rejected_json = F.when(F.col("_wrapped").isNull(), F.col(json_col).cast("binary"))
    document = F.when(is_fully_parsed, F.variant_get("_wrapped", "$[0]", "variant"))
    return (
        df.withColumn("_wrapped", pushdown_barrier(F.try_parse_json(wrapped)))
        .withColumn("document", document.otherwise(fallback_udf(rejected_json)))
        .drop("_wrapped")
    )


def parse_report_lines(
    lines_df: DataFrame, schema: StructType = TELEMETRY_SCHEMA
) -> DataFrame:
    """Parse each JSON line in ``value`` into a report. A malformed line yields a row of nulls.

    Field names follow the report store. A line is treated as an exported record, whose field names
    match the columns, only if it has ``record_id`` or ``timestamp_text`` and no ``_id``.
    """
    field_mapping = {
        name: DOCUMENT_FIELDS.get(name, name.upper()) for name in schema.names
    }
    documents_df = with_document(lines_df.filter(F.col("value").rlike(r"\S")), "value")
    lacks_id = F.try_variant_get("document", "$._id", "variant").isNull()
    is_exported = lacks_id & F.col("value").rlike(r'"(record_id|timestamp_text)"\s*:')
    exported_record = pushdown_barrier(
        F.when(is_exported, F.from_json("value", schema))
    )
    typed_df = with_typed_fields(
        documents_df.withColumn("_exported", exported_record), schema, field_mapping
    )
    quoted_cols = map(quoted, schema.names)
    return typed_df.selectExpr(
        *(f"IF(isnull(_exported), {c}, _exported.{c}) AS {c}" for c in quoted_cols)
    )


def with_typed_fields(
    df: DataFrame,
    schema: StructType = TELEMETRY_SCHEMA,
    field_mapping: Mapping[str, str] = DOCUMENT_FIELDS,
    document_col: str = "document",
) -> DataFrame:
    """Extract the columns of ``schema`` from a variant column and add an ``is_object`` flag."""
    variant_schema = StructType(
        [StructField(field_mapping[name], VariantType()) for name in schema.names]
    )
    columns = {"is_object": F.col("_fields").isNotNull()}
    for field in schema:
        value = f"_fields.{quoted(field_mapping[field.name])}"
        dtype = field.dataType.simpleString()
        cast_sql = f"IF(schema_of_variant({value}) {_TYPE_PREDICATES[dtype]}, try_cast({value} AS {dtype}), NULL)"
        columns[field.name] = F.expr(cast_sql)
    fields_df = df.withColumn(
        "_fields", pushdown_barrier(F.col(document_col).try_cast(variant_schema))
    )
    return fields_df.withColumns(columns).drop("_fields")


def value_kind(value: Column) -> Column:
    """Return the JSON type of a variant: text, number, boolean, null, object or array."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "text")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )
