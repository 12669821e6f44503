"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermofleet.functions.names import quoted
from thermofleet.schema import TABLE_SCHEMAS, TELEMETRY_SCHEMA
from thermofleet.sources.json_documents import parse_report_lines


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, the only value that the operators treat as missing."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def scan_telemetry(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: StructType | None = TELEMETRY_SCHEMA,
) -> DataFrame:
    """Read sparse reports from a format such as Parquet or JSON Lines into one wide table.

    Columns missing from a file are null. JSON lines may be report store documents or exported
    records. Pass ``schema=None`` to infer the schema and column names from the files.
    """
    if format == "json" and schema is not None:
        return nan_to_null(parse_report_lines(spark.read.text(path), schema))
    return nan_to_null(spark.read.load(path, format=format, schema=schema))


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return nan_to_null(
        spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            table_path(data_dir, table_name)
        )
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables from ``data_dir``."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw telemetry reports from ``data_dir``."""
    return scan_telemetry(spark, table_path(data_dir, "telemetry"))


def check_schema(df: DataFrame, expected_schema: StructType = TELEMETRY_SCHEMA) -> None:
    """Raise ``ValueError`` listing every expected column that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            "The input does not match the declared schema: " + "; ".join(mismatches)
        )
