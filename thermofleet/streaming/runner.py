"""Streaming sources and checkpointed writers for restarts without data loss or duplicates."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from thermofleet.plans.workspace import releasing_tables
from thermofleet.schema import TELEMETRY_SCHEMA
from thermofleet.sources.tables import nan_to_null

_MAX_ROWS_PER_FILE = 25_000


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = TELEMETRY_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``input_dir``."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    reader = spark.readStream.schema(schema).options(**options)
    return nan_to_null(reader.parquet(str(input_dir)))


def replay(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    staging_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a Parquet table as a stream of micro-batches to backfill a new job.

    The table's files are streamed in place. If there are fewer than ``num_batches``, the table is
    first split into smaller files in ``staging_dir``.
    """
    input_dir = table_path
    num_files = _count_files(spark, table_path)
    if num_files < num_batches:
        df = spark.read.schema(schema).parquet(table_path)
        rows_per_file = min(math.ceil(df.count() / num_batches), _MAX_ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
        input_dir = staging_dir
        num_files = _count_files(spark, staging_dir)
    return read_inbox(spark, input_dir, schema, math.ceil(num_files / num_batches))


def _count_files(spark: SparkSession, path: str) -> int:
    return spark.read.format("binaryFile").load(path).count()


def for_each_batch(
    stream: DataFrame,
    output: str,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a checkpointed writer that calls ``batch_fn`` with each micro-batch and its ID.

    After a restart, Spark may replay the last batch with the same ID and rows. Intermediate
    tables are dropped at the end of each batch.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_tables(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(
        process_batch_with_cleanup
    )
    return writer.option("checkpointLocation", f"{output}/progress")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()
