"""Publish complete job results. A rerun overwrites the output atomically."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermofleet.plans.concurrency import run_concurrently
from thermofleet.sources.stored_table import read_layers
from thermofleet.sources.tables import nan_to_null
from thermofleet.sources.versions import VersionLog

# Write null fields explicitly and keep microsecond precision in timestamps.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
    check: Callable[[DataFrame], None] | None = None,
    sort_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write a DataFrame as the new version of an output and return it read back from storage.

    With ``sort_by``, files are range-partitioned and sorted by those columns.
    ``check`` validates the written rows before the commit. If it raises, the old version remains.
    ``compression`` overrides the format's default codec.
    """
    spark = df.sparkSession
    log = VersionLog(spark, path)
    folder = log.new_folder()
    if sort_by:
        sort_cols = [*partition_by, *sort_by]
        df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    elif partition_by:
        # Coalesce small partitions into fewer files and split large ones across tasks.
        df = df.hint("rebalance", *partition_by)
    options = _JSON_OPTIONS if format == "json" else {}
    if compression:
        options = options | {"compression": compression}
    df.write.save(log.locate(folder), format, partitionBy=list(partition_by), **options)

    written_df = spark.read.load(log.locate(folder), format, df.schema).select(
        *df.columns
    )
    if check:
        check(written_df)
    log.commit({"folders": [folder], "format": format, "schema": df.schema.jsonValue()})
    return written_df


def publish_all(output: str, **dfs: DataFrame) -> list[DataFrame]:
    """Publish DataFrames concurrently, each to the ``output`` subdirectory named by its keyword."""
    spark = next(iter(dfs.values())).sparkSession
    tasks = (partial(publish, df, f"{output}/{name}") for name, df in dfs.items())
    return run_concurrently(spark, *tasks)


def export_records(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Publish a DataFrame as JSON Lines with every field present in every record.

    Sparse records end up as mostly keys and nulls, so use a ``compression`` codec such as gzip.
    """
    return publish(nan_to_null(df), path, format="json", compression=compression)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published output or stored table."""
    log = VersionLog(spark, path)
    if "layers" in log.current_entry():
        return read_layers(spark, log)
    folders = log.current_folders()
    schema = StructType.fromJson(log.current["schema"])
    return spark.read.load(folders, log.current["format"], schema).select(*schema.names)


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's input from either another job's versioned output or plain Parquet."""
    is_versioned = VersionLog(spark, path).current is not None
    return nan_to_null(
        read_output(spark, path) if is_versioned else spark.read.parquet(path)
    )
