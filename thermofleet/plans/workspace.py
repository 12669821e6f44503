"""Shared checkpoint directory for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from thermofleet.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_tables: ContextVar[list[str]] = ContextVar("passing_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    A single-machine session that names none gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="thermofleet-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, truncating its lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    path = new_run_dir(df.sparkSession, "stage")
    _temp_tables.get([]).append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary tables that ``materialize`` created within the context."""
    table_paths: list[str] = []
    token = _temp_tables.set(table_paths)
    try:
        yield
    finally:
        _temp_tables.reset(token)
        for path in table_paths:
            Storage(spark, path).remove_root()
