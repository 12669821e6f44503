"""Sliding window aggregation that shuffles rows before exploding them into windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS_PER_BLOCK = 1024
_COPIES_PER_TASK = 1_000_000


def sliding_window_aggregates(
    steps: DataFrame,
    keys: Sequence[str],
    length: int,
    aggregates: Sequence[Column],
    max_rows: int,
) -> DataFrame:
    """Aggregate rows with a ``step`` number per key and sliding window of ``length`` steps.

    Each window is identified by its ``last_step``. Windows are partitioned by time block, and the
    partition count scales with ``max_rows``, an upper bound on the row count, to limit task size.
    """
    parallelism = steps.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (
        max_rows * length // (_COPIES_PER_TASK * parallelism) + 1
    )
    first_window = F.col("step")
    last_window = F.col("step") + (length - 1)
    blocks = F.sequence(
        F.floor(first_window / _STEPS_PER_BLOCK),
        F.floor(last_window / _STEPS_PER_BLOCK),
    )
    block_start = F.col("_block") * _STEPS_PER_BLOCK
    windows = F.sequence(
        F.greatest(first_window, block_start),
        F.least(last_window, block_start + (_STEPS_PER_BLOCK - 1)),
    )
    return (
        steps.withColumn("_block", F.explode(blocks))
        .repartition(num_partitions, *keys, "_block")
        .withColumn("last_step", F.explode(windows))
        .groupBy(*keys, "_block", "last_step")
        .agg(*aggregates)
        .drop("_block")
    )
