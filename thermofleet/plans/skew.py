"""Detect skewed groups that are too large for one task and split them into slices.

A single module can send a third of all reports. Operators that would process such a group in one
task first count the rows per key. If no group is skewed they use the standard plan; otherwise only
the skewed groups are split, each into a number of slices proportional to its size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.names import quoted
from thermofleet.plans.broadcasts import broadcast_if_small
from thermofleet.plans.workspace import materialize

LONG_GROUP_SETTING = "spark.thermofleet.longGroupRows"

# A group is skewed if it exceeds the average rows per core, clamped to these bounds.
_MIN_GROUP_LIMIT = 50_000
_MAX_GROUP_LIMIT = 2_000_000
_SLICES_PER_LIMIT = 8

# Maximum number of cells (rows times columns) that one task should sort.
_MAX_CELLS_PER_TASK = 25_000_000

_SAMPLES_PER_SLICE = 16
_SEARCH_FAN_OUT = 32

SLICE_COLUMN = "_slice"
SIZE_COLUMN = "_size"


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per key, reading only the key columns."""
    return df.groupBy(*keys).agg(F.count("*").alias(SIZE_COLUMN))


def max_rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows one task should sort, which is lower for wider schemas."""
    return min(_MAX_CELLS_PER_TASK // len(df.columns), _MAX_GROUP_LIMIT)


def long_group_limit(sizes_df: DataFrame) -> int | None:
    """Return the row count above which a group is skewed, or None if no group exceeds it."""
    return row_count_and_limit(sizes_df, _MAX_GROUP_LIMIT)[1]


def row_count_and_limit(sizes_df: DataFrame, max_limit: int) -> tuple[int, int | None]:
    """Return the total row count and :func:`long_group_limit`, capped at ``max_limit`` by default."""
    spark = sizes_df.sparkSession
    total_rows, max_group_size = sizes_df.agg(
        F.sum(SIZE_COLUMN), F.max(SIZE_COLUMN)
    ).first()
    if not total_rows:
        return 0, None
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    configured_limit = spark.conf.get(LONG_GROUP_SETTING, None)
    limit = int(
        configured_limit or min(max(rows_per_core, _MIN_GROUP_LIMIT), max_limit)
    )
    return total_rows, limit if max_group_size > limit else None


def rows_per_slice(limit: int) -> int:
    """Return the target row count for each slice of a skewed group."""
    return max(limit // _SLICES_PER_LIMIT, 1)


def assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> tuple[DataFrame, int]:
    """Add ``SLICE_COLUMN``: an index that follows the sort order in skewed groups, otherwise null.

    Also returns the number of slices. Rows are assigned by searching a shallow tree of ranges, with
    one join and a few comparisons per level. Small levels are broadcast. Larger ones have many
    distinct join keys, so their shuffle is balanced.
    """
    boundaries_df = materialize(_sample_slice_boundaries(df, keys, order_by, limit))
    num_slices, num_groups, max_slice_index = boundaries_df.agg(
        F.count("*"), F.count_if(F.col("_number") == 0), F.max("_number")
    ).first()

    span = 1
    while num_slices and span * _SEARCH_FAN_OUT <= max_slice_index:
        span *= _SEARCH_FAN_OUT
    # The search starts at 0. Without keys it must not be a literal, or the join has no key to hash.
    root = F.lit(0) if keys else F.hash(order_by[-1]) % 1
    sliced_df = df.withColumns({SLICE_COLUMN: root, "_place": F.struct(*order_by)})
    while span:
        sliced_df = _refine_slices(
            sliced_df,
            boundaries_df,
            keys,
            span,
            most_ranges=num_slices // span + num_groups,
        )
        span //= _SEARCH_FAN_OUT
    return sliced_df.drop("_place"), num_slices


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the lower bound of each slice of each skewed group; the first slice has none.

    Bounds are evenly spaced rows from a sample of ``_SAMPLES_PER_SLICE`` rows per slice. Sampling
    affects only the partitioning, never the results. Rows are sampled by a hash of the last sort
    column, so the other sort columns are computed only for the sample.
    """
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice(limit))
    fraction = stride / rows_per_slice(limit)
    sample_df = df.filter(
        F.xxhash64(*keys[:1], order_by[-1]) / 2.0**64 + 0.5 <= fraction
    )
    window = Window.partitionBy(*keys)
    ranked_df = sample_df.select(
        *keys, F.struct(*order_by).alias("_place")
    ).withColumns(
        {
            "_rank": F.row_number().over(window.orderBy("_place")) - 1,
            "_sampled": F.count("*").over(window),
        }
    )
    rank = F.col("_rank")
    is_likely_skewed = F.col("_sampled") > limit * fraction / 2
    return ranked_df.filter(is_likely_skewed & (rank % stride == 0)).select(
        *keys,
        (rank / stride).cast("int").alias("_number"),
        F.when(rank > 0, F.col("_place")).alias("_from"),
    )


def _refine_slices(
    sliced_df: DataFrame,
    boundaries_df: DataFrame,
    keys: Sequence[str],
    span: int,
    most_ranges: int,
) -> DataFrame:
    """Set each row's ``SLICE_COLUMN`` to the start of its range of ``span`` consecutive slices."""
    window = Window.partitionBy(*keys).orderBy("_number")
    ranges_df = (
        boundaries_df.filter(f"_number % {span} = 0")
        .withColumn("_to", F.lead("_from").over(window))
        .withColumnsRenamed({key: f"_cut_{index}" for index, key in enumerate(keys)})
    )
    join_conditions = [
        *(f"{quoted(key)} <=> _cut_{index}" for index, key in enumerate(keys)),
        f"{SLICE_COLUMN} = _number - _number % {span * _SEARCH_FAN_OUT}",
        "coalesce(_from <= _place, true)",
        "coalesce(_place < _to, true)",
    ]
    ranges_df = broadcast_if_small(ranges_df, most_ranges)
    joined_df = sliced_df.join(ranges_df, F.expr(" AND ".join(join_conditions)), "left")
    return joined_df.withColumn(SLICE_COLUMN, F.col("_number")).drop(*ranges_df.columns)
