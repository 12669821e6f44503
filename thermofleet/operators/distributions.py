"""Exact distribution statistics for groups of any size.

Values are aggregated into a histogram, and quantiles are computed from its cumulative counts.
Unlike with Spark's built-in ``percentile``, no task holds all of a group's values in memory.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.plans.joins import null_safe_join, salted_join
from thermofleet.plans.ordered import (
    build_ordered_groups,
    group_aggregate,
    running_aggregate,
)
from thermofleet.plans.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Densities below this are rounding noise from the kernel's far tail.
_MIN_DENSITY = 1e-12


def signal_value_counts(
    df: DataFrame, signal: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value of a signal per group, returning ``signal_value`` and ``n``."""
    non_null_df = df.filter(F.col(signal).isNotNull())
    return non_null_df.groupBy(*by, F.col(signal).alias("signal_value")).agg(
        F.count("*").alias("n")
    )


def with_share(counts: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``share``, each row's fraction of its group's total count."""
    totals = counts.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    if not by:
        return counts.withColumn("share", F.try_divide(count_col, totals.scalar()))
    joined = null_safe_join(counts, totals, by)
    return joined.withColumn("share", F.try_divide(count_col, "_total")).drop("_total")


def with_cumulative_counts(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the running sum of the counts ``n`` per group, ordered by ``signal_value``.

    Adds ``n_so_far``, the count at or below each value, and the group's ``n_total`` and ``mean``.
    The histogram is read more than once, so materialize it if it is expensive to compute.
    """
    aggregates = {
        "n_so_far": running_aggregate("sum", "n"),
        "n_total": group_aggregate("sum", "n"),
        "mean": group_aggregate("sum", "n * double(signal_value)"),
    }
    cumulative_df = build_ordered_groups(histogram, by, ["signal_value"]).with_totals(
        aggregates
    )
    return cumulative_df.withColumn("mean", F.try_divide("mean", "n_total"))


def quantiles(points: Mapping[str, float]) -> list[Column]:
    """Build quantile aggregates over the output of :func:`with_cumulative_counts`.

    Each quantile is linearly interpolated at rank p(n - 1).
    """
    columns = []
    for name, p in points.items():
        rank = f"{p}D * (n_total - 1)"
        lower = f"min(IF(n_so_far > floor({rank}), double(signal_value), NULL))"
        upper = f"min(IF(n_so_far > ceil({rank}), double(signal_value), NULL))"
        fraction = f"max({rank} - floor({rank}))"
        columns.append(
            F.expr(f"{lower} + ({upper} - {lower}) * {fraction}").alias(name)
        )
    return columns


def summarize_histogram(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`signal_summary` statistics from the output of :func:`signal_value_counts`."""
    value = F.col("signal_value").cast("double")
    n = F.col("n")
    is_constant = F.min(value) == F.max(value)
    sum_of_squares = F.when(is_constant, 0.0).otherwise(
        F.sum(n * F.pow(value - F.col("mean"), 2))
    )
    return (
        with_cumulative_counts(histogram, by)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum(n), F.lit(0)).alias("n"),
            F.min(value).alias("min_value"),
            *quantiles(QUARTILES),
            F.max(value).alias("max_value"),
            F.when(is_constant, F.min(value)).otherwise(F.max("mean")).alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("stddev"),
        )
    )


def signal_summary(
    df: DataFrame, signal: str, by: Sequence[str] = (), rank_error: float = 0.0
) -> DataFrame:
    """Compute summary statistics of a signal's non-null values per group.

    Returns ``n``, ``min_value``, ``q1``, ``median``, ``q3``, ``max_value``, ``mean`` and the
    sample ``stddev``. A non-zero ``rank_error`` uses approximate quartiles in a single aggregation.
    """
    if not rank_error:
        return summarize_histogram(materialize(signal_value_counts(df, signal, by)), by)
    value = F.col(signal).cast("double")
    estimates = F.percentile_approx(
        value, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        df.filter(value.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("stddev"),
        )
    )


def normal_density(distance: Column, stddev: Column | float) -> Column:
    """Return the density of a normal distribution at a given distance from its mean."""
    z = distance / stddev
    return F.exp(-0.5 * z * z) / (stddev * math.sqrt(2 * math.pi))


def signal_density(
    df: DataFrame, signal: str, by: Sequence[str] = (), points: int = 50
) -> DataFrame:
    """Compute a signal's kernel density estimate per group, for use in violin plots.

    Returns ``grid_index``, ``x`` and ``density``. The kernel is Gaussian with Silverman's
    rule-of-thumb bandwidth, and the grid extends two bandwidths beyond the minimum and maximum.
    Groups with fewer than two distinct values are omitted.
    """
    if points < 2:
        raise ValueError("A density curve needs at least two points")
    histogram = materialize(signal_value_counts(df, signal, by))
    grids = materialize(_density_grids(summarize_histogram(histogram, by), by, points))
    if by:
        values = salted_join(histogram, grids, by)
    else:
        values = histogram.withColumn("grid", grids.scalar()).filter("grid IS NOT NULL")

    x = F.col("grid.start") + F.col("grid_index") * F.col("grid.step")
    kernel = normal_density(x - F.col("signal_value"), F.col("grid.bandwidth"))
    density = F.sum(kernel * F.col("n") / F.col("grid.n"))
    return (
        values.withColumn(
            "grid_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
        )
        .groupBy(*by, "grid_index")
        .agg(
            F.max(x).alias("x"),
            F.when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density"),
        )
    )


def _density_grids(summary: DataFrame, by: Sequence[str], points: int) -> DataFrame:
    low = F.col("min_value")
    high = F.col("max_value")
    stddev = F.col("stddev")
    iqr = F.col("q3") - F.col("q1")
    scale = F.when(iqr > 0, F.least(stddev, iqr / 1.34)).otherwise(stddev)
    bandwidth = 0.9 * scale * F.pow("n", -0.2)
    grid = F.struct(
        (low - 2 * bandwidth).alias("start"),
        ((high - low + 4 * bandwidth) / (points - 1)).alias("step"),
        bandwidth.alias("bandwidth"),
        "n",
    )
    return summary.filter((low < high) & (bandwidth > 0)).select(
        *by, grid.alias("grid")
    )
