"""Per-unit signal baselines computed with iterative sigma clipping."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.operators.distributions import signal_value_counts
from thermofleet.operators.filters import main_units
from thermofleet.operators.reshape import unpivot_readings
from thermofleet.plans.broadcasts import broadcast_if_small
from thermofleet.plans.skew import SIZE_COLUMN, group_sizes, long_group_limit
from thermofleet.plans.workspace import materialize
from thermofleet.schema import MODULE_KEYS, TEMPERATURES

_GROUP_KEYS = ["mac_address", "signal_name"]
_RESULT_SCHEMA = (
    "mac_address string, signal_name string, kept long, removed long,"
    " mean double, stddev double, min_value double, max_value double"
)


def clipped_baselines(
    reports: DataFrame, signals: Sequence[str] = TEMPERATURES, deviations: float = 3.0
) -> DataFrame:
    """Compute sigma-clipped statistics per main unit and signal.

    Clipping operates on value counts. A group with few distinct values runs all its iterations in
    a single task; a high-cardinality group uses one Spark aggregation per iteration.
    """
    values = unpivot_readings(main_units(reports), MODULE_KEYS, signals)
    histogram = materialize(signal_value_counts(values, "signal_value", _GROUP_KEYS))
    sizes = group_sizes(histogram, _GROUP_KEYS)
    size_threshold = long_group_limit(sizes)
    if size_threshold is None:
        return _clip_short_groups(histogram, deviations)

    long_groups = broadcast_if_small(
        materialize(sizes.filter(F.col(SIZE_COLUMN) > size_threshold))
    )
    short_group_stats = _clip_short_groups(
        histogram.join(long_groups, _GROUP_KEYS, "left_anti"), deviations
    )
    long_group_histogram = materialize(
        histogram.join(long_groups, _GROUP_KEYS, "left_semi")
    )
    return short_group_stats.unionByName(
        _clip_long_groups(long_group_histogram, deviations)
    )


def _clip_short_groups(histogram: DataFrame, deviations: float) -> DataFrame:
    counts = F.collect_list(F.struct(F.col("signal_value").cast("double"), "n")).alias(
        "counts"
    )
    return (
        histogram.groupBy(*_GROUP_KEYS)
        .agg(counts)
        .mapInArrow(partial(_sigma_clip_batches, deviations), _RESULT_SCHEMA)
    )


def _sigma_clip_batches(
    deviations: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply sigma clipping, vectorised across all groups in each Arrow batch."""
    for batch in batches:
        lengths = batch["counts"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        values, counts = (
            field.to_numpy() for field in batch["counts"].flatten().flatten()
        )
        weights = counts.copy()
        with np.errstate(all="ignore"):
            while True:
                n_inliers = np.add.reduceat(weights, offsets)
                low = np.minimum.reduceat(
                    np.where(weights > 0, values, np.inf), offsets
                )
                high = np.maximum.reduceat(
                    np.where(weights > 0, values, -np.inf), offsets
                )
                mean = np.where(
                    low == high,
                    low,
                    np.add.reduceat(weights * values, offsets) / n_inliers,
                )
                distance = np.where(
                    weights > 0, np.abs(values - mean.repeat(lengths)), 0
                )
                stddev = np.sqrt(
                    np.add.reduceat(weights * distance**2, offsets) / (n_inliers - 1)
                )
                is_outlier = distance > deviations * stddev.repeat(lengths)
                if not is_outlier.any():
                    break
                weights[is_outlier] = 0
        yield pa.record_batch(
            {key: batch[key] for key in _GROUP_KEYS}
            | {
                "kept": n_inliers,
                "removed": np.add.reduceat(counts, offsets) - n_inliers,
                "mean": mean,
            }
            | {
                "stddev": pa.array(stddev, mask=n_inliers < 2),
                "min_value": low,
                "max_value": high,
            }
        )


def _clip_long_groups(histogram: DataFrame, deviations: float) -> DataFrame:
    """Apply distributed sigma clipping, tightening each group's bounds until convergence."""
    value = F.col("signal_value")
    n = F.col("n")
    max_distance = deviations * F.col("stddev")
    mean = F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
        F.sum(n * value) / F.sum(n)
    )
    bounds = histogram.groupBy(*_GROUP_KEYS).agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum(n).alias("total"),
    )
    maybe_broadcast = partial(broadcast_if_small, rows=bounds.count())
    while True:
        inliers = histogram.join(maybe_broadcast(bounds), _GROUP_KEYS).filter(
            "signal_value BETWEEN low AND high"
        )
        means = inliers.groupBy(*_GROUP_KEYS).agg(mean.alias("mean"))
        sum_of_squares = F.sum(n * F.pow(value - F.col("mean"), 2))
        stats = materialize(
            inliers.join(maybe_broadcast(means), _GROUP_KEYS)
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.sum(n).alias("kept"),
                (F.max("total") - F.sum(n)).alias("removed"),
                F.max("mean").alias("mean"),
                F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("stddev"),
                F.min(value).cast("double").alias("min_value"),
                F.max(value).cast("double").alias("max_value"),
            )
        )
        next_bounds = stats.withColumns(
            {
                "low": F.greatest(
                    "min_value", F.nanvl(F.col("mean") - max_distance, F.lit(None))
                ),
                "high": F.least("max_value", F.col("mean") + max_distance),
                "total": F.col("kept") + F.col("removed"),
            }
        )
        if next_bounds.filter("low > min_value OR high < max_value").isEmpty():
            return stats
        bounds = next_bounds.select(*_GROUP_KEYS, "low", "high", "total")
