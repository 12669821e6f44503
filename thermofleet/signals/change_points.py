"""Change point detection on each unit's daily signal medians."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import utc_day
from thermofleet.operators.distributions import signal_summary
from thermofleet.operators.filters import main_units, timed, filter_any_not_null


def signal_change_points(
    reports: DataFrame, signal: str = "uphtrtmp", segment_penalty: float = 50.0
) -> DataFrame:
    """Find the minimum-cost piecewise-constant segmentation of each main unit's daily medians.

    The cost is the sum of squared deviations from the segment means, plus a penalty per segment.
    Readings are aggregated to one row per unit and day before being collected per unit.
    """
    readings = timed(filter_any_not_null(main_units(reports), [signal]))
    readings_with_day = readings.withColumn("event_day", utc_day("event_time"))
    daily_stats = signal_summary(
        readings_with_day, signal, ["mac_address", "event_day"]
    )
    day_struct = F.struct("event_day", F.col("median").alias("daily_median"))

    @F.pandas_udf("array<array<int>>")
    def find_segments_udf(medians: pd.Series) -> pd.Series:
        segments_by_unit = {}
        for _, group in medians.groupby(medians.map(len)):
            segments_by_unit |= zip(
                group.index,
                find_optimal_segments(np.stack(group.tolist()), segment_penalty),
            )
        return pd.Series(
            [segments_by_unit[unit] for unit in medians.index], dtype=object
        )

    start = F.col("segment")[0]
    end = F.col("segment")[1]
    segment_sum = F.aggregate(
        "days.daily_median", F.lit(0.0), lambda acc, median: acc + median
    )
    return (
        daily_stats.groupBy("mac_address")
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .withColumn("segment", F.explode(find_segments_udf("days.daily_median")))
        .withColumn("days", F.slice("days", start + 1, end - start))
        .withColumns(
            {
                "segment_start": F.col("days")[0]["event_day"],
                "segment_mean": segment_sum / F.size("days"),
            }
        )
        .select("mac_address", F.inline("days"), "segment_start", "segment_mean")
    )


def find_optimal_segments(values: np.ndarray, penalty: float) -> list[list[list[int]]]:
    """Return each row's ``[start, end)`` segments by optimal partitioning (Jackson et al., 2005).

    The dynamic programming loop iterates over days and is vectorised across rows.
    """
    centred = np.pad(
        values - np.median(values, axis=1, keepdims=True), ((0, 0), (1, 0))
    )
    prefix_sums = centred.cumsum(axis=1)
    prefix_sq_sums = (centred**2).cumsum(axis=1)
    cost = np.zeros(prefix_sums.shape)
    last_start = np.zeros(prefix_sums.shape, dtype=int)
    for end in range(1, prefix_sums.shape[1]):
        sums, sq_sums = (
            prefix[:, [end]] - prefix[:, :end]
            for prefix in (prefix_sums, prefix_sq_sums)
        )
        candidates = cost[:, :end] + sq_sums - sums**2 / np.arange(end, 0, -1) + penalty
        last_start[:, end], cost[:, end] = candidates.argmin(axis=1), candidates.min(
            axis=1
        )
    return [_backtrack_segments(starts) for starts in last_start.tolist()]


def _backtrack_segments(last_start: list[int]) -> list[list[int]]:
    segments, end = [], len(last_start) - 1
    while end:
        segments.append([last_start[end], end])
        end = last_start[end]
    return segments[::-1]
