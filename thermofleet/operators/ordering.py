"""Sorting, numbering and ranking rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.operators.columns import with_event_time
from thermofleet.operators.filters import drop_missing_series_keys, timed
from thermofleet.plans.ordered import (
    OrderedGroups,
    build_ordered_groups,
    group_aggregate,
    running_aggregate,
)
from thermofleet.plans.skew import group_sizes
from thermofleet.plans.workspace import materialize
from thermofleet.schema import SERIES_KEYS, TIME_ORDER


def timeline(
    reports: DataFrame, keys: Sequence[str], *columns: Column | str
) -> OrderedGroups:
    """Group reports that have a valid timestamp by ``keys``, in time order.

    Only the keys, the sort columns and ``columns`` are selected.
    """
    rows = timed(reports).select(*keys, *TIME_ORDER, *columns)
    return build_ordered_groups(
        rows, keys, TIME_ORDER, sizes=group_sizes(reports, keys)
    )


def sort_by_record_id(df: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Sort into storage order. ``tie_breakers`` lets Spark split a skewed id across tasks."""
    return df.orderBy("record_id", *tie_breakers)


def limit_history(reports: DataFrame, n: int | None = None) -> DataFrame:
    """Keep each series' earliest ``n`` reports, or all if ``n`` is None.

    Adds ``seq``, the row number in time order, and ``series_reports``, the count before the limit.
    """
    reports = drop_missing_series_keys(reports)
    numbered = build_ordered_groups(
        with_event_time(reports), SERIES_KEYS, TIME_ORDER
    ).with_totals(
        {
            "seq": running_aggregate("sum", "1"),
            "series_reports": group_aggregate("sum", "1"),
        }
    )
    limited = numbered if n is None else numbered.filter(F.col("seq") <= n)
    return limited.select(*reports.columns, "seq", "series_reports")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark keeps only ``n`` rows per group in each task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def rank_counts(
    df: DataFrame, count_col: str, name_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``count_rank``, each row's rank within its group by descending count, then by name."""
    rows = materialize(df.withColumn("_falling", -F.col(count_col)))
    ranked = build_ordered_groups(rows, by, ["_falling", name_col]).with_totals(
        {"count_rank": running_aggregate("sum", "1")}
    )
    return ranked.select(*df.columns, F.col("count_rank").cast("int"))
