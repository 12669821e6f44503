"""Broadcast hints for tables that are known to be small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table with at most ``BROADCAST_ROWS`` rows.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions. Pass
    the row count, or an upper bound, as ``rows`` to avoid a ``count()``.
    """
    return F.broadcast(table) if is_broadcastable(table, rows) else table


def is_broadcastable(table: DataFrame, rows: int | None = None) -> bool:
    """Check whether a narrow, materialized table is small enough to broadcast."""
    return (table.count() if rows is None else rows) <= BROADCAST_ROWS
