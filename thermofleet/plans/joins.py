"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.plans.broadcasts import broadcast_if_small, is_broadcastable
from thermofleet.plans.skew import (
    SIZE_COLUMN,
    group_sizes,
    long_group_limit,
    rows_per_slice,
)
from thermofleet.plans.workspace import materialize


def null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so that null keys match each other."""
    aliases = {key: f"_group_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join mostly distinct ``rows`` to a narrow, materialized table with a few rows per ``key``.

    A small table is broadcast; otherwise, skewed keys are salted. If the table already has the
    count of ``rows`` per key, pass that column as ``counted_in`` to avoid a shuffle. ``how`` is
    ``"inner"`` or ``"left"``. Null keys never match, and the join key is the first output column.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, how)
    sizes = (
        table.select(key, F.col(counted_in).alias(SIZE_COLUMN)) if counted_in else None
    )
    joined = salted_join(rows, table.filter(F.col(key).isNotNull()), [key], how, sizes)
    return joined.select(key, *joined.drop(key).columns)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join mostly distinct ``rows`` to a DataFrame with a few rows per key, salting skewed keys.

    Each skewed key gets a number of salt buckets proportional to its row count, and only its
    matching rows in ``lookup_df`` are replicated. The salt is a hash of the ``spread_by`` columns,
    or of all columns by default. ``how`` is ``"inner"`` or ``"left"``. Pass the ``group_sizes`` of
    ``rows`` as ``sizes`` if they are cheaper to compute from another DataFrame.
    """
    sizes = group_sizes(rows, keys) if sizes is None else sizes
    skew_threshold = long_group_limit(sizes)
    if skew_threshold is None:
        return null_safe_join(rows, lookup_df, keys, how)

    skewed_keys = broadcast_if_small(
        materialize(sizes.filter(F.col(SIZE_COLUMN) > skew_threshold))
    )
    num_salts = F.coalesce(
        F.ceil(F.col(SIZE_COLUMN) / rows_per_slice(skew_threshold)), F.lit(1)
    )
    salted = null_safe_join(rows, skewed_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*(spread_by or rows.columns)), num_salts)
    )
    replicated = null_safe_join(lookup_df, skewed_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted.drop(SIZE_COLUMN), replicated.drop(SIZE_COLUMN), [*keys, "_salt"], how
    ).drop("_salt")
