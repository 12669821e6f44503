"""Idempotent, order-independent upserts into a stored copy of a base table.

Each row is stored with its *version* and is never overwritten by a lower version.
``merge_action`` describes the row relative to the base: ``kept``, ``replaced`` or ``inserted``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.plans.workspace import materialize
from thermofleet.sources.stored_table import StoredTable

VERSION = "version"

# Source precedence: backups only add rows missing from the base; corrections override the base.
BACKUP, BASE, CORRECTION = range(3)


def version(
    rank: int, time: str = "NULL", name: str = "NULL", number: str = "NULL"
) -> Column:
    """Build a version struct ordered by source rank, then submission time and position.

    ``time``, ``name`` and ``number`` are SQL expressions.
    """
    fields = (
        f"timestamp({time}) AS time, string({name}) AS name, bigint({number}) AS number"
    )
    return F.expr(f"struct({rank} AS rank, {fields})").alias(VERSION)


def merge_base(table: StoredTable, rows: DataFrame) -> None:
    """Initialize the table from the base rows, or upsert new and changed ones if it exists."""
    rows = rows.select("*", version(BASE))
    if table.exists():
        table.put(_select_rows_to_upsert(rows, table.read(), table.keys))
    else:
        table.put(rows.withColumn("merge_action", F.lit("kept")))


def upsert_changes(table: StoredTable, rows: DataFrame) -> DataFrame:
    """Upsert rows that are new or supersede the stored ones, and return the updated table.

    ``rows`` must be versioned and contain at most one row per key.
    """
    if table.exists():
        rows = materialize(rows)
        table.put(_select_rows_to_upsert(rows, table.matching(rows), table.keys))
    else:
        table.put(rows.withColumn("merge_action", F.lit("inserted")))
    return table.read().drop(VERSION)


def _select_rows_to_upsert(
    rows: DataFrame, target: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows to write for keys that are new or whose content or merge action changes."""
    content = F.struct(*rows.columns)
    joined = rows.select(*keys, content.alias("new")).join(
        target.select(*keys, content.alias("old"), F.col("merge_action").alias("was")),
        keys,
        "left",
    )
    upsert_condition = f"old IS NULL OR (new.{VERSION} >= old.{VERSION} AND new != old)"
    action_sql = f"""CASE WHEN winner.{VERSION}.rank = {BASE} THEN 'kept'
        WHEN new.{VERSION}.rank = {BASE} OR was != 'inserted' THEN 'replaced' ELSE 'inserted' END"""
    return (
        joined.withColumn("wins", F.expr(upsert_condition))
        .withColumn("winner", F.expr("IF(wins, new, old)"))
        .withColumn("merge_action", F.expr(action_sql))
        .filter("wins OR merge_action != was")
        .select("winner.*", "merge_action")
    )
