"""Optimizer barriers that keep expensive expressions from being evaluated repeatedly per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse ``expr`` without recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression into it. It does
    not push one below a generator, even a generator that emits exactly one row.
    """
    return F.explode(F.array(expr))
