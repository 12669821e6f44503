"""Aggregates over readings, which are structs of ``event_time``, ``record_id`` and ``value``.

Readings sort chronologically, so partial aggregates can be merged with ``max`` in any order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermofleet.functions.names import quoted


def last_reading(signal: str) -> Column:
    """Return a signal's latest non-null reading, aliased to the signal name."""
    quoted_signal = quoted(signal)
    reading_sql = f"struct(event_time, record_id, {quoted_signal} AS value)"
    return F.expr(
        f"max(IF(isnull({quoted_signal}), NULL, {reading_sql})) AS {quoted_signal}"
    )
