"""Feature engineering helpers for sensor readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range of a working probe, in °F; open or shorted probes read far outside it.
_VALID_TEMPERATURE_RANGE = (-20.0, 280.0)


def null_if_implausible(column: str) -> Column:
    """Replace out-of-range temperatures, which indicate a faulty probe, with null."""
    return F.when(F.col(column).between(*_VALID_TEMPERATURE_RANGE), F.col(column))


def is_compressor_running() -> Column:
    """Infer whether the compressor is running from its relay, falling back to the valve and fan."""
    return F.coalesce(
        F.col("comp_rly") != 0, F.col("exactual") > 0, F.col("fan_ctrl") != 0
    )


def as_feature(value: Column) -> Column:
    """Cast a numeric or boolean column to double, filling nulls with 0."""
    return F.coalesce(value.cast("double"), F.lit(0.0))
