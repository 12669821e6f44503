"""Select, drop, rename and derive columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import parse_timestamp_utc
from thermofleet.schema import QUERY_ENVELOPE


def drop_envelope(df: DataFrame, fields: Sequence[str] = QUERY_ENVELOPE) -> DataFrame:
    """Drop a report's delivery and account metadata columns, if present."""
    return df.drop(*fields)


def select_signals(
    df: DataFrame, keys: Sequence[str], signals: Sequence[str]
) -> DataFrame:
    """Select the keys and then the signals, in the given order. Unknown columns raise an error."""
    return df.select(*dict.fromkeys([*keys, *signals]))


def columns_by_rule(
    df: DataFrame,
    names: Iterable[str] | None = None,
    prefix: str = "",
    dtype: str | None = None,
) -> list[str]:
    """List the columns that are in ``names``, start with ``prefix`` and have type ``dtype``."""
    allowed = set(df.columns if names is None else names)
    return [
        name
        for name, column_type in df.dtypes
        if name in allowed and name.startswith(prefix) and dtype in (None, column_type)
    ]


def select_by_rule(
    df: DataFrame,
    names: Iterable[str] | None = None,
    prefix: str = "",
    dtype: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Select the keys and the columns matched by :func:`columns_by_rule`."""
    return select_signals(df, keys, columns_by_rule(df, names, prefix, dtype))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns. A source such as ``key.mac_address`` extracts a nested struct field."""
    nested_fields = {
        new: F.col(old) for old, new in mapping.items() if old not in df.columns
    }
    return df.withColumns(nested_fields).withColumnsRenamed(dict(mapping))


def with_event_time(reports: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from ``timestamp_text``, unless the column already exists."""
    if "event_time" in reports.columns:
        return reports
    return reports.withColumn("event_time", parse_timestamp_utc("timestamp_text"))
