"""Builders for small test inputs. All addresses, owners and readings in the tests are synthetic."""

import struct
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from thermofleet.schema import TABLE_SCHEMAS

START = datetime(2024, 1, 10, tzinfo=UTC)


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def at(minutes: float) -> str:
    """Return the ISO timestamp string, without a time zone, for ``minutes`` after ``START``."""
    return (START + timedelta(minutes=minutes)).replace(tzinfo=None).isoformat()


def series(
    mac: str | None = "A", base: int | None = 4736, **columns: list
) -> list[dict]:
    """Build reports for one unit, one minute apart unless ``timestamp_text`` is provided."""
    return [
        {
            "record_id": f"{mac}-{base}-{index:05d}",
            "mac_address": mac,
            "device_base_address": base,
            "timestamp_text": at(index),
            "transaction_id": "A1",
            **dict(zip(columns, values, strict=True)),
        }
        for index, values in enumerate(zip(*columns.values(), strict=True))
    ]


def arrow_table(rows: list[dict], name: str = "telemetry") -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def frame(spark: SparkSession, rows: list[dict], name: str = "telemetry") -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(rows, name), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def messages(*payloads: str | None) -> list[dict]:
    """Build one message per payload, with ``received_at`` values one second apart."""
    return [
        {
            "message_id": index,
            "received_at": START + timedelta(seconds=index),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]


def column(df: DataFrame, name: str, order_by: str = "record_id") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def bson(fields: dict | list[tuple]) -> bytes:
    """Encode fields as a BSON document. Values may also be ``(type_byte, raw_bytes)`` tuples."""
    body = b""
    for name, value in fields.items() if isinstance(fields, dict) else fields:
        type_byte, raw_bytes = _encode_bson_value(value)
        body += bytes([type_byte]) + name.encode() + b"\0" + raw_bytes
    return struct.pack("<i", len(body) + 5) + body + b"\0"


def _encode_bson_value(value) -> tuple[int, bytes]:
    match value:
        case tuple():
            return value
        case None:
            return 0x0A, b""
        case bool():
            return 0x08, bytes([value])
        case int() if -(2**31) <= value < 2**31:
            return 0x10, struct.pack("<i", value)
        case int():
            return 0x12, struct.pack("<q", value)
        case float():
            return 0x01, struct.pack("<d", value)
        case str():
            return (
                0x02,
                struct.pack("<i", len(value.encode()) + 1) + value.encode() + b"\0",
            )
        case bytes():
            return 0x05, struct.pack("<i", len(value)) + b"\0" + value
        case datetime():
            return 0x09, struct.pack("<q", round(value.timestamp() * 1000))
        case list():
            return 0x04, bson({str(index): item for index, item in enumerate(value)})
    return 0x03, bson(value)
