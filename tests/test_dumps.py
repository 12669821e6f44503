"""Tests for decoding, ingesting and restoring BSON dumps. The corrupt inputs are synthetic."""

import struct
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.awkward_fleet import build_edge_case_tables, document
from tests.builders import (
    START,
    bson,
    column,
    frame,
    series,
    collect_sorted_rows,
    write_files,
    write_tables,
)
from tests.compare import assert_same_rows
from thermofleet.ingest import queries
from thermofleet.ingest.backups import audit_backups
from thermofleet.ingest.dumps import ingest_bson_dump
from thermofleet.ingest.history import restore_dumps
from thermofleet.schema import REPORT_COLUMNS
from thermofleet.sources.bson_fields import read_fields
from thermofleet.sources.dumps import BLOCK_BYTES, read_dumps
from thermofleet.sources.outputs import read_output
from thermofleet.sources.tables import read_reports

VALID_BSON = bson({"_id": "a", "COMP_RLY": 1})
MALFORMED_BSON = {
    "unknown type": bson({"a": (0x42, b"")}),
    "bad boolean": bson({"a": (0x08, b"\x02")}),
    "bad text": bson({"a": (0x02, b"\x02\0\0\0\xff\0")}),
    "open string": bson({"a": (0x02, b"\x02\0\0\0ab")}),
    "long string": bson({"a": (0x02, b"\xff\xff\0\0a\0")}),
    "short number": bson({"a": (0x01, b"\0\0")}),
    "bad inner document": bson({"a": {"b": (0x42, b"")}}),
    "negative binary": bson({"a": (0x05, struct.pack("<i", -9) + b"\0")}),
    "no terminator": VALID_BSON[:-1] + b"\x01",
    "zero length": b"\0\0\0\0\0",
    "negative length": struct.pack("<i", -5),
    "huge length": struct.pack("<i", 2**31 - 1),
}
parametrize_block_sizes = pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 5000, 100, 40]
)


def test_read_fields_decodes_literal_bson_document():
    data = b"\x16\x00\x00\x00\x02hello\x00\x06\x00\x00\x00world\x00\x00"
    assert read_fields(data, 0, len(data)) == {"hello": "world"}


def test_values_are_coerced_to_column_type_or_null(spark, tmp_path):
    fields = [
        ("_id", (0x07, bytes(range(244, 256)))),
        ("timestamp", datetime(2024, 1, 2, 3, 4, 5, 6000, UTC)),
        ("unknown", {"nested": [1, b"\0", None], "COMP_RLY": 5}),
        ("pattern", (0x0B, b"a*\0i\0")),
        ("COMP_RLY", True),
        ("HEATCTRL", 1.0),
        ("FAN_CTRL", 2**31),
        ("WHTRMODE", (0x12, struct.pack("<q", 3))),
        ("AMBIENTT", 70),
        ("EVAPTEMP", float("nan")),
        ("DISCTEMP", "150"),
        ("SUCTIONT", (0x13, (6175 << 113 | 415).to_bytes(16, "little"))),
        ("SW_VERSN", "1.9"),
        ("SW_VERSN", 1.9),
        ("prodsern", "wrong case"),
    ]
    documents, corrupt_records = read_dumps(
        spark, write_files(tmp_path, {"a": bson(fields)})
    )
    row = documents.select(*REPORT_COLUMNS).first().asDict()
    assert {name: value for name, value in row.items() if value is not None} == {
        "record_id": "f4f5f6f7f8f9fafbfcfdfeff",
        "timestamp_text": "2024-01-02T03:04:05.006Z",
        "whtrmode": 3,
        "ambientt": 70.0,
        "suctiont": 41.5,
    }
    assert corrupt_records.isEmpty()


def test_read_dumps_supports_custom_schema(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a": bson({"_id": "a", "ALARM_05": "A9", "COMP_RLY": 1})}
    )
    schema = StructType.fromDDL("record_id string, alarm_05 string")
    assert read_dumps(spark, input_dir, schema=schema)[0].first()[3:] == ("a", "A9")


@parametrize_block_sizes
def test_bson_round_trip_preserves_reports(spark, tmp_path, awkward_dir, block_bytes):
    reports = build_edge_case_tables()["telemetry"]
    dump = b"".join(bson(document(report)) for report in reports)
    documents, _ = read_dumps(
        spark, write_files(tmp_path, {"a b/c%.bson": dump}), block_bytes
    )
    assert_same_rows(
        documents.select(*REPORT_COLUMNS), read_reports(spark, awkward_dir)
    )
    assert column(documents, "record_id", "doc_index") == [
        row["record_id"] for row in reports
    ]
    assert collect_sorted_rows(documents.select("file_name").distinct()) == [
        ("a b/c%.bson",)
    ]


@parametrize_block_sizes
def test_each_file_is_read_up_to_first_corrupt_document(spark, tmp_path, block_bytes):
    files = {
        name: VALID_BSON * 3 + malformed + VALID_BSON * 5
        for name, malformed in MALFORMED_BSON.items()
    }
    files |= {
        "cut": VALID_BSON * 3 + VALID_BSON[:9],
        "cut in length": VALID_BSON * 3 + VALID_BSON[:2],
    }
    input_dir = write_files(tmp_path, files | {"empty": b""})
    documents, corrupt_records = read_dumps(spark, input_dir, block_bytes)
    assert collect_sorted_rows(documents.groupBy("file_name").count()) == [
        (name, 3) for name in sorted(files)
    ]
    assert collect_sorted_rows(corrupt_records.drop("reason")) == [
        (name, 3, 3 * len(VALID_BSON)) for name in sorted(files)
    ]


@pytest.mark.parametrize("block_bytes", [64, 150])
def test_documents_embedded_in_binary_field_are_ignored(spark, tmp_path, block_bytes):
    record_ids = [f"outer{index}" for index in range(9)]
    dump = b"".join(
        bson({"_id": record_id, "attachment": VALID_BSON * 12})
        for record_id in record_ids
    )
    documents, corrupt_records = read_dumps(
        spark, write_files(tmp_path, {"a": dump}), block_bytes
    )
    assert collect_sorted_rows(documents.select("doc_index", "record_id")) == list(
        enumerate(record_ids)
    )
    assert corrupt_records.isEmpty()


def test_ingest_writes_reports_sorted_by_record_id(spark, tmp_path):
    dump = b"".join(
        bson({"_id": record_id, "timestamp": "2024-01-10"}) for record_id in "cabca"
    )
    input_dir = write_files(
        tmp_path / "in", {"one": dump, "two": bson({}) + VALID_BSON[:9]}
    )
    stored = ingest_bson_dump(spark, input_dir, f"{tmp_path}/out")
    on_disk = pq.read_table(
        [path.removeprefix("file://") for path in sorted(stored.inputFiles())]
    )
    assert on_disk["record_id"].to_pylist() == [None, "a", "a", "b", "c", "c"]
    assert (
        stored.orderBy("record_id").toArrow()["event_time"].to_pylist()
        == [None] + [START] * 5
    )
    assert not {"timestamp_text", "syscloud", "cloud2_account_id"} & set(stored.columns)
    assert collect_sorted_rows(read_output(spark, f"{tmp_path}/out/quarantine")) == [
        ("two", 1, 5, "cut short")
    ]


def test_restores_missing_records_from_latest_backup(spark, tmp_path):
    def build_dump_row(name, microseconds, *records):
        content = b"".join(
            bson({"_id": key, "COMP_RLY": value}) for key, value in records
        )
        modified_at = START + timedelta(microseconds=microseconds)
        return {"file_name": name, "modified_at": modified_at, "file_bytes": content}

    dumps = [
        build_dump_row("a", 1, ("kept", 9), ("newest file", 1)),
        build_dump_row("b", 0, ("newest file", 9), ("greatest name", 9)),
        build_dump_row(
            "c",
            0,
            ("greatest name", 1),
            ("last in file", 9),
            ("last in file", 1),
            (None, 9),
        ),
    ]
    data_dir = write_tables(
        tmp_path, telemetry=series(record_id=["kept"], comp_rly=[1]), dump_files=dumps
    )
    restored = queries.restore_dumps_into_history(spark, data_dir)
    assert collect_sorted_rows(restored.select("record_id", "comp_rly", "origin")) == [
        ("greatest name", 1, "dump"),
        ("kept", 1, "history"),
        ("last in file", 1, "dump"),
        ("newest file", 1, "dump"),
    ]


def test_restore_dumps_is_idempotent(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"one": VALID_BSON + bson({}) + VALID_BSON[:9]}
    )
    reports = frame(spark, series(record_id=["b"]))
    for _ in range(2):
        assert column(
            restore_dumps(reports, input_dir, f"{tmp_path}/out"), "record_id"
        ) == ["a", "b"]
    quarantine = read_output(spark, f"{tmp_path}/out/dump_quarantine")
    assert column(quarantine, "reason", "doc_index") == ["no record id", "cut short"]


def test_read_fields_validates_deeply_nested_documents():
    valid, corrupt = bson({}), MALFORMED_BSON["unknown type"]
    for _ in range(5000):
        valid, corrupt = (
            bson({"_id": "a", "inner": (0x03, inner)}) for inner in (valid, corrupt)
        )
    assert read_fields(valid, 0, len(valid)) == {"_id": "a", "inner": None}
    with pytest.raises(ValueError, match="0x42"):
        read_fields(corrupt, 0, len(corrupt))


def test_reads_very_large_document_and_subsequent_documents(spark, tmp_path):
    payload_size = 257 << 20
    header = bson(
        {"_id": "huge", "attachment": (0x05, struct.pack("<i", payload_size) + b"\0")}
    )
    with open(tmp_path / "dump", "wb") as dump:
        dump.write(struct.pack("<i", len(header) + payload_size) + header[4:])
        dump.seek(len(header) + payload_size)
        dump.write(VALID_BSON)
    documents, corrupt_records = read_dumps(spark, tmp_path, block_bytes=64 << 20)
    assert (
        column(documents, "record_id", "doc_index") == ["huge", "a"]
        and corrupt_records.isEmpty()
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 40])
def test_reads_hidden_files_once_and_skips_metadata_files(spark, tmp_path, block_bytes):
    names = [".c", "_b.bson", "_old/d", "_part=1/e", "a", "x/y/_f"]
    files = dict.fromkeys(names, VALID_BSON * 3) | {
        "_SUCCESS": "done",
        "x/.gone.crc": "checksum",
    }
    documents, corrupt_records = read_dumps(
        spark, write_files(tmp_path, files), block_bytes
    )
    assert collect_sorted_rows(documents.groupBy("file_name").count()) == [
        (name, 3) for name in names
    ]
    assert corrupt_records.isEmpty()


def test_audit_compares_each_record_with_latest_backup(spark, tmp_path):
    unchanged, changed, not_backed_up = series(
        record_id=["same", "changed", "lost"], comp_rly=[1, 1, 1]
    )
    backed_up = [
        unchanged | {"timestamp_text": START, "ambientt": float("nan")},
        changed,
        changed | {"comp_rly": None, "timestamp_text": "junk", "ambientt": 60.0},
        {"record_id": "extra"},
        {"comp_rly": 1},
    ]
    input_dir = write_files(
        tmp_path / "in", {"a": b"".join(bson(document(r)) for r in backed_up)}
    )
    assert collect_sorted_rows(
        audit_backups(
            frame(spark, [unchanged, changed, not_backed_up]),
            input_dir,
            f"{tmp_path}/out",
        )
    ) == [
        ("changed", "differs", 2, "a", ["ambientt", "comp_rly", "timestamp_text"]),
        ("extra", "only_in_backup", 1, "a", []),
        ("lost", "not_backed_up", 0, None, []),
        ("same", "equal", 1, "a", []),
    ]
    assert (
        column(read_output(spark, f"{tmp_path}/out/statuses"), "records", "status")
        == [1] * 4
    )
    assert (
        read_output(spark, f"{tmp_path}/out/quarantine").first().reason
        == "no record id"
    )
