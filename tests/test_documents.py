"""Tests for ingesting JSON messages and registry files. Malformed inputs are synthetic."""

import json
import os
from pathlib import Path

import pytest

from tests.builders import (
    column,
    frame,
    messages,
    series,
    collect_sorted_rows,
    write_files,
)
from tests.compare import rows_written
from thermofleet.history.documents import load_history_from_documents
from thermofleet.ingest import messages as ingest
from thermofleet.ingest.history import upsert_messages
from thermofleet.ingest.registry import load_device_registry, upsert_registry
from thermofleet.quality.reports import document_field_census
from thermofleet.schema import REGISTRY_ARRAY, REPORT_COLUMNS
from thermofleet.sources.outputs import read_output
from thermofleet.sources.tables import scan_telemetry


def test_invalid_messages_have_rejection_reason(spark):
    reasons = {
        None: "no_payload",
        "": "no_payload",
        '{"_id": "a"': "not_json",
        "{'_id': 'a'}": "not_json",
        '{"_id": "a"} more': "not_json",
        '{"_id": "a"}, {"_id": "b"}': "not_json",
        '{"_id": "a"}, 0]': "not_json",
        '[{"_id": "a"}]': "not_an_object",
        "null": "not_an_object",
        '{"_id": 7}': "no_record_id",
        '{"_ID": "a", "inner": {"_id": "a"}}': "no_record_id",
    }
    valid_df, invalid_df = ingest.parse_messages(
        frame(spark, messages(*reasons) * 2, "report_messages")
    )
    assert valid_df.isEmpty()
    assert column(invalid_df, "reason", "message_id") == list(reasons.values())
    assert column(invalid_df, "payload", "message_id") == list(reasons)


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = r"""
        {"_id": "a\nü", "COMP_RLY": "1", "HEATCTRL": 1.0, "FAN_CTRL": 2147483648,
         "WHTRMODE": true, "WHTRENAB": -2147483648, "AMBIENTT": 70, "EVAPTEMP": "NaN",
         "DISCTEMP": 1.5e2, "SUCTIONT": [1], "LOHTRTMP": false, "TOTALKWH": 0.30000000000000004,
         "SW_VERSN": 1.9, "PRODSERN": {"a": 1}, "PRODDESC": "old", "PRODDESC": "new",
         "PRODMODN": "old", "PRODMODN": null, "alarm_01": "wrong case"}
    """
    valid_df, _ = ingest.parse_messages(
        frame(spark, messages(payload), "report_messages")
    )
    row = valid_df.select(*REPORT_COLUMNS).first().asDict()
    assert {name: value for name, value in row.items() if value is not None} == {
        "record_id": "a\nü",
        "whtrenab": -(2**31),
        "ambientt": 70.0,
        "disctemp": 150.0,
        "totalkwh": 0.1 + 0.2,
        "proddesc": "new",
    }


def test_ingest_partitions_by_day_and_aborts_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    payloads = (
        '{"_id": "a", "timestamp": "2024-01-02T23:00:00-05:00"}',
        '{"_id": "b"}',
        "junk",
    )
    messages_df = frame(spark, messages(*payloads), "report_messages")
    stored_df = ingest.ingest_messages(messages_df, str(tmp_path))
    assert "event_day=2024-01-03" in {
        Path(file).parent.name for file in stored_df.inputFiles()
    }

    valid_df, invalid_df = ingest.parse_messages(messages_df)
    monkeypatch.setattr(
        ingest, "parse_messages", lambda _: (valid_df.limit(1), invalid_df)
    )
    with pytest.raises(ValueError, match="3 distinct messages came in, but 2 went out"):
        ingest.ingest_messages(messages_df, str(tmp_path))
    assert read_output(spark, f"{tmp_path}/reports").count() == 2


def test_message_upsert_is_idempotent(spark, tmp_path):
    reports = frame(spark, series(record_id=["a", "b"], comp_rly=[1, 1]))
    payloads = (
        '{"_id": "b"}',
        '{"_id": "c", "COMP_RLY": 5}',
        '{"_id": "c", "COMP_RLY": 0}',
        "[",
    )
    messages_df = frame(spark, messages(*payloads), "report_messages")
    for _ in range(2):
        merged_df = upsert_messages(reports, messages_df, tmp_path)
        assert collect_sorted_rows(
            merged_df.select("record_id", "comp_rly", "merge_action")
        ) == [
            ("a", 1, "kept"),
            ("b", None, "replaced"),
            ("c", 0, "inserted"),
        ]
    assert read_output(spark, f"{tmp_path}/message_quarantine").count() == 1


@pytest.fixture
def registry_folder(tmp_path):
    entries = [
        None,
        {"mac_address": "A", "lat": 1, "long": "2"},
        {"user": "a@example.com"},
    ]
    valid_json = json.dumps({REGISTRY_ARRAY: entries}, indent=1)
    files = {
        "x/good": valid_json,
        "cut": valid_json[:-1],
        "bare": "{}",
        "binary": b"\xff{}",
        "empty": "",
    }
    return write_files(tmp_path / "in", files)


def test_registry_entries_are_numbered_and_bad_files_quarantined(
    spark, tmp_path, registry_folder
):
    assert collect_sorted_rows(
        load_device_registry(spark, registry_folder, f"{tmp_path}/out")
    ) == [
        ("x/good", 1, "A", 1.0, None, None),
        ("x/good", 2, None, None, None, "a@example.com"),
    ]
    assert dict(
        collect_sorted_rows(read_output(spark, f"{tmp_path}/out/quarantine"))
    ) == {
        "bare": "no_entry_array",
        "binary": "not_json",
        "cut": "not_json",
        "empty": "not_json",
    }


def test_registry_upsert_is_idempotent(spark, tmp_path, registry_folder):
    devices = frame(spark, [{"mac_address": "B"}, {"lat": 3.0}], "devices")
    for _ in range(2):
        assert collect_sorted_rows(
            upsert_registry(devices, registry_folder, f"{tmp_path}/out")
        ) == [
            ("A", 1.0, None, None, "inserted"),
            ("B", None, None, None, "kept"),
        ]
    quarantine_df = read_output(spark, f"{tmp_path}/out/quarantine")
    assert quarantine_df.filter("reason = 'no_address'").count() == 2


def test_sparse_json_lines_are_read_with_full_report_schema(spark, tmp_path):
    lines = '{"record_id": "a", "ambientt": NaN}\n{"record_id": "b", "ambientt": 7, "other": 1}'
    reports = scan_telemetry(
        spark, write_files(tmp_path, {"reports.json": lines}), "json"
    )
    assert tuple(reports.columns) == REPORT_COLUMNS
    assert column(reports, "ambientt") == [None, 7.0]


def test_document_store_export_is_read_and_cleaned_as_reports(spark, tmp_path):
    device = {"mac_address": "A", "device_base_address": 4736, "transactionId": "A1"}
    documents = [
        device
        | {"_id": "a", "timestamp": "2024-01-10", "COMP_RLY": 1, "ALARM_01": " A1 "},
        device
        | {
            "_id": "b",
            "timestamp": "2024-01-11",
            "comp_rly": 0,
            "record_id": "ignored",
        },
        device | {"_id": "c", "device_base_address": 4737},
    ]
    input_dir = write_files(
        tmp_path, {"export.json": "\n\n".join(map(json.dumps, documents))}
    )
    scanned_df = scan_telemetry(spark, input_dir, "json")
    assert collect_sorted_rows(
        scanned_df.select("record_id", "timestamp_text", "transaction_id", "comp_rly")
    ) == [
        ("a", "2024-01-10", "A1", 1),
        ("b", "2024-01-11", "A1", None),
        ("c", None, "A1", None),
    ]
    cleaned_df = load_history_from_documents(spark, input_dir).select(
        "record_id", "comp_rly", "alarm_01"
    )
    assert collect_sorted_rows(cleaned_df) == [("a", 1, "A1"), ("b", 1, None)]
    filtered_df = load_history_from_documents(
        spark, input_dir, "device_base_address = 4737"
    )
    assert (
        column(filtered_df, "record_id") == ["c"]
        and "transaction_id" not in filtered_df.columns
    )


def test_parses_valid_json_with_oversized_or_deeply_nested_fields(spark):
    nested_array = "[" * 50_000 + "]" * 50_000
    fields = [
        f'"{"n" * 50_001}": 1',
        f'"deep": {nested_array}',
        f'"digits": {"9" * 5001}',
        f'"PRODDESC": "{"t" * 20_000_001}"',
        f'"deep": {nested_array.replace("[]", "[,]")}',
        '"twice": 1, "twice": NaN',
    ]
    payloads = (
        f'{{"_id": "{n}", "COMP_RLY": 1, {field}}}' for n, field in enumerate(fields)
    )
    messages_df = frame(spark, messages(*payloads), "report_messages")
    valid_df, invalid_df = ingest.parse_messages(messages_df)
    actual = collect_sorted_rows(
        valid_df.selectExpr("record_id", "comp_rly", "length(proddesc)")
    )
    assert actual == [
        ("0", 1, None),
        ("1", 1, None),
        ("2", 1, None),
        ("3", 1, 20_000_001),
    ]
    assert collect_sorted_rows(invalid_df.select("message_id", "reason")) == [
        (4, "not_json"),
        (5, "not_json"),
    ]
    unknown_fields_df = document_field_census(
        messages_df.filter("message_id != 3")
    ).filter("NOT in_schema")
    field_types = collect_sorted_rows(
        unknown_fields_df.selectExpr("length(field_name)", "value_kind")
    )
    assert field_types == [(4, "array"), (6, "number"), (50_001, "number")]


def test_oversized_field_name_does_not_drop_registry_entries(spark, tmp_path):
    entries = [
        {"mac_address": "A", "lat": 1, "n" * 50_001: [True, None]},
        {"long": 2.5},
    ]
    input_dir = write_files(
        tmp_path / "in", {"_a.json": json.dumps({REGISTRY_ARRAY: entries})}
    )
    assert collect_sorted_rows(
        load_device_registry(spark, input_dir, f"{tmp_path}/out")
    ) == [
        ("_a.json", 0, "A", 1.0, None, None),
        ("_a.json", 1, None, None, 2.5, None),
    ]


@pytest.mark.parametrize("direction", [1, -1])
def test_upsert_keeps_latest_message_regardless_of_batch_order(
    spark, tmp_path, direction
):
    reports = frame(spark, series(record_id=["a", "b"], comp_rly=[7, 7]))
    message_rows = messages(
        '{"_id": "a", "COMP_RLY": 0}', '{"_id": "a", "COMP_RLY": 1}'
    )
    first, second = message_rows[::direction]
    upsert_messages(reports, frame(spark, [first], "report_messages"), tmp_path)
    with rows_written(tmp_path / "history") as written:
        merged_df = upsert_messages(
            None, frame(spark, [second], "report_messages"), tmp_path
        )
    assert collect_sorted_rows(merged_df.select("comp_rly", "merge_action")) == [
        (1, "replaced"),
        (7, "kept"),
    ]
    assert len(written) == (direction == 1)


def test_messages_take_precedence_over_updated_base_table(spark, tmp_path):
    messages_df = frame(
        spark, messages('{"_id": "b", "COMP_RLY": 1}'), "report_messages"
    )
    upsert_messages(
        frame(spark, series(record_id=["a"], comp_rly=[7])), messages_df, tmp_path
    )
    updated_base_df = frame(spark, series(record_id=list("abc"), comp_rly=[8, 8, 8]))
    merged_df = upsert_messages(updated_base_df, messages_df.limit(0), tmp_path)
    assert collect_sorted_rows(
        merged_df.select("record_id", "comp_rly", "merge_action")
    ) == [
        ("a", 8, "kept"),
        ("b", 1, "replaced"),
        ("c", 8, "kept"),
    ]


@pytest.mark.parametrize("days", [(1, 2), (2, 1)])
def test_upsert_uses_latest_registry_file_regardless_of_run_order(
    spark, tmp_path, days
):
    for day in days:
        text = json.dumps({REGISTRY_ARRAY: [{"mac_address": "A", "lat": day}]})
        input_dir = write_files(tmp_path / str(day), {"entries": text})
        os.utime(f"{input_dir}/entries", (0, day * 86_400))
        merged_df = upsert_registry(
            frame(spark, [], "devices"), input_dir, f"{tmp_path}/out"
        )
    assert collect_sorted_rows(merged_df) == [("A", 2.0, None, None, "inserted")]
