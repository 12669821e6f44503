"""Tests for string, timestamp and alarm column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from thermofleet.functions.alarms import (
    alarm_codes,
    alarm_texts,
    has_alarm,
    split_alarm,
)
from thermofleet.functions.text import (
    blank_to_null,
    device_label,
    label_to_mac,
    strip_text,
)
from thermofleet.functions.times import (
    day_prefix,
    parse_timestamp_utc,
    storage_time,
    trailing_range,
    utc_day,
)
from thermofleet.schema import ALARM_REGISTERS


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def apply_to_texts(spark, column_func, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(
        zip(texts, df.select(column_func("text")).toArrow()[0].to_pylist(), strict=True)
    )


def test_strip_text_matches_python_strip_on_unicode_whitespace(spark):
    texts = [f"{chr(code)} a  b{chr(code)}" for code in range(0x3100)]
    assert apply_to_texts(spark, strip_text, texts) == {
        text: text.strip() for text in texts
    }


def test_blank_to_null_preserves_whitespace(spark):
    cases = {"": None, " ": " ", None: None, "a": "a"}
    assert apply_to_texts(spark, blank_to_null, cases) == cases


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parses_only_valid_iso_timestamps(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    valid_cases = {
        "2024-01-02": utc(2024, 1, 2),
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.000001": utc(2024, 2, 29, 23, 59, 59, 1),
        "2024-01-02T03:04:05.5Z": utc(2024, 1, 2, 3, 4, 5, 500_000),
        "2024-01-02T01:00:00+05:30": utc(2024, 1, 1, 19, 30),
        "2024-01-02T23:00:00-05:00": utc(2024, 1, 3, 4),
    }
    invalid_dates = [
        "",
        "now",
        "2024",
        "2024-1-2",
        "2023-02-29",
        " 2024-01-02",
        "2024-01-02\n",
        None,
    ]
    invalid_times = [
        "03:04",
        "24:00:00",
        "03:04:60",
        "03:04:05.",
        "03:04:05.1234567",
        "03:04:05+0530",
    ]
    cases = valid_cases | dict.fromkeys(
        invalid_dates + [f"2024-01-02T{time}" for time in invalid_times]
    )
    assert apply_to_texts(spark, parse_timestamp_utc, cases) == cases


def test_utc_day_can_differ_from_day_prefix(spark):
    text = "1970-01-01T02:00:00+05:30"
    assert apply_to_texts(spark, day_prefix, [text, "junk"]) == {
        text: "1970-01-01",
        "junk": "junk",
    }
    day = apply_to_texts(
        spark, lambda column: utc_day(parse_timestamp_utc(column)), [text]
    )
    assert day == {text: date(1969, 12, 31)}


def test_storage_time_requires_eight_hex_digits(spark):
    cases = {"65d3eb80ff": utc(2024, 2, 20), "65d3eb8": None, "record-1": None}
    assert apply_to_texts(spark, storage_time, cases) == cases


def test_trailing_range_returns_exclusive_end_date():
    assert trailing_range("2024-02-25T13:00:00") == ("2024-01-14", "2024-02-26")
    assert trailing_range(date(2024, 3, 1), days=1) == ("2024-02-29", "2024-03-02")


def test_split_alarm_splits_on_first_space_only(spark):
    cases = {
        "A1 Probe open": ["A1", "Probe open"],
        "A3": ["A3", None],
        " A2": ["", "A2"],
    }
    cases |= {"A4 ": ["A4", ""], "A5\tFan": ["A5\tFan", None], None: [None, None]}
    assert (
        apply_to_texts(spark, lambda text: F.array(*split_alarm(text)), cases) == cases
    )


def test_alarms_are_deduplicated_per_report(spark):
    registers = [("B2 x", " A1 y", "A1 y\t", "A1 z"), (None, "", "\t", "　")]
    reports = spark.createDataFrame(registers, list(ALARM_REGISTERS))
    assert reports.select(has_alarm(), alarm_texts(), alarm_codes()).collect() == [
        (True, ["A1 y", "A1 z", "B2 x"], ["A1", "B2"]),
        (False, [], []),
    ]


def test_label_to_mac_extracts_address_from_device_label(spark):
    addresses = ["02-00", " ü ", "", None]
    actual = apply_to_texts(
        spark, lambda mac: label_to_mac(device_label(F.lit("owner"), mac)), addresses
    )
    assert actual == {address: address for address in addresses}
    assert apply_to_texts(spark, label_to_mac, ["a", "a</br>b</br>c"]) == {
        "a": None,
        "a</br>b</br>c": "b",
    }
