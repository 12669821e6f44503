"""A small synthetic fleet covering edge cases: ties, boundaries, nulls, NaN and malformed data."""

import json
from datetime import timedelta
from random import Random

from tests.builders import START, bson
from thermofleet import schema

NAN = float("nan")

# Skewed on purpose: one module accounts for half of all reports.
MODULES = ["M1"] * 7 + ["M2", "M2", "m2", "M3", "ü", "", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unset",
    "2024-02-30T00:00:00",
    "2024-01-10T25:00:00",
    "2024-1-10",
]
BOUNDARY_TIMESTAMPS = [
    "2024-01-05",
    "2024-01-14",
    "2024-01-25T00:00:00",
    "2024-02-26",
    "2024-03-01",
]
CLOCK_ERROR_TIMESTAMPS = [
    "1970-01-01T02:00:00+05:30",
    "1969-12-31T23:59:59.5Z",
    "2036-02-07 06:28:16",
]
ALARMS = [
    "A1 Probe open",
    " A1 Probe open\t",
    "a1 probe open",
    "A1 Short",
    "B2",
    "\xa0C3 Ü　",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    reports = _make_reports(rng)
    return {
        "telemetry": reports,
        "report_messages": _make_messages(rng, reports),
        "dump_files": _files(
            "file_bytes", [bson(document(report)) for report in reports[:3]]
        ),
        "devices": _make_devices(),
        "registry_files": _make_registry_files(),
        "history_requests": _make_requests(rng),
        "map_selections": _make_selections(),
    }


def document(report: dict) -> dict:
    """Convert a report to its source document format, omitting null fields."""
    return {
        schema.DOCUMENT_FIELDS[name]: v for name, v in report.items() if v is not None
    }


def _make_reports(rng: Random) -> list[dict]:
    reports = [_make_report(rng) for _ in range(600)]
    reports += [dict(report) for report in rng.sample(reports, 30)]
    for index, report in enumerate(reports):
        stored_at = int(START.timestamp()) + rng.randrange(50) * 86_400
        report["record_id"] = (
            f"{stored_at:08x}{index:016x}" if index % 90 else f"odd-{index}"
        )
    return reports


def _make_report(rng: Random) -> dict:
    report = {
        "mac_address": rng.choice(MODULES),
        "device_base_address": rng.choice([4736] * 16 + [4735, 4767, 4768, None]),
        "timestamp_text": _random_timestamp_text(rng),
        "transaction_id": rng.choice(
            ["A1"] * 9 + ["", "CLOUD-1", "CLOUD", "app", None]
        ),
    }
    for name in (*schema.DISCRETE_STATES, "dresover"):
        report[name] = rng.choice([None, None, None, 0, 1, 2])
    for name in schema.IDENTITIES:
        report[name] = rng.choice([None] * 12 + ["1.9", "1.9", "1.10", " 1.9", ""])
    for name in (*schema.NUMERIC_STATES, *schema.MEASURED):
        report[name] = rng.choice([None, NAN] + [round(rng.gauss(60, 4), 1)] * 5)
    report["whtrsetp"] = rng.choice([None, NAN, 120.0, 120.0, 125.0])
    report["suctiont"] = rng.choice([None, 41.0] + [40.0] * 14)
    report["disctemp"] = rng.choice([report["disctemp"]] * 30 + [327.6, 95.0])
    report["seccount"] = rng.choice([None] * 60 + [report["seccount"]])
    if report["hotwater"] and report["hotwater"] < 59:
        report["hotwater"] = 0.0
    if rng.random() < 0.6:
        for name in schema.ALARM_REGISTERS:
            report[name] = rng.choice([None, "", "  ", "\t"] * 3 + ALARMS)
    return report


def _random_timestamp_text(rng: Random) -> str:
    if rng.random() < 0.12:
        return rng.choice(
            INVALID_TIMESTAMPS + BOUNDARY_TIMESTAMPS + CLOCK_ERROR_TIMESTAMPS
        )
    timestamp = START.replace(tzinfo=None) + timedelta(
        days=rng.choice([0, 1, 8, 8, 14, 31, 32, 42, 46]),
        minutes=15 * rng.randrange(-8, 9),
        microseconds=rng.choice([0, 0, 0, 1]),
    )
    return timestamp.isoformat(rng.choice("TT ")) + rng.choice(
        ["", "", "Z", "+01:00", "-00:30"]
    )


def _make_messages(rng: Random, reports: list[dict]) -> list[dict]:
    payloads = [
        None,
        "",
        "[1]",
        "7",
        "timed out",
        '{"_id": "cut',
        '{"_id": 5}',
        '{"_id": "a"} b',
    ]
    payloads += [
        '{"_id": "twice", "COMP_RLY": 1, "COMP_RLY": "on", "x": {"y": 1, "y": [2]}}'
    ]
    type_mismatches = [
        {},
        {"COMP_RLY": 1.0},
        {"AMBIENTT": "70"},
        {"SW_VERSN": 1.9},
        {"HEATCTRL": 2**31},
    ]
    for report in rng.choices(reports[:25], k=40):
        fields = (
            document(report)
            | rng.choice(type_mismatches)
            | rng.choice([{}, {}, {"_id": "new"}])
        )
        payloads.append(json.dumps(fields).replace("NaN", "null"))
    rows = [
        {
            "message_id": index,
            "received_at": START + timedelta(days=index % 9),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]
    return rows + rows[::3]


def _make_devices() -> list[dict]:
    rows = [
        ("M1", 40.0, -74.0, "b@example.com"),
        ("M1", 40.0, -74.0, "a@example.com"),
        ("M1", None, -75.0, None),
        ("M2", 40.01, -74.0, "c</br>@example.com"),
        ("M2", 40.01, -74.0, "c</br>@example.com"),
        ("M3", 52.0, 179.999, None),
        ("ü", 52.0, -179.999, "d@example.com"),
        ("swapped", -120.0, 35.0, "e@example.com"),
        ("off the map", 50.0, 400.0, None),
        ("silent", 0.0, -0.0, "f@example.com"),
        ("unplaced", NAN, 5.0, "g@example.com"),
        (None, 40.0, -74.0, "h@example.com"),
    ]
    return [dict(zip(schema.DEVICES_SCHEMA.names, row, strict=True)) for row in rows]


def _make_registry_files() -> list[dict]:
    entries = [
        [
            {"mac_address": "M1", "lat": 1, "long": 2.5, "user": "a@example.com"},
            None,
            7,
            {},
        ],
        [
            {"mac_address": "new", "lat": "1.5", "long": True},
            {"mac_address": 5, "user": "x"},
        ],
        [
            {"mac_address": "M1", "lat": 3.0},
            {"mac_address": "M1", "lat": 4.0, "note": [1]},
        ],
        [],
        "no array",
    ]
    texts = [json.dumps({schema.REGISTRY_ARRAY: array}, indent=2) for array in entries]
    return _files("file_text", [*texts, texts[0][:-3], "{}", "[]", ""])


def _files(content_column: str, contents: list) -> list[dict]:
    names = ["a/b", "a", "_hidden", "../up", "50% [ü]:*", "x" * 400, ".dot", "b", "c"]
    return [
        {"file_name": name, "modified_at": START, content_column: content}
        for name, content in zip(names, contents, strict=False)
    ]


def _make_requests(rng: Random) -> list[dict]:
    start_dates = ["2024-01-05", "2024-01-10T15:00:00", "2024-01-18", "2024", "", None]
    end_dates = [
        "2024-01-18",
        "2024-01-25T09:00:00",
        "2024-03-01",
        "Invalid date",
        "2024-01-01",
    ]
    signals = [
        "ambientt",
        "comp_rly",
        "dresover",
        "whtrsetp",
        "seccount",
        "AMBIENTT",
        None,
    ]
    requests = [
        {
            "requested_at": START,
            "mac_address": rng.choice([*MODULES, "unknown"]),
            "signal_name": rng.choice(signals),
            "start_date": rng.choice(start_dates),
            "end_date": rng.choice(end_dates),
        }
        for _ in range(25)
    ]
    return [
        request | {"request_id": index}
        for index, request in enumerate(requests + requests[:8])
    ]


def _make_selections() -> list[dict]:
    boxes = [
        (40, 40, -74, -74),
        (45, 60, 179, -179),
        (-200, 200, -500, 500),
        (50, 30, -90, 0),
    ]
    boxes += [
        (30, None, -90, 0),
        (30, NAN, -90, 0),
        (0, 0, 0, 0),
        (30, 50, -73.5, -73.9),
    ]
    edges = ("south", "north", "west", "east")
    labels = [
        [],
        [None, "no separator"],
        ["u</br>M1", "v</br>M1", "u</br>m2</br>x"],
        ["u</br>"],
    ]
    selections = [{"bounds": dict(zip(edges, box, strict=True))} for box in boxes]
    selections += [
        {"point_labels": selected} for selected in [*labels, ["u</br>unknown"], None]
    ]
    selections.append(selections[1] | {"point_labels": ["u</br>M3", "u</br>M2"]})
    return [
        selection | {"selection_id": index}
        for index, selection in enumerate(selections)
    ]
