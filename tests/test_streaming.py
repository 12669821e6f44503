"""Tests that streaming jobs handle late-arriving reports and recover after a crash."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    arrow_table,
    at,
    column,
    frame,
    messages,
    series,
    collect_sorted_rows,
)
from tests.compare import rows_written
from thermofleet.schema import TABLE_SCHEMAS
from thermofleet.sources import stored_table
from thermofleet.sources.outputs import read_output
from thermofleet.sources.versions import VersionLog
from thermofleet.streaming import ingest, revisions, summaries
from thermofleet.streaming.runner import run_available_now, read_inbox

DAY, WEEK = 24 * 60, 7 * 24 * 60


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that restarts a job, feeds it one micro-batch and reads its output table.

    With ``crash``, the job first fails right after a table commit, before Spark has marked the
    micro-batch as complete, and is then restarted.
    """
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    inbox_dir.mkdir()
    original_commit = VersionLog.commit

    def commit_then_fail(log, entry):
        original_commit(log, entry)
        raise RuntimeError("stopped")

    def run_batch(job, rows, table_name="telemetry", crash=False):
        pq.write_table(
            arrow_table(rows, table_name),
            inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet",
        )
        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(VersionLog, "commit", commit_then_fail)
                run_available_now(
                    job(
                        read_inbox(spark, inbox_dir, TABLE_SCHEMAS[table_name]),
                        output_dir,
                    )
                )
        run_available_now(
            job(read_inbox(spark, inbox_dir, TABLE_SCHEMAS[table_name]), output_dir)
        )
        return read_output(spark, output_dir / "table")

    return run_batch


def test_ingest_ignores_stale_messages_and_quarantines_malformed_ones_once(
    spark, tmp_path, deliver
):
    old, new, malformed = messages(
        '{"_id": "a", "COMP_RLY": 0}', '{"_id": "a", "COMP_RLY": 1}', "junk"
    )
    deliver(ingest.ingest_messages, [new, malformed], "report_messages")
    output_df = deliver(
        ingest.ingest_messages, [old, malformed], "report_messages", crash=True
    )
    assert collect_sorted_rows(output_df.select("record_id", "comp_rly")) == [("a", 1)]
    quarantine_df = read_output(spark, tmp_path / "output/quarantine")
    assert collect_sorted_rows(quarantine_df.select("payload")) == [("junk",)]


def test_restart_does_not_double_count_alarms(spark, deliver):
    devices_df = frame(spark, [{"mac_address": "A"}], "devices")
    job = partial(summaries.alarm_breakdown, devices=devices_df)
    deliver(job, series(alarm_01=[""]))
    deliver(job, series(alarm_01=["A1"]))
    output_df = deliver(
        job, series(mac_address=["A", None], alarm_01=["A1 ", "A1"]), crash=True
    )
    assert collect_sorted_rows(output_df) == [("A1", False, 1), ("A1", True, 2)]


def test_fleet_maxima_persist_across_restart(deliver):
    deliver(summaries.fleet_maxima, series(sw_versn=["1.9"], hrs_comp=[5]))
    next_batch = series(sw_versn=["1.10"], hrs_comp=[float("nan")])
    output_df = deliver(summaries.fleet_maxima, next_batch, crash=True)
    assert collect_sorted_rows(
        output_df.select("software_version", "hrs_comp", "reports")
    ) == [("1.9", 5.0, 2)]


def test_late_report_does_not_overwrite_newer_value(deliver):
    late, newer = series(comp_rly=[0, 1], ambientt=[60, None])
    deliver(summaries.latest_signals, [newer])
    output_df = deliver(summaries.latest_signals, [late], crash=True)
    latest_values = collect_sorted_rows(output_df.select("signal_name", "signal_value"))
    assert latest_values == [("ambientt", 60), ("comp_rly", 1)]


def test_late_report_updates_sliding_windows_that_contain_it(deliver):
    late, newer = series(timestamp_text=[at(14), at(45)], powrwatt=[100, 300])
    deliver(summaries.signal_windows, [newer])
    output_df = deliver(summaries.signal_windows, [late], crash=True)
    assert (
        column(output_df, "mean_powrwatt", "window_start")
        == [100] * 3 + [200] + [300] * 3
    )
    assert sum(column(output_df, "reports", "window_start")) == 8


def test_late_reports_merge_sessions_across_week_boundary(deliver):
    reports = series(
        timestamp_text=[at(DAY + minutes) for minutes in (-70, -40, -10, 20, 50, 81)]
    )
    output_df = deliver(summaries.online_sessions, reports[::2])
    assert summaries.merge_weekly_sessions(output_df).count() == 3
    output_df = deliver(summaries.online_sessions, reports[1::2], crash=True)
    assert column(output_df, "reports", "started_at") == [3, 2, 1]
    assert column(
        summaries.merge_weekly_sessions(output_df), "reports", "started_at"
    ) == [5, 1]


@pytest.mark.parametrize("layers", [stored_table.MOST_LAYERS, 1])
def test_late_state_is_forward_filled_across_weeks_until_next_reported_value(
    deliver, monkeypatch, layers
):
    monkeypatch.setattr(stored_table, "MOST_LAYERS", layers)
    timestamps = ["junk", *(at(week * WEEK) for week in range(7))]
    untimed, first, late, *rest = series(
        timestamp_text=timestamps, whtrmode=[1, None, 2, None, None, None, 3, None]
    )
    output_df = deliver(revisions.state_fill, [untimed, first, *rest])
    assert column(revisions.get_filled_states(output_df), "whtrmode") == [
        1,
        1,
        1,
        1,
        1,
        3,
        3,
    ]
    output_df = deliver(revisions.state_fill, [late], crash=True)
    assert column(revisions.get_filled_states(output_df), "whtrmode") == [
        1,
        1,
        2,
        2,
        2,
        2,
        3,
        3,
    ]


def test_late_report_retracts_superseded_alarm_transition(deliver):
    timestamps = [at(week * WEEK) for week in range(3)]
    late, *rest = series(
        record_id=list("abc"), timestamp_text=timestamps, alarm_01=["A1 x", "A1 y", ""]
    )

    def collect_transitions(df):
        return collect_sorted_rows(
            revisions.get_transition_log(df).select("record_id", "transition")
        )

    job = revisions.alarm_transitions
    assert collect_transitions(deliver(job, rest)) == [
        ("b", "raised"),
        ("c", "cleared"),
    ]
    assert collect_transitions(deliver(job, [late], crash=True)) == [
        ("a", "raised"),
        ("c", "cleared"),
    ]


@pytest.mark.parametrize(
    ("job", "most_rows"),
    [
        (revisions.state_fill, 3),
        (revisions.alarm_transitions, 3),
        (summaries.signal_windows, 4),
        (summaries.online_sessions, 1),
        (summaries.fleet_maxima, 1),
    ],
)
def test_single_report_writes_only_rows_for_its_module(
    tmp_path, deliver, job, most_rows
):
    readings = {"comp_rly": [0, 1, None], "alarm_01": ["", "A1", ""]}
    reports = [
        row for module in range(1000) for row in series(f"M{module}", **readings)
    ]
    late = reports.pop(3 * 7 + 1)
    deliver(job, reports)
    with rows_written(tmp_path / "output") as written:
        deliver(job, [late])
    assert {row["mac_address"] for row in written} == {"M7"} and len(
        written
    ) <= most_rows


def test_single_message_upserts_only_its_own_record(tmp_path, deliver):
    *initial_messages, last_message = messages(
        *(json.dumps({"_id": f"65d3{n % 1000}"}) for n in range(1001))
    )
    deliver(ingest.ingest_messages, initial_messages, "report_messages")
    with rows_written(tmp_path / "output") as written:
        assert (
            deliver(ingest.ingest_messages, [last_message], "report_messages").count()
            == 1000
        )
    assert [(row["record_id"], row["message_id"]) for row in written] == [
        ("65d30", 1000)
    ]
