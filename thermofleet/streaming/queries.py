"""Queries that run each streaming job over a replay of a data directory's reports or messages."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from thermofleet.plans.workspace import new_run_dir
from thermofleet.schema import (
    COUNTERS,
    ALARM_REGISTERS,
    SELECTABLE,
    SERIES_KEYS,
    STATES,
    TABLE_SCHEMAS,
)
from thermofleet.sources.outputs import read_output
from thermofleet.sources.tables import read_table, table_path
from thermofleet.streaming import ingest, revisions, summaries
from thermofleet.streaming.runner import run_available_now, replay

_BASE_REPORT_COLUMNS = ("record_id", *SERIES_KEYS, "timestamp_text")


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each record in the stream of report messages."""
    columns = TABLE_SCHEMAS["report_messages"].names
    return _backfill(
        spark, data_dir, ingest.ingest_messages, *columns, table="report_messages"
    )


def stream_alarm_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running alarm counts for registered and unregistered modules."""
    job = partial(
        summaries.alarm_breakdown, devices=read_table(spark, data_dir, "devices")
    )
    return _backfill(spark, data_dir, job, *SERIES_KEYS, *ALARM_REGISTERS)


def stream_fleet_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running maximum of each heater's software version and hour counters."""
    return _backfill(
        spark, data_dir, summaries.fleet_maxima, *SERIES_KEYS, "sw_versn", *COUNTERS
    )


def stream_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each selectable signal per main unit."""
    columns = (*_BASE_REPORT_COLUMNS, "transaction_id", *SELECTABLE)
    return _backfill(spark, data_dir, summaries.latest_signals, *columns)


def stream_signal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each main unit's power and tank temperature over one-hour sliding windows."""
    columns = (*SERIES_KEYS, "timestamp_text", "powrwatt", "uphtrtmp")
    return _backfill(spark, data_dir, summaries.signal_windows, *columns).drop(
        "watts", "metered"
    )


def stream_online_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each module was online."""
    columns = ("mac_address", "timestamp_text", "transaction_id")
    return summaries.merge_weekly_sessions(
        _backfill(spark, data_dir, summaries.online_sessions, *columns)
    )


def stream_state_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports with forward-filled states, revised for late-arriving data."""
    stored_df = _backfill(
        spark, data_dir, revisions.state_fill, *_BASE_REPORT_COLUMNS, *STATES
    )
    return revisions.get_filled_states(stored_df)


def stream_alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of raised and cleared alarms, revised for late-arriving data."""
    stored_df = _backfill(
        spark,
        data_dir,
        revisions.alarm_transitions,
        *_BASE_REPORT_COLUMNS,
        *ALARM_REGISTERS,
    )
    return revisions.get_transition_log(stored_df)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str], DataStreamWriter],
    *columns: str,
    table: str = "telemetry",
) -> DataFrame:
    """Replay the given columns of a table through a streaming job and return its output table."""
    output_dir = new_run_dir(spark, "stream")
    schema = StructType([TABLE_SCHEMAS[table][column] for column in columns])
    run_available_now(
        job(
            replay(spark, table_path(data_dir, table), schema, f"{output_dir}/inbox"),
            output_dir,
        )
    )
    return read_output(spark, f"{output_dir}/table")
