"""Entry points for cleaning and the device view, using a data directory and field test dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.field_test import AS_OF, REPORT_RANGE, SECOND_LOAD_FROM
from thermofleet.history import devices, heaters, lookups, requests, view
from thermofleet.operators import distributions, gapfill
from thermofleet.operators.ordering import limit_history
from thermofleet.plans.workspace import new_run_dir
from thermofleet.schema import (
    DEFAULT_SIGNAL,
    HISTORY_CAP,
    IDENTITIES,
    MEASURED,
    MODULE_KEYS,
    PANEL_SIGNALS,
    SERIES_KEYS,
    STATES,
)
from thermofleet.sources.files import unpack_table
from thermofleet.sources.outputs import publish
from thermofleet.sources.tables import read_reports, read_table

_REPORT_KEY_COLUMNS = ("record_id", *SERIES_KEYS, "timestamp_text")


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps and trim alarm registers in all reports, then publish the result."""
    reports = gapfill.clean_telemetry(read_reports(spark, data_dir))
    return publish(reports, new_run_dir(spark, "cleaned-reports"))


def clean_telemetry_no_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim alarm registers in all reports without filling gaps."""
    return gapfill.clean_telemetry(read_reports(spark, data_dir), fill=False)


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the state signals of all reports."""
    return gapfill.fill_forward(read_reports(spark, data_dir)).select(
        *_REPORT_KEY_COLUMNS, *STATES
    )


def fill_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and backfill the version, serial number and model of all reports."""
    return gapfill.fill_both_ways(read_reports(spark, data_dir)).select(
        *_REPORT_KEY_COLUMNS, *IDENTITIES
    )


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the measured signals of all reports by row position."""
    return gapfill.interpolate_linear(read_reports(spark, data_dir)).select(
        *_REPORT_KEY_COLUMNS, *MEASURED
    )


def interpolate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the measured signals of all reports by elapsed time."""
    filled = gapfill.interpolate_by_time(read_reports(spark, data_dir))
    return filled.select("record_id", *SERIES_KEYS, "event_time", *MEASURED)


def capped_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest reports of each series, limited to ``HISTORY_CAP`` rows."""
    return limit_history(
        read_reports(spark, data_dir).select(*_REPORT_KEY_COLUMNS), HISTORY_CAP
    )


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each module's cleaned history over ``REPORT_RANGE``."""
    return devices.device_history(read_reports(spark, data_dir), *REPORT_RANGE)


def signal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each module's gap-filled compressor signal over ``REPORT_RANGE``."""
    return devices.signal_series(
        read_reports(spark, data_dir), DEFAULT_SIGNAL, *REPORT_RANGE
    )


def device_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each module's fourteen panel signals over the default trailing range."""
    return devices.trailing_panels(read_reports(spark, data_dir), AS_OF)


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per module and compressor state (on or off) over ``REPORT_RANGE``."""
    return devices.signal_distribution(
        read_reports(spark, data_dir), DEFAULT_SIGNAL, *REPORT_RANGE
    )


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of each module's gap-filled ambient temperature over ``REPORT_RANGE``."""
    series = devices.signal_series(
        read_reports(spark, data_dir), "ambientt", *REPORT_RANGE
    )
    return distributions.signal_summary(series, "ambientt", MODULE_KEYS)


def signal_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each module's ambient temperature density curve over ``REPORT_RANGE``."""
    return devices.signal_distribution(
        read_reports(spark, data_dir), "ambientt", *REPORT_RANGE
    )


def control_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per module, control and value over ``REPORT_RANGE``."""
    return devices.control_value_counts(read_reports(spark, data_dir), *REPORT_RANGE)


def requested_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned history for each request."""
    history_requests = read_table(spark, data_dir, "history_requests")
    return requests.requested_history(history_requests, read_reports(spark, data_dir))


def requested_signal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gap-filled time series of each request's signal."""
    history_requests = read_table(spark, data_dir, "history_requests")
    output_dir = new_run_dir(spark, "requested-series")
    return requests.publish_requested_series(
        history_requests, read_reports(spark, data_dir), output_dir
    )


def requested_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each request's signal."""
    history_requests = read_table(spark, data_dir, "history_requests")
    return requests.requested_summary(history_requests, read_reports(spark, data_dir))


def requested_signal_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curve of each request's signal."""
    history_requests = read_table(spark, data_dir, "history_requests")
    return requests.requested_density(history_requests, read_reports(spark, data_dir))


def device_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the device view with default settings and return a summary per registered module."""
    reports = read_reports(spark, data_dir)
    registry = read_table(spark, data_dir, "devices")
    return view.refresh_device_view(
        reports, registry, new_run_dir(spark, "device-view"), AS_OF
    )


def chart_dump_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the device view for the dumps and return each module's gap-filled panel signals."""
    dump_dir = unpack_table(spark, data_dir, "dump_files")
    history = view.chart_dumps(
        spark, dump_dir, new_run_dir(spark, "charted-dumps"), AS_OF
    )
    return history.select(
        "file_name", "doc_index", *MODULE_KEYS, "seq", "event_time", *PANEL_SIGNALS
    )


def heater_history_across_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heater's cleaned history by serial number, across module swaps."""
    return heaters.heater_history(read_reports(spark, data_dir))


def store_history_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history by day and module, and summarize the stored reports per day and request."""
    stored = lookups.store_history(
        read_reports(spark, data_dir), new_run_dir(spark, "by-day")
    )
    history_requests = read_table(spark, data_dir, "history_requests")
    day_extents = lookups.day_extents(stored).withColumn("output_name", F.lit("days"))
    request_extents = lookups.request_extents(history_requests, stored).withColumn(
        "output_name", F.lit("lookups")
    )
    all_extents = day_extents.unionByName(request_extents, allowMissingColumns=True)
    extent_columns = ("reports", "first_record_id", "last_record_id")
    return all_extents.select("output_name", "text_day", "request_id", *extent_columns)
