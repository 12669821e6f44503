"""Jobs that publish the datasets for the device view."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.fleet.counters import device_accumulators
from thermofleet.functions.times import trailing_range
from thermofleet.history.devices import (
    compute_distribution,
    get_filled_signals,
    point_columns,
)
from thermofleet.ingest.dumps import ingest_bson_dump
from thermofleet.operators.filters import restrict_to_devices
from thermofleet.operators.reshape import unpivot_signal_groups
from thermofleet.plans.workspace import materialize
from thermofleet.schema import DEFAULT_SIGNAL, PANEL_SIGNALS, SELECTABLE
from thermofleet.sources.outputs import publish_all


def refresh_device_view(
    reports: DataFrame,
    devices: DataFrame,
    output: str,
    as_of: date | str,
    signal: str = DEFAULT_SIGNAL,
) -> DataFrame:
    """Publish ``series``, ``panels``, ``distribution`` and ``counters`` for registered modules.

    The history for the default date range is gap-filled once and reused for the first three
    outputs. Returns one summary row per registered module.
    """
    registered = materialize(devices.select("mac_address").dropna().distinct())
    history, counters = _publish_view(reports, output, as_of, signal, registered)
    history_stats = history.groupBy("mac_address").agg(
        F.count("*").alias("history_rows"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(signal).alias("signal_rows"),
        F.avg(signal).alias("signal_mean"),
    )
    return (
        registered.join(history_stats, "mac_address", "left")
        .join(counters, "mac_address", "left")
        .fillna(0, ["history_rows", "signal_rows"])
    )


def chart_dumps(
    spark: SparkSession,
    folder: str,
    output: str,
    as_of: date | str,
    signal: str = DEFAULT_SIGNAL,
) -> DataFrame:
    """Ingest a folder of dumps and publish the device view for every module in them.

    Returns the underlying gap-filled history, including each document's ``file_name`` and
    ``doc_index``.
    """
    return _publish_view(
        ingest_bson_dump(spark, folder, output), output, as_of, signal
    )[0]


def _publish_view(
    reports: DataFrame,
    output: str,
    as_of: date | str,
    signal: str,
    devices: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Publish the view, optionally filtered to ``devices``, and return its history and counters."""
    if signal not in SELECTABLE:
        raise ValueError(f"{signal!r} is not one of {', '.join(SELECTABLE)}")
    history = get_filled_signals(
        reports, [*PANEL_SIGNALS, signal], *trailing_range(as_of)
    )
    counters = device_accumulators(reports)
    if devices is not None:
        history, counters = (
            restrict_to_devices(df, devices) for df in (history, counters)
        )
    history, point_cols = materialize(history), point_columns(reports)
    *_, counters = publish_all(
        output,
        series=history.select(*point_cols, signal),
        panels=unpivot_signal_groups(history, point_cols),
        distribution=compute_distribution(history, signal),
        counters=counters,
    )
    return history, counters
