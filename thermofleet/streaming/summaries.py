"""Streaming aggregations whose results are independent of report arrival order."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermofleet.alarms.counts import alarm_counts_by_text
from thermofleet.functions.readings import last_reading
from thermofleet.functions.times import (
    HALF_HOUR,
    QUARTER_HOUR,
    WEEK,
    period_number,
    seconds_between,
)
from thermofleet.operators.filters import (
    filter_device,
    filter_transaction,
    filter_heaters,
    main_units,
    timed,
)
from thermofleet.operators.reshape import unpivot_fields
from thermofleet.plans.sliding import sliding_window_aggregates
from thermofleet.plans.workspace import materialize
from thermofleet.schema import COUNTERS, MODULE_KEYS, SELECTABLE, SERIES_KEYS
from thermofleet.sources.stored_table import StoredTable
from thermofleet.streaming.runner import for_each_batch

Transform = Callable[[DataFrame], DataFrame]


def alarm_breakdown(
    reports: DataFrame, output: str, devices: DataFrame
) -> DataStreamWriter:
    """Maintain alarm counts by text and module registration status in ``<output>/table``."""
    registry = devices.select("mac_address", F.lit(True).alias("registered")).distinct()

    def sum_counts(counts: DataFrame) -> DataFrame:
        total = F.sum("alarm_count").alias("alarm_count")
        return counts.groupBy("alarm_text", "registered").agg(total)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        counts = alarm_counts_by_text(filter_device(batch_df), MODULE_KEYS)
        return sum_counts(
            counts.join(registry, "mac_address", "left").fillna({"registered": False})
        )

    keys = ["registered", "alarm_text"]
    return _merging(
        reports,
        output,
        aggregate_batch,
        sum_counts,
        keys,
        cluster_by=F.col("registered"),
    )


def fleet_maxima(reports: DataFrame, output: str) -> DataStreamWriter:
    """Maintain each heater's maximum software version and hour counters in ``<output>/table``."""
    maxima = (
        filter_heaters(reports)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("sw_versn").alias("software_version"),
            *(F.max(counter).alias(counter) for counter in COUNTERS),
            F.count("*").alias("reports"),
        )
    )
    return _build_upsert_writer(maxima, output, SERIES_KEYS)


def latest_signals(
    reports: DataFrame, output: str, signals: Sequence[str] = SELECTABLE
) -> DataStreamWriter:
    """Maintain each main unit's latest signal values, by event time, in ``<output>/table``."""
    device_reports = timed(filter_transaction(main_units(reports)))

    def unpivot_signals(updates: DataFrame) -> DataFrame:
        readings = unpivot_fields(
            updates,
            MODULE_KEYS,
            signals,
            signal_value="double({0}.value)",
            event_time="{0}.event_time",
            record_id="{0}.record_id",
        )
        return readings.filter("signal_value IS NOT NULL")

    latest = device_reports.groupBy(*MODULE_KEYS).agg(*map(last_reading, signals))
    return _build_upsert_writer(
        latest, output, [*MODULE_KEYS, "signal_name"], unpivot_signals
    )


def signal_windows(
    reports: DataFrame, output: str, slide_seconds: int = QUARTER_HOUR, slides: int = 4
) -> DataStreamWriter:
    """Maintain sliding-window aggregates of each main unit's power and tank temperature.

    Results are stored in ``<output>/table``. ``watts`` and ``metered`` hold the sum and count of
    power readings so that the mean can be updated when late data arrives.
    """
    keys = ["mac_address", "window_start"]
    agg_exprs = [
        F.sum("reports").alias("reports"),
        F.try_divide(F.sum("watts"), F.sum("metered")).alias("mean_powrwatt"),
        F.min("min_uphtrtmp").alias("min_uphtrtmp"),
        F.max("max_uphtrtmp").alias("max_uphtrtmp"),
        F.sum("watts").alias("watts"),
        F.sum("metered").alias("metered"),
    ]

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*keys).agg(*agg_exprs)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        per_slide = (
            timed(main_units(batch_df))
            .groupBy(
                "mac_address", period_number("event_time", slide_seconds).alias("step")
            )
            .agg(
                F.count("*").alias("reports"),
                F.min("uphtrtmp").alias("min_uphtrtmp"),
                F.max("uphtrtmp").alias("max_uphtrtmp"),
                F.sum("powrwatt").alias("watts"),
                F.count("powrwatt").alias("metered"),
            )
        )
        windows = sliding_window_aggregates(
            per_slide, MODULE_KEYS, slides, agg_exprs, batch_df.count()
        )
        window_start = F.timestamp_seconds(
            (F.col("last_step") - (slides - 1)) * slide_seconds
        )
        return windows.withColumn("window_start", window_start).drop("last_step")

    return _merging(
        reports,
        output,
        aggregate_batch,
        merge_partials,
        keys,
        period_number("window_start", WEEK),
    )


def online_sessions(reports: DataFrame, output: str) -> DataStreamWriter:
    """Sessionize each module's reports into ``<output>/table`` with a 30-minute inactivity gap.

    Sessions are split at week boundaries so that a batch only updates the weeks it contains.
    Use :func:`merge_weekly_sessions` to reconstruct complete sessions.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Reports in the same 30-minute bucket always belong to the same session.
        buckets = (
            timed(filter_transaction(batch_df.filter("mac_address IS NOT NULL")))
            .groupBy(
                "mac_address", period_number("event_time", HALF_HOUR).alias("half_hour")
            )
            .agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                F.count("*").alias("reports"),
            )
        )
        return buckets.withColumn("week", period_number("started_at", WEEK)).drop(
            "half_hour"
        )

    keys = ["mac_address", "week"]
    merge_within_week = partial(_merge_intervals, keys=keys)
    return _merging(
        reports,
        output,
        aggregate_batch,
        merge_within_week,
        keys,
        cluster_by=F.col("week"),
    )


def merge_weekly_sessions(weekly_sessions: DataFrame) -> DataFrame:
    """Merge the sessions written by :func:`online_sessions` across week boundaries."""
    return _merge_intervals(weekly_sessions, MODULE_KEYS)


def _merge_intervals(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge intervals that are at most 30 minutes apart.

    Each window partition has only a few intervals per hour, regardless of report volume.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", seconds_between(max_prior_end, "started_at") > HALF_HOUR
        )
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reports").alias("reports"),
        )
        .drop("session")
    )


def _merging(
    reports: DataFrame,
    output: str,
    aggregate_fn: Transform,
    merge_fn: Transform,
    keys: Sequence[str],
    cluster_by: Column,
) -> DataStreamWriter:
    """Build a writer that merges each batch's aggregates into the table by key, exactly once."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch_df.sparkSession, f"{output}/table", keys, cluster_by)
        table.merge(materialize(aggregate_fn(batch_df)), merge_fn, batch_id)

    return for_each_batch(reports, output, merge_batch)


def _build_upsert_writer(
    aggregates: DataFrame,
    output: str,
    keys: Sequence[str],
    transform_fn: Transform = lambda df: df,
) -> DataStreamWriter:
    """Build a writer that idempotently upserts the aggregate rows updated by each batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(
            batch_df.sparkSession, f"{output}/table", keys, F.col("mac_address")
        )
        table.put(transform_fn(batch_df))

    return for_each_batch(aggregates, output, upsert_batch, mode="update")
