"""Report-level checks: validity, duplicates, outages, delays and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.times import (
    DAY,
    HOUR,
    day_prefix,
    seconds_between,
    storage_time,
    utc_day,
)
from thermofleet.ingest.messages import deduplicate_messages
from thermofleet.operators.columns import with_event_time
from thermofleet.operators.distributions import with_cumulative_counts, quantiles
from thermofleet.operators.filters import (
    filter_transaction,
    drop_missing_series_keys,
    is_heater,
    is_sent_by_device,
    timed,
)
from thermofleet.plans.ordered import earlier, build_ordered_groups
from thermofleet.plans.skew import group_sizes
from thermofleet.plans.workspace import materialize
from thermofleet.schema import DOCUMENT_FIELDS, SERIES_KEYS
from thermofleet.sources.json_documents import value_kind, with_document
from thermofleet.sources.outputs import publish, publish_all
from thermofleet.sources.tables import check_schema


def with_validation_verdict(reports: DataFrame) -> DataFrame:
    """Add ``text_day``, ``event_time`` and a ``verdict``: ``ok`` or the first failed check."""
    verdict = (
        F.when(F.col("mac_address").isNull(), "no_module")
        .when(F.col("device_base_address").isNull(), "no_base_address")
        .when(~is_heater(), "foreign_address")
        .when(F.col("event_time").isNull(), "unreadable_time")
        .when(is_sent_by_device(), "ok")
        .otherwise("not_from_device")
    )
    timestamped_df = with_event_time(
        reports.withColumn("text_day", day_prefix("timestamp_text"))
    )
    return timestamped_df.withColumn("verdict", verdict)


def validate_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Publish the ``accepted``, ``quarantine`` and ``verdicts`` tables, and return all reports.

    Raises ``ValueError`` before writing anything if the columns do not match the declared schema.
    """
    check_schema(reports)
    validated_df = with_validation_verdict(reports)
    accepted_df, quarantined_df = publish_all(
        output_dir,
        accepted=validated_df.filter("verdict = 'ok'"),
        quarantine=validated_df.filter("verdict != 'ok'"),
    )
    published_df = accepted_df.unionByName(quarantined_df)
    publish(
        published_df.groupBy("verdict").agg(F.count("*").alias("reports")),
        f"{output_dir}/verdicts",
    )
    return published_df


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports that differ only by id, keeping the lowest id and counting ``copies``."""
    content_columns = [column for column in reports.columns if column != "record_id"]
    # Spark uses a sort-based aggregate here, and a leading hash short-circuits most comparisons.
    sort_prefix = F.xxhash64("mac_address", "timestamp_text").alias("_spread")
    deduplicated_df = reports.groupBy(sort_prefix, *content_columns).agg(
        F.min("record_id").alias("record_id"), F.count("*").alias("copies")
    )
    return deduplicated_df.select(*reports.columns, "copies")


def reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find outages longer than a day between consecutive reports sent by a unit."""
    # Such a gap cannot fall within one day, so each day's first and last timestamps are enough.
    daily_bounds_df = (
        timed(filter_transaction(drop_missing_series_keys(reports)))
        .groupBy(*SERIES_KEYS, utc_day("event_time"))
        .agg(
            F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time")
        )
    )
    gap_start = F.lag("last_time").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("gap_end")
    )
    return (
        daily_bounds_df.select(*SERIES_KEYS, gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(F.col("gap_seconds") > DAY)
    )


def arrival_delay_profile(
    reports: DataFrame, late_threshold_seconds: int = HOUR
) -> DataFrame:
    """Summarize ingestion delays and count late and out-of-order reports per storage day."""
    keyed_df = drop_missing_series_keys(reports)
    arrivals_df = (
        timed(keyed_df)
        .select(
            *SERIES_KEYS,
            "record_id",
            "event_time",
            storage_time("record_id").alias("stored_at"),
        )
        .filter("stored_at IS NOT NULL")
    )
    ordered_arrivals = build_ordered_groups(
        arrivals_df, SERIES_KEYS, ["record_id"], group_sizes(keyed_df, SERIES_KEYS)
    )
    delay_counts_df = materialize(
        ordered_arrivals.with_neighbours({"previous_time": earlier("event_time")})
        .groupBy(
            utc_day("stored_at").alias("stored_day"),
            seconds_between("event_time", "stored_at").alias("signal_value"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("event_time") < F.col("previous_time")).alias(
                "out_of_order"
            ),
        )
    )
    late_count = F.when(
        F.col("signal_value") > late_threshold_seconds, F.col("n")
    ).otherwise(0)
    return (
        with_cumulative_counts(delay_counts_df, ["stored_day"])
        .groupBy("stored_day")
        .agg(
            F.sum("n").alias("reports"),
            F.sum(late_count).alias("late_reports"),
            F.sum("out_of_order").alias("out_of_order"),
            *quantiles({"median_delay": 0.5, "p99_delay": 0.99}),
        )
    )


def document_field_census(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field and value type, with first and last seen times."""
    fields = F.explode(F.col("document").try_cast("map<string, variant>"))
    return (
        with_document(deduplicate_messages(messages), "payload")
        .select("received_at", fields.alias("field_name", "value"))
        .groupBy("field_name", value_kind(F.col("value")).alias("value_kind"))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field_name").isin(*DOCUMENT_FIELDS.values()))
    )
