"""A copy of the history, partitioned and sorted for fast lookups by module and date range."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.functions.times import day_prefix
from thermofleet.operators.columns import with_event_time
from thermofleet.operators.filters import (
    filter_date_range,
    filter_transaction,
    main_units,
)
from thermofleet.sources.outputs import publish, read_output

_DAY_PARTITION_COLUMN = "stored_day"

# Timestamps without a date prefix share one partition, rather than one per malformed value.
_NULL_DAY_PARTITION = "none"


def store_history(reports: DataFrame, output_dir: str) -> DataFrame:
    """Publish all reports, partitioned by the date in ``timestamp_text`` and sorted by module.

    Each file holds a range of modules, and a high-volume module spans several files. The table
    replaces the previous version only if its row count matches the input.
    """

    def validate_row_count(stored: DataFrame) -> None:
        if (output_count := stored.count()) != (input_count := reports.count()):
            raise ValueError(
                f"{input_count} reports came in, but {output_count} were stored"
            )

    has_date_prefix = F.col("timestamp_text").rlike(r"\A\d{4}-\d\d-\d\d")
    with_partition_key = reports.withColumn(
        _DAY_PARTITION_COLUMN,
        F.when(has_date_prefix, day_prefix("timestamp_text")).otherwise(
            _NULL_DAY_PARTITION
        ),
    )
    sort_columns = ["mac_address", "record_id"]
    return publish(
        with_partition_key,
        output_dir,
        [_DAY_PARTITION_COLUMN],
        sort_by=sort_columns,
        check=validate_row_count,
    ).drop(_DAY_PARTITION_COLUMN)


def read_module_reports(
    spark: SparkSession, path: str, mac: str, start: date | str, end: date | str
) -> DataFrame:
    """Read one module's stored reports from ``start`` up to ``end``, for use in the device views.

    Partition pruning skips other days, and Parquet statistics skip other modules' rows.
    """
    partition_filter = (F.col(_DAY_PARTITION_COLUMN) >= str(start)[:10]) & (
        F.col(_DAY_PARTITION_COLUMN) < str(end)[:10]
    )
    stored = (
        read_output(spark, path)
        .filter(
            partition_filter | (F.col(_DAY_PARTITION_COLUMN) == _NULL_DAY_PARTITION)
        )
        .drop(_DAY_PARTITION_COLUMN)
    )
    return filter_date_range(stored.filter(F.col("mac_address") == mac), start, end)


def day_extents(reports: DataFrame) -> DataFrame:
    """Return the report count and the IDs of the earliest and latest reports per ``text_day``."""
    by_day = with_event_time(reports).groupBy(
        day_prefix("timestamp_text").alias("text_day")
    )
    return by_day.agg(*_extent_aggregates()).select(
        "text_day", *_extent_output_columns()
    )


def request_extents(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the report count and the IDs of the earliest and latest reports per requested range.

    Reports are pre-aggregated by module and day before they are joined to the requests.
    """
    day = day_prefix("timestamp_text").alias("day")
    # On the start day, a date-only string does not sort after the lower bound; any longer one does.
    after_midnight = (F.col("timestamp_text") > day).alias("after_midnight")
    daily = with_event_time(filter_transaction(main_units(reports)))
    daily = daily.groupBy(
        F.col("mac_address").alias("module"), day, after_midnight
    ).agg(*_extent_aggregates())
    start = day_prefix("start_date")
    end = day_prefix("end_date")
    after_start = (F.col("day") > start) | (
        (F.col("day") == start) & F.col("after_midnight")
    )
    join_condition = (
        (F.col("module") == F.col("mac_address")) & after_start & (F.col("day") < end)
    )
    return (
        requests.join(daily, join_condition, "left")
        .groupBy("request_id")
        .agg(
            F.zeroifnull(F.sum("reports")).alias("reports"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
        .select("request_id", *_extent_output_columns())
    )


def _extent_aggregates() -> list[Column]:
    sort_key = F.struct("event_time", "record_id")
    return [
        F.count("*").alias("reports"),
        F.min(sort_key).alias("earliest"),
        F.max(sort_key).alias("latest"),
    ]


def _extent_output_columns() -> list[Column]:
    first_id = F.col("earliest.record_id")
    last_id = F.col("latest.record_id")
    return [
        F.col("reports"),
        first_id.alias("first_record_id"),
        last_id.alias("last_record_id"),
    ]
