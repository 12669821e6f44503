"""Process a batch of history requests, each with its own module, date range and signal."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import day_prefix
from thermofleet.operators.columns import drop_envelope
from thermofleet.operators.distributions import signal_density, signal_summary
from thermofleet.operators.filters import filter_transaction, main_units
from thermofleet.operators.gapfill import FillRules, fill_gaps, strip_alarm_registers
from thermofleet.plans.broadcasts import is_broadcastable
from thermofleet.plans.sieve import KeyBloomFilter
from thermofleet.plans.skew import SIZE_COLUMN, group_sizes
from thermofleet.plans.workspace import materialize
from thermofleet.schema import MEASURED, SELECTABLE, STATES
from thermofleet.sources.outputs import publish_all

_REQUEST_KEYS = ["request_id"]
_REQUEST_PARAMS = ["mac_address", "signal_name", "start_date", "end_date"]


def requested_history(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each request's cleaned history, gap-filled using only reports in its date range."""
    selected, sizes = _select_requested_reports(
        requests, strip_alarm_registers(reports)
    )
    filled = fill_gaps(selected, keys=_REQUEST_KEYS, number_as="seq", sizes=sizes)
    return drop_envelope(filled.select("request_id", "seq", *reports.columns))


def requested_series(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each request's time series, gap-filled with the fill rule for its signal."""
    selected, sizes = _select_requested_reports(
        requests.filter(_is_selectable_signal()), reports
    )
    values_by_rule = selected.select(
        "request_id",
        "mac_address",
        "signal_name",
        "timestamp_text",
        "record_id",
        _requested_signal_value(s for s in SELECTABLE if s in STATES).alias("state"),
        _requested_signal_value(s for s in SELECTABLE if s in MEASURED).alias(
            "measured"
        ),
        _requested_signal_value(
            s for s in SELECTABLE if s not in STATES + MEASURED
        ).alias("raw"),
    )
    rules = FillRules(forward=["state"], interpolated=["measured"])
    # Materialize this narrow projection so it can be sliced without rerunning the reports join.
    return fill_gaps(
        materialize(values_by_rule), rules, _REQUEST_KEYS, number_as="seq", sizes=sizes
    ).select(
        "request_id",
        "seq",
        "mac_address",
        "signal_name",
        "timestamp_text",
        F.coalesce("state", "measured", "raw").alias("signal_value"),
    )


def requested_summary(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return summary statistics for each request's gap-filled signal, even if it has no values."""
    valid_requests, stats = _describe_distinct_requests(
        requests, reports, signal_summary
    )
    joined = valid_requests.join(stats, _REQUEST_PARAMS, "left").fillna({"n": 0})
    return joined.select(
        "request_id", "signal_name", *stats.drop(*_REQUEST_PARAMS).columns
    )


def requested_density(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the violin plot density of each request's gap-filled signal.

    Requests whose signal has fewer than two distinct values are omitted.
    """
    valid_requests, densities = _describe_distinct_requests(
        requests, reports, signal_density
    )
    joined = valid_requests.join(densities, _REQUEST_PARAMS)
    return joined.select("request_id", "signal_name", "grid_index", "x", "density")


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose signal is null or not selectable."""
    return requests.filter(~_is_selectable_signal())


def publish_requested_series(
    requests: DataFrame, reports: DataFrame, output: str
) -> DataFrame:
    """Publish the requested time series to ``series`` and invalid requests to ``rejected``."""
    series = requested_series(requests, reports)
    rejected = get_invalid_requests(requests)
    return publish_all(output, series=series, rejected=rejected)[0]


def _describe_distinct_requests(
    requests: DataFrame, reports: DataFrame, describe: Callable[..., DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid requests and the ``describe`` result for each distinct requested series."""
    valid_requests = _truncate_range_to_days(requests.filter(_is_selectable_signal()))
    distinct_requests = materialize(
        valid_requests.groupBy(*_REQUEST_PARAMS).agg(
            F.min("request_id").alias("request_id")
        )
    )
    stats = describe(
        requested_series(distinct_requests, reports), "signal_value", _REQUEST_KEYS
    )
    return valid_requests, distinct_requests.join(stats, "request_id").drop(
        "request_id"
    )


def _select_requested_reports(
    requests: DataFrame, reports: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the reports in each request's date range and an upper bound on rows per request.

    Each range is first expanded to the days on which its module reported. Reports are then joined
    on module and day, which reduces skew from high-volume modules and avoids pairing reports with
    ranges that exclude their day. If the request days are too large to broadcast, a Bloom filter
    prunes reports from other days before the shuffle.
    """
    day = F.col("_day")
    eligible = filter_transaction(main_units(reports)).withColumn(
        "_day", day_prefix("timestamp_text")
    )
    request_days = materialize(
        _truncate_range_to_days(requests)
        .join(group_sizes(eligible, ["mac_address", "_day"]), "mac_address")
        .filter((day >= F.col("start_date")) & (day < F.col("end_date")))
    )
    join_keys = ["mac_address", "_day"]
    row_count = request_days.count()
    lookup = request_days
    if not is_broadcastable(request_days, row_count):
        eligible = KeyBloomFilter(request_days.select(*join_keys), row_count).caught(
            eligible
        )
        lookup = request_days.hint("merge")
    selected = eligible.join(lookup, join_keys).filter(
        F.col("timestamp_text") > F.col("start_date")
    )
    sizes = request_days.groupBy("request_id").agg(
        F.sum(SIZE_COLUMN).alias(SIZE_COLUMN)
    )
    return selected.select("request_id", "signal_name", *reports.columns), sizes


def _truncate_range_to_days(requests: DataFrame) -> DataFrame:
    truncated_dates = {name: day_prefix(name) for name in ("start_date", "end_date")}
    return requests.select("request_id", *_REQUEST_PARAMS).withColumns(truncated_dates)


def _is_selectable_signal() -> Column:
    return F.coalesce(F.col("signal_name").isin(*SELECTABLE), F.lit(False))


def _requested_signal_value(signals: Iterable[str]) -> Column:
    cases = " ".join(f"WHEN '{signal}' THEN double({signal})" for signal in signals)
    return F.expr(f"CASE signal_name {cases} END")
