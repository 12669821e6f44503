"""Tests that catalogue queries match their SQL definitions and handle empty or extreme input."""

from concurrent.futures import Future, ThreadPoolExecutor
from itertools import cycle

import pyarrow as pa
import pytest

from tests.awkward_fleet import build_edge_case_tables
from tests.builders import changed_setting, write_tables
from tests.compare import assert_same_rows, run_sql
from thermofleet.catalogue import Query, all_queries, sql_definition
from thermofleet.plans.skew import LONG_GROUP_SETTING
from thermofleet.schema import (
    DISCRETE_STATES,
    MEASURED,
    NUMERIC_SIGNALS,
    NUMERIC_STATES,
)
from thermofleet.signals.queries import fleet_signal_summary

QUERIES = list(all_queries().values())
parametrize_all_queries = pytest.mark.parametrize("query", QUERIES)
parametrize_sql_queries = pytest.mark.parametrize(
    "query", list(filter(sql_definition, QUERIES))
)


def submit_selected_queries(request, spark, data_dir) -> dict[Query, Future]:
    """Concurrently run the queries of all selected tests that use the requesting fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    queries = [item.callspec.params["query"] for item in test_items]
    with ThreadPoolExecutor(6) as pool:
        return {
            q: pool.submit(lambda q=q: q(spark, str(data_dir)).toArrow())
            for q in queries
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, samples):
    return submit_selected_queries(request, spark, samples / "sf0.001")


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with (
        changed_setting(spark, LONG_GROUP_SETTING, "24"),
        changed_setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"),
    ):
        return submit_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    return submit_selected_queries(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture(scope="module")
def on_extremes(request, spark, tmp_path_factory):
    tables = build_edge_case_tables()
    extreme_values = cycle(
        [float("inf"), -float("inf"), 1.7e308, -1.7e308, 5e-324, -0.0, 0.0]
    )
    extreme_timestamps = cycle(
        ["0001-01-01T00:00:00+18:00", "1582-10-10", "9999-12-31T23:59:59.999999-18:00"]
    )
    for report in tables["telemetry"][::9]:
        report |= {signal: next(extreme_values) for signal in NUMERIC_STATES + MEASURED}
        report |= dict.fromkeys(DISCRETE_STATES, -(2**31)) | {
            "alarm_01": "\0 " + "x" * 100_000
        }
    for report in tables["telemetry"][::13]:
        report["timestamp_text"] = next(extreme_timestamps)
    tables["devices"].append({"mac_address": "M1", "lat": float("inf"), "lon": -1e300})
    extreme_bounds = {
        "south": -float("inf"),
        "north": float("inf"),
        "west": 1e300,
        "east": -1e300,
    }
    tables["map_selections"].append(
        {"selection_id": 2**63 - 1, "bounds": extreme_bounds}
    )
    return submit_selected_queries(
        request, spark, write_tables(tmp_path_factory.mktemp("extreme"), **tables)
    )


@parametrize_sql_queries
def test_query_matches_sql_on_sample_data(on_sample, samples, query):
    assert_same_rows(
        on_sample[query].result(), run_sql(sql_definition(query), samples / "sf0.001")
    )


@parametrize_sql_queries
def test_query_matches_sql_on_edge_cases_with_slicing_and_non_utc_time_zone(
    on_awkward, awkward_dir, query
):
    expected = run_sql(sql_definition(query), awkward_dir)
    assert expected.num_rows
    assert_same_rows(on_awkward[query].result(), expected)


@parametrize_all_queries
def test_query_returns_typed_schema_on_empty_tables(on_empty, query):
    result = on_empty[query].result()
    assert pa.null() not in result.schema.types
    assert result.num_rows == (
        len(NUMERIC_SIGNALS) if query is fleet_signal_summary else 0
    )


@parametrize_all_queries
def test_query_does_not_fail_on_extreme_values(on_extremes, query):
    on_extremes[query].result()
