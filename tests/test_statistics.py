"""Tests for distributions, sketches, sigma clipping and change points against reference results."""

from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.builders import at, frame, series, collect_sorted_rows, write_tables
from tests.compare import run_sql
from thermofleet.alarms.counts import frequent_alarms
from thermofleet.catalogue import with_shared_ctes
from thermofleet.fleet.modules import estimate_active_modules, daily_module_sketches
from thermofleet.fleet.queries import approx_active_devices
from thermofleet.operators.distributions import signal_density, signal_summary
from thermofleet.signals import queries
from thermofleet.signals.baselines import clipped_baselines
from thermofleet.signals.change_points import (
    find_optimal_segments,
    signal_change_points,
)

RNG = np.random.default_rng(11)
ROOM_TEMPERATURES = {
    "busy": np.concatenate(
        [RNG.normal(60, 5, 9000), RNG.exponential(30, 3000), [327.6]]
    ),
    "constant": np.full(7, 0.1),
    "single": np.array([-58.0]),
}


@pytest.fixture(scope="module")
def rooms_dir(tmp_path_factory):
    missing_values = [None, float("nan")]
    rows = [
        row
        for mac, values in ROOM_TEMPERATURES.items()
        for row in series(mac, ambientt=[*values, *missing_values])
    ]
    rows += series(None, ambientt=[1.0]) + series("busy", 4737, ambientt=[1.0])
    return write_tables(tmp_path_factory.mktemp("rooms"), telemetry=rows)


def test_ungrouped_summary_matches_numpy_and_density_integrates_to_one(
    spark, any_group_length
):
    values = [1, 1, 2, 4, 8, 8, 8, 30]
    reports_df = frame(spark, series(ambientt=[*values, None]))
    expected = [
        8,
        *np.percentile(values, [0, 25, 50, 75, 100]),
        7.75,
        np.std(values, ddof=1),
    ]
    assert list(signal_summary(reports_df, "ambientt").first()) == pytest.approx(
        expected
    )
    _, x, density = zip(
        *collect_sorted_rows(signal_density(reports_df, "ambientt", points=200)),
        strict=True,
    )
    assert np.trapezoid(density, x) == pytest.approx(1, abs=0.02)


def test_approximate_summary_is_within_rank_error_of_exact(spark):
    values_df = spark.range(10_001, numPartitions=3)
    exact, estimated = (
        signal_summary(values_df, "id", rank_error=e).first() for e in (0, 0.001)
    )
    assert estimated.asDict() == pytest.approx(exact.asDict(), abs=11)


def test_density_requires_two_distinct_values(spark):
    reports_df = frame(spark, series(ambientt=[0.1, 0.1, 0.1]))
    assert signal_density(reports_df, "ambientt").isEmpty()
    assert signal_summary(reports_df, "ambientt").select("mean", "stddev").first() == (
        0.1,
        0.0,
    )
    assert signal_summary(reports_df, "evaptemp").select("n", "median").first() == (
        0,
        None,
    )


def test_estimated_quartiles_are_within_one_percent_rank_error(spark, rooms_dir):
    rows = queries.approx_signal_quartiles(spark, rooms_dir).collect()
    groups = ROOM_TEMPERATURES | {
        None: np.concatenate(list(ROOM_TEMPERATURES.values()))
    }
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.mac_address]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate).sum() <= (p + 0.01) * row.n + 1
            assert (values <= estimate).sum() >= (p - 0.01) * row.n - 1


def test_binned_density_approximates_exact_kde(spark, rooms_dir):
    values = np.concatenate(list(ROOM_TEMPERATURES.values()))
    _, x, n, density = zip(
        *collect_sorted_rows(queries.approx_fleet_density(spark, rooms_dir)),
        strict=True,
    )
    exact = np.exp(-((np.array(x)[:, None] - values) ** 2) / 8).mean(axis=1) / np.sqrt(
        8 * np.pi
    )
    assert x == tuple(range(-50, 251)) and set(n) == {len(values)}
    assert density == pytest.approx(exact, abs=0.001 * exact.max())


def test_active_modules_are_estimated_within_five_percent(spark):
    # 5,000 modules report each day, 3,000 of which did not report the previous day.
    reports_df = spark.range(20_000).selectExpr(
        "string(id % 5000 + 3000 * (id DIV 5000)) AS mac_address",
        "string(date_add(DATE '2024-01-01', int(id DIV 5000))) AS timestamp_text",
    )
    _, report_counts, daily_estimates, trailing_estimates = zip(
        *collect_sorted_rows(
            estimate_active_modules(daily_module_sketches(reports_df), days_back=2)
        ),
        strict=True,
    )
    assert report_counts == (5000,) * 4 and daily_estimates == pytest.approx(
        report_counts, rel=0.05
    )
    assert trailing_estimates == pytest.approx((5000, 8000, 11_000, 11_000), rel=0.05)


def test_active_module_estimate_is_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = """
        SELECT event_day, count(*), count(DISTINCT mac_address), (
            SELECT count(DISTINCT mac_address) FROM reports earlier
            WHERE earlier.event_day BETWEEN today.event_day - 42 AND today.event_day
        )
        FROM reports today WHERE mac_address IS NOT NULL AND event_day IS NOT NULL
        GROUP BY event_day ORDER BY event_day
    """
    expected = run_sql(with_shared_ctes(exact_sql), awkward_dir).to_pylist()
    assert collect_sorted_rows(approx_active_devices(spark, awkward_dir)) == [
        (*r.values(),) for r in expected
    ]


def test_frequent_alarms_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    mac_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN '\"ü' ELSE string(id) END"
    reports_df = spark.range(90_000, numPartitions=2).selectExpr(
        f"{mac_expr} AS mac_address",
        "4736 AS device_base_address",
        "'A1 ' AS alarm_01",
        *(f"'' AS alarm_0{register}" for register in (2, 3, 4)),
    )
    assert collect_sorted_rows(frequent_alarms(reports_df)) == [
        ('"ü', "A1", pytest.approx(300, abs=90), 90_000),
        ("hot", "A1", pytest.approx(30_000, abs=90), 90_000),
    ]


def test_sigma_clipping_iterates_until_convergence(spark, any_group_length):
    groups = {
        "spiky": np.array([59.0, 60.0, 61.0] * 20 + [70, 327.6, -40]),
        **ROOM_TEMPERATURES,
    }
    del groups["busy"]
    rows = [
        row
        for mac, values in groups.items()
        for row in series(mac, ambientt=[*values, None])
    ]
    baselines = {
        row[0]: row[2:] for row in clipped_baselines(frame(spark, rows)).collect()
    }
    assert baselines.keys() == groups.keys()
    for mac, values in groups.items():
        inliers = values
        while (
            np.ptp(inliers)
            and (
                is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers = inliers[~is_outlier]
        stddev = inliers.std(ddof=1) if len(inliers) > 1 else None
        expected = (
            len(inliers),
            len(values) - len(inliers),
            inliers.mean(),
            stddev,
            inliers.min(),
            inliers.max(),
        )
        assert baselines[mac] == pytest.approx(expected)
    assert baselines["spiky"][1] == 3


@pytest.mark.parametrize("length", range(1, 10))
def test_segmentation_cost_matches_brute_force_minimum(length):
    values = np.random.default_rng(length).normal(120, 8, length)

    def compute_cost(segments):
        return sum(
            50 + values[start:end].var() * (end - start) for start, end in segments
        )

    candidates = (
        breakpoints
        for count in range(length)
        for breakpoints in combinations(range(1, length), count)
    )
    min_cost = min(
        compute_cost(pairwise([0, *breakpoints, length])) for breakpoints in candidates
    )
    assert compute_cost(
        find_optimal_segments(np.stack([values[::-1], values]), 50)[1]
    ) == pytest.approx(min_cost)


def test_change_points_detect_level_shift_in_daily_medians(spark):
    readings = {0: [119, 121], 1: [122, 122, 327], 5: [140, None], 6: [142]}
    timestamps = [at(day * 24 * 60) for day, values in readings.items() for _ in values]
    rows = series(
        timestamp_text=[*timestamps, "junk"], uphtrtmp=[*sum(readings.values(), []), 0]
    )
    daily_rows = collect_sorted_rows(signal_change_points(frame(spark, rows)))
    assert [
        (day.day, median, start.day, mean) for _, day, median, start, mean in daily_rows
    ] == [
        (10, 120, 10, 121),
        (11, 122, 10, 121),
        (15, 140, 15, 141),
        (16, 142, 15, 141),
    ]
