"""Tests for gap-filling rules, checked against hand-computed results and pandas."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import at, column, frame, series
from tests.compare import assert_same_rows
from thermofleet.operators import gapfill
from thermofleet.operators.columns import with_event_time
from thermofleet.schema import IDENTITIES, MEASURED, SERIES_KEYS, STATES, TIME_ORDER
from thermofleet.sources.tables import read_reports


@pytest.mark.parametrize(
    ("signal", "sent", "filled"),
    [
        ("comp_rly", [None, 1, None, 0, None], [None, 1, 1, 0, 0]),
        ("sw_versn", [None, "a", None, "", None], ["a", "a", "a", "", ""]),
        ("ambientt", [None, 10, None, None, 40, None], [None, 10, 20, 30, 40, 40]),
        ("ambientt", [1, float("nan"), 3], [1, 2, 3]),
        ("ambientt", [None, None, None], [None, None, None]),
        ("dresover", [1, None, 0], [1, None, 0]),
    ],
)
def test_clean_telemetry_applies_fill_rule_per_signal(spark, signal, sent, filled):
    reports = frame(spark, series(**{signal: sent}))
    signal_df = reports.select("record_id", *SERIES_KEYS, "timestamp_text", signal)
    assert column(gapfill.clean_telemetry(signal_df), signal) == filled


def test_interpolates_by_row_position_or_event_time(spark, any_group_length):
    timestamps = [at(0), at(1), at(100), "junk"]
    reports = frame(
        spark, series(timestamp_text=timestamps, ambientt=[0, None, 100, None])
    )
    by_position = gapfill.interpolate_linear(reports, ["ambientt"])
    assert column(by_position, "ambientt") == [0, 50, 100, None]
    by_time = gapfill.interpolate_by_time(reports, ["ambientt"])
    assert column(by_time, "ambientt") == [0, 1, 100, None]


def test_fill_does_not_propagate_across_series_or_null_keys(spark):
    rows = series("A", prodsern=[None]) + series("A", 4737, prodsern=["s"])
    rows += series("B", None, prodsern=["t", None]) + series(None, prodsern=[None, "u"])
    filled = gapfill.fill_both_ways(frame(spark, rows))
    assert column(filled, "prodsern") == [None, "s", "t", None, None, "u"]


def test_rules_keys_and_registers_are_configurable(spark):
    rows = [("a", 1, "eco", " X9 "), ("a", 2, None, None)]
    df = spark.createDataFrame(rows, ["unit id", "tick", "op.mode", "alarm_9"])
    filled = gapfill.fill_forward(
        df, ["op.mode", "absent"], keys=["unit id"], order=["tick"]
    )
    assert column(filled, "op.mode", "tick") == ["eco", "eco"]
    assert column(gapfill.strip_alarm_registers(df), "alarm_9", "tick") == ["X9", None]


def test_clean_telemetry_matches_pandas(spark, awkward_dir):
    reports = with_event_time(read_reports(spark, awkward_dir)).dropna(
        subset=list(SERIES_KEYS)
    )
    raw_pdf, cleaned_pdf = (
        df.toPandas()
        .sort_values(list(TIME_ORDER), na_position="first")
        .set_index("record_id")
        for df in (reports, gapfill.clean_telemetry(reports))
    )
    for _, group in raw_pdf.groupby(list(SERIES_KEYS)):
        for columns, expected in (
            (STATES, group[list(STATES)].ffill()),
            (IDENTITIES, group[list(IDENTITIES)].astype("string").ffill().bfill()),
            (MEASURED, group[list(MEASURED)].interpolate()),
        ):
            actual = cleaned_pdf.loc[group.index, list(columns)].astype(expected.dtypes)
            pd.testing.assert_frame_equal(actual, expected)


def test_clean_telemetry_is_idempotent_and_order_independent(spark, awkward_dir):
    reports = read_reports(spark, awkward_dir)
    cleaned_twice = gapfill.clean_telemetry(
        gapfill.clean_telemetry(reports.repartition(5, "ambientt"))
    )
    assert_same_rows(cleaned_twice, gapfill.clean_telemetry(reports))


def test_long_series_is_interpolated_across_multiple_partitions(spark, setting):
    # The rows are so small that AQE would otherwise coalesce the partitions.
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    num_rows = 600_001
    sparse_value_expr = "IF(id % 150000 = 0, id, NULL) AS v"
    sparse = spark.range(num_rows).selectExpr("'A' AS unit", "id", sparse_value_expr)
    filled = gapfill.interpolate_linear(sparse, ["v"], keys=["unit"], order=["id"])
    partition_counts = (
        filled.where("v = id").groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == num_rows
    assert max(row["count"] for row in partition_counts) < num_rows / 2
