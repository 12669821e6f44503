"""Tests that physical plans prune scans, minimize shuffles and avoid Python UDFs."""

import re
from types import SimpleNamespace

import pytest

from thermofleet.alarms import counts
from thermofleet.catalogue import all_queries
from thermofleet.operators.gapfill import clean_telemetry
from thermofleet.plans.skew import LONG_GROUP_SETTING
from thermofleet.plans.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_dir,
)
from thermofleet.session import DEFAULTS, apply_defaults
from thermofleet.signals.grids import signal_rollups
from thermofleet.sources.tables import read_reports


def executed_plan(df, capsys):
    df.collect()
    capsys.readouterr()
    df.explain()
    return re.split(r"(?m)^\+- == Initial Plan", capsys.readouterr().out)[0]


@pytest.fixture
def plan_of(spark, samples, capsys):
    return lambda name: executed_plan(
        all_queries()[name](spark, samples / "sf0.001"), capsys
    )


def test_device_history_pushes_down_filters_and_uses_one_shuffle_and_sort(
    plan_of, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of("device_history")
    for pushed_filter in (
        "EqualTo(device_base_address,4736)",
        "LessThan(timestamp_text,2024-01-25)",
    ):
        assert pushed_filter in plan
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "unboundedfollowing" not in plan and "Python" not in plan


def test_signal_series_prunes_other_signal_columns(plan_of):
    plan = plan_of("signal_series")
    assert "comp_rly" in plan and "ambientt" not in plan


@pytest.mark.parametrize(
    "name", ["alarm_episodes", "compressor_cycles", "version_history"]
)
def test_run_detection_uses_one_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange") == 1


def test_all_rollup_grains_share_one_scan(spark, samples, capsys):
    rollups_df = signal_rollups(read_reports(spark, samples / "sf0.001"))
    assert executed_plan(rollups_df, capsys).count("FileScan") == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    for path in materialize(spark.range(3)).inputFiles():
        assert spark.conf.get(CHECKPOINT_SETTING) in path


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_apply_defaults_preserves_user_config(spark, setting):
    config_key = next(iter(DEFAULTS))
    setting(config_key, "77")
    assert apply_defaults(spark).conf.get(config_key) == "77"


def test_readers_do_not_modify_session_config(spark, samples):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    for name in ("clean_telemetry_no_fill", "document_field_census"):
        all_queries()[name](new_session, samples / "sf0.001")
    assert new_session.conf.getAll == original_conf


def test_sliced_clean_telemetry_scans_and_shuffles_reports_once(
    spark, samples, setting, capsys
):
    setting(LONG_GROUP_SETTING, 100)
    plan = executed_plan(
        clean_telemetry(read_reports(spark, samples / "sf0.001")), capsys
    )
    assert plan.count("FileScan parquet [record_id") == 1 and "ReusedExchange" in plan
    assert "Exchange" not in plan[: plan.index("Union")]


def test_alarm_sketch_merge_avoids_single_partition(
    spark, samples, monkeypatch, capsys
):
    materialized_dfs = []
    monkeypatch.setattr(
        counts, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    counts.frequent_alarms(read_reports(spark, samples / "sf0.001"))
    plan = executed_plan(materialized_dfs[0], capsys)
    assert "approx_top_k" in plan and "SinglePartition" not in plan
