"""Tests that outputs and stored tables commit atomically and stay intact after failed writes."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.compare import rows_written
from thermofleet.plans.concurrency import run_concurrently
from thermofleet.plans.workspace import materialize, releasing_tables
from thermofleet.sources import stored_table
from thermofleet.sources.outputs import export_records, publish, read_output
from thermofleet.sources.stored_table import BUCKETS_CONFIG_KEY, StoredTable
from thermofleet.sources.versions import VersionLog


def numbers(spark, *ids, value="old"):
    return spark.createDataFrame([(key, value) for key in ids], "id long, value string")


def make_failing_df(spark):
    return numbers(spark, 1).withColumn(
        "value", F.raise_error("lost executor").cast("string")
    )


def test_publish_replaces_output_only_on_success(spark, tmp_path):
    first_df = publish(numbers(spark, 1, 2), tmp_path)
    with pytest.raises(PySparkException):
        publish(make_failing_df(spark), tmp_path)
    assert read_output(spark, tmp_path).count() == 2

    publish(numbers(spark, 3, value="new"), tmp_path)
    assert collect_sorted_rows(read_output(spark, tmp_path)) == [(3, "new")]
    assert first_df.count() == 2
    log = VersionLog(spark, tmp_path)
    assert any(folder in first_df.inputFiles()[0] for folder in log.obsolete_folders())
    assert not set(log.obsolete_folders()) & set(log.current_folders())


def test_export_records_writes_explicit_nulls(spark, tmp_path):
    df = spark.createDataFrame(
        [(None, float("nan"), ' "ü"\n')], "a int, b double, c string"
    )
    assert collect_sorted_rows(export_records(df, tmp_path)) == [(None, None, ' "ü"\n')]
    (folder,) = VersionLog(spark, tmp_path).current_folders()
    lines = b"".join(map(Path.read_bytes, Path(folder).glob("*.json"))).splitlines()
    assert list(map(json.loads, lines)) == [{"a": None, "b": None, "c": ' "ü"\n'}]


def open_stored_table(spark, path):
    return StoredTable(spark, path, ["id"], F.col("id"))


def test_upsert_writes_only_incoming_rows_and_replaces_all_rows_per_key(
    spark, tmp_path
):
    table = open_stored_table(spark, tmp_path)
    table.put(numbers(spark, None, 7, *range(40)))
    snapshot_df = table.read()
    with rows_written(tmp_path) as written:
        table.put(numbers(spark, None, 7, value="new"))

    expected = [
        (key, "new" if key in (None, 7) else "old") for key in (None, *range(40))
    ]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_output(spark, tmp_path))
        == expected
    )
    assert len(written) == 2
    assert snapshot_df.filter("value = 'new'").isEmpty()

    matched_df = table.matching(numbers(spark, 7))
    assert collect_sorted_rows(matched_df) == [(7, "new")]
    scanned_files = set(matched_df.inputFiles()) & set(table.read().inputFiles())
    assert len({Path(file).parent.name for file in scanned_files}) == 1


def test_small_layers_are_compacted_without_rewriting_base_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MOST_LAYERS", 3)
    table = open_stored_table(spark, tmp_path)
    table.put(spark.range(20_000).withColumn("value", F.lit("old")))
    with rows_written(tmp_path) as written:
        for update in range(6):
            table.put(numbers(spark, 0, update + 1, value=f"update {update}"))
    assert len(VersionLog(spark, tmp_path).current["layers"]) <= 3 and len(written) < 30
    expected_updates = [
        (0, "update 5"),
        *((update + 1, f"update {update}") for update in range(6)),
    ]
    assert (
        collect_sorted_rows(table.read().filter("value != 'old'")) == expected_updates
    )

    table.compact()
    assert (
        spark.read.parquet(*VersionLog(spark, tmp_path).current_folders()).count()
        == 20_000
    )


def test_table_writes_one_file_per_bucket_and_keeps_initial_bucket_count(
    spark, tmp_path, setting
):
    setting(BUCKETS_CONFIG_KEY, 12)
    open_stored_table(spark, tmp_path).put(numbers(spark, *range(200)))
    assert len(read_output(spark, tmp_path).inputFiles()) == 12

    setting(BUCKETS_CONFIG_KEY, 5)
    open_stored_table(spark, tmp_path).put(numbers(spark, 1, 2, 3, value="new"))
    assert read_output(spark, tmp_path).count() == 200
    assert (
        open_stored_table(spark, tmp_path).matching(numbers(spark, 3, 4, 5)).count()
        == 3
    )


def test_failed_upsert_is_neither_visible_nor_recorded(spark, tmp_path):
    open_stored_table(spark, tmp_path).put(numbers(spark, 1), step=0)
    with pytest.raises(PySparkException):
        open_stored_table(spark, tmp_path).put(make_failing_df(spark), step=1)
    reopened = open_stored_table(spark, tmp_path)
    assert collect_sorted_rows(reopened.read()) == [(1, "old")]
    assert reopened.has_step(0) and not reopened.has_step(1)


def test_concurrent_writer_cannot_overwrite_earlier_commit(spark, tmp_path):
    first_writer = open_stored_table(spark, tmp_path)
    second_writer = open_stored_table(spark, tmp_path)
    first_writer.put(numbers(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.put(numbers(spark, 2))
    assert collect_sorted_rows(read_output(spark, tmp_path)) == [(1, "old")]


def test_empty_table_keeps_schema_and_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_output(spark, tmp_path)
    open_stored_table(spark, tmp_path).put(numbers(spark))
    assert read_output(spark, tmp_path).columns == ["id", "value"]


def test_version_log_finds_latest_version_after_each_commit(spark, tmp_path):
    for version in range(1, 19):
        VersionLog(spark, tmp_path).commit({"number": version})
        assert VersionLog(spark, tmp_path).current == {"number": version}


def test_releasing_tables_deletes_only_tables_materialized_in_its_scope(spark):
    outer_df = materialize(numbers(spark, 1))
    with releasing_tables(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        files = [Path(file.removeprefix("file://")) for file in scoped_df.inputFiles()]
        assert all(map(Path.exists, files))
    assert not any(map(Path.exists, files)) and outer_df.count() == 1
