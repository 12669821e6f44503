"""Tests for running jobs from the CLI, including using one job's output as another's input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    arrow_table,
    column,
    messages,
    series,
    collect_sorted_rows,
    write_tables,
)
from thermofleet.cli import main
from thermofleet.sources.outputs import read_output


@pytest.fixture
def reports(tmp_path):
    rows = series("A", ambientt=[1, None, 3], hrs_comp=[4, 5, None]) + series(
        "B", ambientt=[9]
    )
    return f"{write_tables(tmp_path, telemetry=rows)}/telemetry.parquet"


def test_history_reads_output_cleaned_with_custom_fill_rules(spark, tmp_path, reports):
    main(
        [
            "clean",
            reports,
            f"{tmp_path}/cleaned",
            "--forward",
            "ambientt",
            "--interpolate",
        ]
    )
    date_args = ["--start", "2024-01-10", "--end", "2024-01-11"]
    main(
        [
            "history",
            f"{tmp_path}/cleaned",
            f"{tmp_path}/history",
            *date_args,
            "--mac",
            "A",
        ]
    )
    assert column(read_output(spark, f"{tmp_path}/history"), "ambientt", "seq") == [
        1,
        1,
        3,
    ]


def test_query_output_is_readable_by_external_tools(spark, tmp_path, reports, capsys):
    main(
        ["query", "device_accumulators", str(tmp_path), "--output", f"{tmp_path}/hours"]
    )
    main(["folders", f"{tmp_path}/hours"])
    output_table = pq.read_table(capsys.readouterr().out.strip()).sort_by("mac_address")
    assert output_table["hrs_comp"].to_pylist() == [5, None]


def test_every_query_is_listed_and_documented(capsys):
    main(["queries"])
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    for line in capsys.readouterr().out.splitlines():
        assert "| `{}` | {} |".format(*line.split(": ", 1)) in query_docs


def test_stream_processes_existing_input_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        arrow_table(series(comp_rly=[1, 0])), tmp_path / "inbox/first.parquet"
    )
    main(["stream", f"{tmp_path}/inbox", f"{tmp_path}/out", "--job", "online-sessions"])
    assert collect_sorted_rows(
        read_output(spark, f"{tmp_path}/out/table").select("reports")
    ) == [(2,)]


def test_lookup_reads_stored_history(spark, tmp_path, reports):
    main(["store-history", reports, f"{tmp_path}/stored"])
    date_args = ["--start", "2024-01-10", "--end", "2024-01-11"]
    main(["lookup", f"{tmp_path}/stored", "A", f"{tmp_path}/found", *date_args])
    assert column(read_output(spark, f"{tmp_path}/found"), "ambientt", "seq") == [
        1,
        2,
        3,
    ]


def test_upserted_table_requires_snapshot_for_external_tools(spark, tmp_path, capsys):
    write_tables(
        tmp_path,
        telemetry=series(record_id=["a"]),
        report_messages=messages('{"_id": "a"}'),
    )
    inputs = [f"{tmp_path}/{name}.parquet" for name in ("telemetry", "report_messages")]
    main(["upsert-messages", *inputs, f"{tmp_path}/out"])
    with pytest.raises(SystemExit, match="snapshot"):
        main(["folders", f"{tmp_path}/out/history"])
    main(["snapshot", f"{tmp_path}/out/history", f"{tmp_path}/plain"])
    main(["folders", f"{tmp_path}/plain"])
    assert pq.read_table(capsys.readouterr().out.strip())["origin"].to_pylist() == [
        "message"
    ]
