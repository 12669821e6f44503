"""Command-line interface with one subcommand per job."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from thermofleet import schema
from thermofleet.catalogue import all_queries
from thermofleet.fleet.counters import compute_device_counters
from thermofleet.fleet.overview import refresh_fleet_overview
from thermofleet.history.cleaned import add_load
from thermofleet.history.devices import device_history
from thermofleet.history.documents import load_history_from_documents
from thermofleet.history.heaters import heater_history
from thermofleet.history.lookups import read_module_reports, store_history
from thermofleet.history.view import chart_dumps, refresh_device_view
from thermofleet.ingest.backups import audit_backups
from thermofleet.ingest.dumps import ingest_bson_dump
from thermofleet.ingest.history import restore_dumps, upsert_messages
from thermofleet.ingest.messages import ingest_messages
from thermofleet.ingest.registry import load_device_registry, upsert_registry
from thermofleet.operators.columns import drop_envelope
from thermofleet.operators.gapfill import FillRules, clean_telemetry
from thermofleet.quality.reports import validate_reports
from thermofleet.session import apply_defaults
from thermofleet.sources.outputs import export_records, publish, read_input
from thermofleet.sources.versions import VersionLog
from thermofleet.streaming import ingest, revisions, summaries
from thermofleet.streaming.runner import run_available_now, read_inbox

Command = Callable[[SparkSession, Namespace], None]

_STREAM_JOBS = {
    "messages": ingest.ingest_messages,
    "alarm-breakdown": summaries.alarm_breakdown,
    "fleet-maxima": summaries.fleet_maxima,
    "latest-signals": summaries.latest_signals,
    "signal-windows": summaries.signal_windows,
    "online-sessions": summaries.online_sessions,
    "state-fill": revisions.state_fill,
    "alarm-transitions": revisions.alarm_transitions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    builder = SparkSession.builder.appName("thermofleet").config(
        "spark.ui.enabled", "false"
    )
    args.run(
        SparkSession.getActiveSession() or apply_defaults(builder.getOrCreate()), args
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "thermofleet", description="Spark jobs for water heater telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *path_args: str
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser.add_argument

    add_command("ingest-dumps", _ingest_dumps, "dump_folder", "output")
    add_command("ingest-messages", _ingest_messages, "messages", "output")
    add_command("load-registry", _load_registry, "registry_folder", "output")
    add_command("restore-dumps", _restore_dumps, "reports", "dump_folder", "output")
    add_command("audit-backups", _audit_backups, "reports", "dump_folder", "output")
    add_command(
        "upsert-registry", _upsert_registry, "devices", "registry_folder", "output"
    )
    add_command("validate", _validate, "reports", "output")
    add_command("export", _export, "reports", "output")
    add_command(
        "fleet-overview", _fleet_overview, "reports", "registry_folder", "output"
    )
    add_command("snapshot", _snapshot, "table", "output")
    add_command("store-history", _store_history, "reports", "output")

    add_arg = add_command("upsert-messages", _upsert_messages)
    add_arg(
        "reports", nargs="?", help="leave out once they are stored and have not changed"
    )
    add_arg("messages")
    add_arg("output")

    add_arg = add_command("clean", _clean, "reports", "output")
    add_arg("--no-fill", action="store_true", help="only strip the alarm registers")
    add_arg("--forward", nargs="*", default=schema.STATES, metavar="COLUMN")
    add_arg("--both-ways", nargs="*", default=schema.IDENTITIES, metavar="COLUMN")
    add_arg("--interpolate", nargs="*", default=schema.MEASURED, metavar="COLUMN")

    add_arg = add_command("add-load", _add_load, "reports", "output")
    add_arg("--number", type=int, required=True, help="one that no other load has")

    add_arg = add_command("history", _history, "reports", "output")
    add_arg("--start", type=date.fromisoformat, required=True, help="the first day")
    add_arg(
        "--end", type=date.fromisoformat, required=True, help="the day after the last"
    )
    add_arg(
        "--base",
        type=int,
        default=schema.MAIN_BASE_ADDRESS,
        help="the units' base address",
    )
    add_arg("--mac", help="one module instead of the fleet")
    add_arg("--where", help="a further SQL condition on the raw reports")
    add_arg("--cap", type=int, help="the most reports per module")

    add_arg = add_command("lookup", _lookup, "stored_history", "mac", "output")
    add_arg("--start", type=date.fromisoformat, required=True, help="the first day")
    add_arg(
        "--end", type=date.fromisoformat, required=True, help="the day after the last"
    )

    add_arg = add_command("clean-documents", _clean_documents, "json_folder", "output")
    add_arg(
        "--where", help="a SQL condition in place of the one on the main base address"
    )

    add_arg = add_command("heater-history", _heater_history, "reports", "output")
    add_arg("--serial", help="one heater instead of all")

    add_arg = add_command("counters", _counters, "reports", "output")
    add_arg("--counters", nargs="+", default=schema.COUNTERS, metavar="COLUMN")
    add_arg("--mac", help="one module instead of the fleet")

    for add_arg in (
        add_command("device-view", _device_view, "reports", "devices", "output"),
        add_command("chart-dumps", _chart_dumps, "dump_folder", "output"),
    ):
        add_arg(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="the last day shown",
        )
        add_arg(
            "--signal",
            choices=schema.SELECTABLE,
            default=schema.DEFAULT_SIGNAL,
            metavar="NAME",
        )

    add_arg = add_command("stream", _stream, "inbox", "output")
    add_arg("--job", choices=_STREAM_JOBS, required=True)
    add_arg("--devices", help="the registry, which alarm-breakdown needs")
    add_arg("--files-per-batch", type=int)
    add_arg(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )

    add_arg = add_command("query", _query)
    add_arg("name", choices=all_queries(), metavar="name")
    add_arg("data_dir")
    add_arg(
        "--output", help="publish the result here instead of showing its first rows"
    )
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )

    add_arg = add_command("folders", _folders, "output")
    add_arg(
        "--obsolete",
        action="store_true",
        help="list those that are no longer used instead",
    )
    return parser


def _ingest_dumps(spark: SparkSession, args: Namespace) -> None:
    """Decode a directory of BSON dumps into a table."""
    ingest_bson_dump(spark, args.dump_folder, args.output)


def _ingest_messages(spark: SparkSession, args: Namespace) -> None:
    """Parse JSON report messages into a table partitioned by day."""
    ingest_messages(read_input(spark, args.messages), args.output)


def _load_registry(spark: SparkSession, args: Namespace) -> None:
    """Flatten a directory of registry files into a table."""
    load_device_registry(spark, args.registry_folder, args.output)


def _restore_dumps(spark: SparkSession, args: Namespace) -> None:
    """Backfill a history table with records found only in the dumps."""
    restore_dumps(read_input(spark, args.reports), args.dump_folder, args.output)


def _upsert_messages(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of messages into a history table."""
    reports = read_input(spark, args.reports) if args.reports else None
    upsert_messages(reports, read_input(spark, args.messages), args.output)


def _audit_backups(spark: SparkSession, args: Namespace) -> None:
    """Compare every record with its latest backup."""
    audit_backups(read_input(spark, args.reports), args.dump_folder, args.output)


def _upsert_registry(spark: SparkSession, args: Namespace) -> None:
    """Upsert entries from registry files into a registry table."""
    upsert_registry(read_input(spark, args.devices), args.registry_folder, args.output)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate reports and split them into accepted and quarantined records."""
    validate_reports(read_input(spark, args.reports), args.output)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write reports without their account envelope as gzipped JSON lines."""
    export_records(
        drop_envelope(read_input(spark, args.reports)), args.output, compression="gzip"
    )


def _fleet_overview(spark: SparkSession, args: Namespace) -> None:
    """Publish the fleet's versions, alarm counts and map points."""
    refresh_fleet_overview(
        read_input(spark, args.reports), args.registry_folder, args.output
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Fill missing values in all reports and strip their alarm registers."""
    rules = FillRules(args.forward, args.both_ways, args.interpolate)
    publish(
        clean_telemetry(read_input(spark, args.reports), not args.no_fill, rules),
        args.output,
    )


def _add_load(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental load of new and late-arriving reports into a cleaned history table."""
    add_load(read_input(spark, args.reports), args.number, args.output)


def _history(spark: SparkSession, args: Namespace) -> None:
    """Publish the cleaned history for a date range."""
    reports = read_input(spark, args.reports)
    filters = {"mac": args.mac, "base": args.base, "where": args.where, "cap": args.cap}
    publish(device_history(reports, args.start, args.end, **filters), args.output)


def _store_history(spark: SparkSession, args: Namespace) -> None:
    """Store reports by day and module for efficient lookups."""
    store_history(read_input(spark, args.reports), args.output)


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Publish one module's cleaned history without a full scan of the history table."""
    reports = read_module_reports(
        spark, args.stored_history, args.mac, args.start, args.end
    )
    publish(device_history(reports, args.start, args.end), args.output)


def _clean_documents(spark: SparkSession, args: Namespace) -> None:
    """Publish the cleaned history from a JSON export of the report store."""
    publish(
        load_history_from_documents(spark, args.json_folder, args.where), args.output
    )


def _heater_history(spark: SparkSession, args: Namespace) -> None:
    """Publish each heater's cleaned history across its module swaps."""
    publish(heater_history(read_input(spark, args.reports), args.serial), args.output)


def _chart_dumps(spark: SparkSession, args: Namespace) -> None:
    """Ingest a directory of BSON dumps and publish the device view for its modules."""
    chart_dumps(spark, args.dump_folder, args.output, args.as_of, args.signal)


def _counters(spark: SparkSession, args: Namespace) -> None:
    """Publish the lifetime run hours of each component."""
    publish(
        compute_device_counters(
            read_input(spark, args.reports), args.counters, args.mac
        ),
        args.output,
    )


def _device_view(spark: SparkSession, args: Namespace) -> None:
    """Publish the series, panels, distribution and counters of every registered module."""
    reports = read_input(spark, args.reports)
    devices = read_input(spark, args.devices)
    refresh_device_view(reports, devices, args.output, args.as_of, args.signal)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as Parquet files arrive in a directory."""
    if (args.job == "alarm-breakdown") != bool(args.devices):
        raise SystemExit(
            "--devices goes with --job alarm-breakdown, and with no other job"
        )
    input_schema = (
        schema.REPORT_MESSAGES_SCHEMA
        if args.job == "messages"
        else schema.TELEMETRY_SCHEMA
    )
    input_stream = read_inbox(spark, args.inbox, input_schema, args.files_per_batch)
    registry_args = [read_input(spark, args.devices)] if args.devices else []
    writer = _STREAM_JOBS[args.job](input_stream, args.output, *registry_args)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        publish(result, args.output)
    else:
        result.show()


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Publish a snapshot of an incrementally updated table as plain Parquet."""
    publish(read_input(spark, args.table), args.output)


def _folders(spark: SparkSession, args: Namespace) -> None:
    """List the directories that contain an output's current files."""
    version_log = VersionLog(spark, args.output)
    if not args.obsolete and len(version_log.current_entry().get("layers", [])) > 1:
        raise SystemExit(
            "This table's files also hold replaced rows; take a snapshot of it first"
        )
    for folder in (
        version_log.obsolete_folders()
        if args.obsolete
        else version_log.current_folders()
    ):
        print(folder)
