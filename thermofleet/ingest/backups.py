"""Select the latest backup of each record and reconcile it against the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.functions.times import parse_timestamp_utc
from thermofleet.operators.ordering import first_per_group
from thermofleet.schema import REPORT_COLUMNS
from thermofleet.sources.dumps import read_dumps
from thermofleet.sources.outputs import publish


def load_documents_with_ids(
    spark: SparkSession, folder: str, quarantine_path: str
) -> DataFrame:
    """Load dump documents that have a record ID, quarantining the rest and any corrupt files."""
    documents, corrupt_files = read_dumps(spark, folder)
    missing_id = documents.filter("record_id IS NULL").select(
        "file_name", "doc_index", F.lit("no record id").alias("reason")
    )
    publish(
        corrupt_files.unionByName(missing_id, allowMissingColumns=True), quarantine_path
    )
    return documents.filter("record_id IS NOT NULL")


def get_latest_backups(documents: DataFrame) -> DataFrame:
    """Return the most recently backed-up document for each record ID."""
    latest_first = [F.desc("modified_at"), F.desc("file_name"), F.desc("doc_index")]
    return first_per_group(documents, ["record_id"], latest_first)


def audit_backups(reports: DataFrame, folder: str, output: str) -> DataFrame:
    """Compare each record with its latest backup.

    Publishes per-record results to ``records`` and counts per status to ``statuses``. The status is
    ``equal``, ``differs`` (see ``differing_columns``), ``not_backed_up`` or ``only_in_backup``.
    Timestamps for the same instant are equal regardless of format. Corrupt files and documents
    without an ID are listed in ``quarantine``.
    """
    documents = load_documents_with_ids(
        reports.sparkSession, folder, f"{output}/quarantine"
    )
    content = F.struct(*REPORT_COLUMNS[1:])
    backups = (
        get_latest_backups(documents)
        .select(
            "record_id",
            F.col("file_name").alias("backup_file"),
            content.alias("backup"),
        )
        .join(documents.groupBy("record_id").count(), "record_id")
    )
    diff_cols = F.array_compact(
        F.array(*map(_name_if_different, sorted(REPORT_COLUMNS[1:])))
    )
    status_sql = """CASE WHEN backup IS NULL THEN 'not_backed_up'
        WHEN report IS NULL THEN 'only_in_backup'
        WHEN size(differing) > 0 THEN 'differs' ELSE 'equal' END"""
    audited = (
        reports.select("record_id", content.alias("report"))
        .join(backups, "record_id", "full")
        .withColumn(
            "differing",
            F.when(F.isnotnull("report") & F.isnotnull("backup"), diff_cols),
        )
        .selectExpr(
            "record_id",
            f"{status_sql} AS status",
            "zeroifnull(count) AS backup_copies",
            "backup_file",
            "coalesce(differing, array()) AS differing_columns",
        )
    )
    records = publish(audited, f"{output}/records")
    publish(
        records.groupBy("status").agg(F.count("*").alias("records")),
        f"{output}/statuses",
    )
    return records


def _name_if_different(column: str) -> Column:
    report_col = F.col("report")[column]
    backup_col = F.col("backup")[column]
    differs = ~report_col.eqNullSafe(backup_col)
    if column == "timestamp_text":
        differs &= ~(
            parse_timestamp_utc(report_col) == parse_timestamp_utc(backup_col)
        ).eqNullSafe(True)
    return F.when(differs, column)
