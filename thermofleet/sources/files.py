"""Read dump and registry files from directories, or from archive tables with one file per row."""

import math
import os
import re
from base64 import urlsafe_b64encode
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.plans.workspace import new_run_dir
from thermofleet.sources.storage import Storage
from thermofleet.sources.tables import read_table

# An unpacked file encodes its original mtime and name in its path. Object stores cannot set an
# mtime, and an archived name may be one that Spark treats as hidden or that allows path traversal.
_UNPACKED_NAME_PATTERN = r"\Aunpacked@(-?\d+)@(.*)\z"
_MAX_NAME_LENGTH = 200

# Hidden paths that Spark's readers skip, and the checksum, marker and temp files Hadoop writes.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))")
_HADOOP_ARTIFACT_PATTERN = re.compile(
    r"(^|/)(\.[^/]*\.crc$|_SUCCESS$|_temporary/)|\._COPYING_$"
)

_FILE_SCHEMA = "path string, micros long, length long, content binary"


def read_files(
    spark: SparkSession, folder: str, most_bytes: float = math.inf
) -> DataFrame:
    """Return one row per file under a directory, including empty and hidden (``_``, ``.``) files.

    The columns are ``file_name`` (relative to the directory), ``modified_at``, ``path``, ``length``
    and ``content``. Only rely on ``content`` for files no larger than ``most_bytes``.
    """
    root = Storage(spark, str(folder)).root
    scanned_df = spark.read.load(str(folder), "binaryFile", recursiveFileLookup=True)
    # Find the files that scan skips on the executors: list the top level, then each subdirectory.
    skipped_df = (
        spark.range(1, numPartitions=1)
        .mapInArrow(partial(_list_subfolders, root), "folder string")
        .repartition("folder")
        .mapInArrow(partial(_read_skipped_files, root, most_bytes), _FILE_SCHEMA)
        .withColumn("micros", F.timestamp_micros("micros"))
    )
    files_df = scanned_df.union(skipped_df).withColumnRenamed(
        "modificationTime", "modified_at"
    )
    return _with_original_names(files_df, root)


def unpack_archive(archive_df: DataFrame, content_col: str, folder: str) -> str:
    """Write each row of an archive table to a file in a new directory and return the directory.

    ``archive_df`` must have ``file_name``, ``modified_at`` and the column named by ``content_col``.
    Files are written on the executors, and task retries are idempotent.
    """
    storage = Storage(archive_df.sparkSession, str(folder))
    storage.make_root()
    files_df = archive_df.select(
        "file_name", F.unix_micros("modified_at"), F.col(content_col).cast("binary")
    )
    files_df.hint("rebalance").mapInArrow(
        partial(_write_files, storage.root), "files long"
    ).count()
    return str(folder)


def unpack_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Unpack the ``dump_files`` or ``registry_files`` table into the shared workspace."""
    archive_df = read_table(spark, data_dir, table_name)
    return unpack_archive(
        archive_df, archive_df.columns[-1], new_run_dir(spark, table_name)
    )


def resolve_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _list_subfolders(
    root: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = resolve_arrow_filesystem(root)
    if filesystem.get_file_info(root_path).type == fs.FileType.Directory:
        subfolders = [
            entry.path
            for entry in filesystem.get_file_info(fs.FileSelector(root_path))
            if not entry.is_file
        ]
        yield pa.record_batch({"folder": [root_path, *subfolders]})


def _read_skipped_files(
    root: str, most_bytes: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = resolve_arrow_filesystem(root)
    for folder in (
        folder for batch in batches for folder in batch["folder"].to_pylist()
    ):
        for entry in filesystem.get_file_info(
            fs.FileSelector(folder, recursive=folder != root_path)
        ):
            relative_path = entry.path[len(root_path) + 1 :]
            is_data_file = entry.is_file and not _HADOOP_ARTIFACT_PATTERN.search(
                relative_path
            )
            if is_data_file and (
                not entry.size or _HIDDEN_PATH_PATTERN.search(relative_path)
            ):
                with filesystem.open_input_file(entry.path) as stream:
                    content = stream.read() if entry.size <= most_bytes else b""
                metadata = {
                    "path": f"{root}/{relative_path}",
                    "micros": entry.mtime_ns // 1_000_000 * 1000,
                }
                yield pa.RecordBatch.from_pylist(
                    [metadata | {"length": entry.size, "content": content}]
                )


def _with_original_names(files_df: DataFrame, root: str) -> DataFrame:
    relative_path = F.substr("path", F.lit(len(root) + 2))
    mtime_micros, encoded_name = (
        F.regexp_extract(relative_path, _UNPACKED_NAME_PATTERN, group)
        for group in (1, 2)
    )
    original_name = F.unbase64(F.translate(encoded_name, "-_/@", "+/")).cast("string")
    return files_df.withColumns(
        {
            "file_name": F.when(mtime_micros != "", original_name).otherwise(
                relative_path
            ),
            "modified_at": F.coalesce(
                F.timestamp_micros(mtime_micros.try_cast("long")), "modified_at"
            ),
        }
    )


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = resolve_arrow_filesystem(folder)
    for batch in batches:
        for file_name, mtime_micros, content in zip(*batch.columns, strict=True):
            encoded_name = urlsafe_b64encode(file_name.as_py().encode()).decode()
            segments = [
                encoded_name[i : i + _MAX_NAME_LENGTH]
                for i in range(0, len(encoded_name), _MAX_NAME_LENGTH)
            ]
            path = f"{root_path}/unpacked@{mtime_micros.as_py()}@{'/@'.join(segments)}"
            if len(segments) > 1:
                filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})
