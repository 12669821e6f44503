"""Decode dump files of concatenated BSON report documents into typed rows."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermofleet.plans.workspace import materialize
from thermofleet.schema import DOCUMENT_FIELDS, TELEMETRY_SCHEMA
from thermofleet.sources.bson_fields import Scalar, iter_documents
from thermofleet.sources.dump_blocks import (
    Batches,
    read_block_content,
    split_into_blocks,
    iter_rows,
)
from thermofleet.sources.files import read_files

# Target block size. Larger files are split into blocks and decoded in parallel.
BLOCK_BYTES = 8 * 1024 * 1024

_ROWS_PER_BATCH = 5_000
_INT_RANGE = range(-(2**31), 2**31)

_LOCATION_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("modified_at", "timestamp")
    .add("doc_index", "long")
    .add("byte_offset", "long")
    .add("reason", "string")
)
_ARROW_LOCATION_SCHEMA = to_arrow_schema(_LOCATION_SCHEMA)


def read_dumps(
    spark: SparkSession,
    dump_dir: str,
    block_bytes: int = BLOCK_BYTES,
    schema: StructType = TELEMETRY_SCHEMA,
) -> tuple[DataFrame, DataFrame]:
    """Decode every dump under ``dump_dir`` and return ``(documents, corrupt_files)``.

    Only the documents before a file's first corrupt one are returned. Documents have ``file_name``,
    ``modified_at``, ``doc_index`` and the string, int and double columns of ``schema``; corrupt
    files have ``file_name``, ``doc_index``, ``byte_offset`` and ``reason``.
    """
    blocks = split_into_blocks(read_files(spark, dump_dir, block_bytes), block_bytes)
    decode = partial(_decode_blocks, to_arrow_schema(schema))
    decoded = materialize(
        blocks.mapInArrow(decode, StructType(_LOCATION_SCHEMA.fields + schema.fields))
    )
    corrupt_files = materialize(
        decoded.where(F.col("reason").isNotNull())
        .groupBy("file_name")
        .agg(F.min(F.struct("doc_index", "byte_offset", "reason")).alias("fault"))
    )
    # Filter after decoding, since a task cannot tell if an earlier block of its file was corrupt.
    before_first_error = F.coalesce(
        F.col("doc_index") < F.col("fault.doc_index"), F.lit(True)
    )
    documents = decoded.join(corrupt_files, "file_name", "left").where(
        before_first_error
    )
    return documents.drop("byte_offset", "reason", "fault"), corrupt_files.select(
        "file_name", "fault.*"
    )


def _decode_blocks(schema: pa.Schema, batches: Batches) -> Batches:
    locations, documents = [], []
    for block in iter_rows(batches):
        decoded = enumerate(
            iter_documents(read_block_content(block)), block["first_index"]
        )
        for doc_index, (offset, fields, error) in decoded:
            file_metadata = block["file_name"], block["modified_at"]
            locations.append(
                (*file_metadata, doc_index, block["start"] + offset, error)
            )
            documents.append(fields)
            if len(locations) == _ROWS_PER_BATCH:
                yield _build_record_batch(schema, locations, documents)
                locations, documents = [], []
    if locations:
        yield _build_record_batch(schema, locations, documents)


def _build_record_batch(
    schema: pa.Schema, locations: list[tuple], documents: list[dict[str, Scalar]]
) -> pa.RecordBatch:
    columns = {
        column.name: pa.array(values, column.type)
        for column, values in zip(
            _ARROW_LOCATION_SCHEMA, zip(*locations, strict=True), strict=True
        )
    }
    for column in schema:
        source_field = DOCUMENT_FIELDS.get(column.name, column.name.upper())
        columns[column.name] = _to_typed_array(
            [fields.get(source_field) for fields in documents], column.type
        )
    return pa.record_batch(columns)


def _to_typed_array(values: list[Scalar], data_type: pa.DataType) -> pa.Array:
    """Build an Arrow array of ``data_type``, replacing incompatible values and NaN with null."""
    if pa.types.is_string(data_type):
        values = [v if type(v) is str else None for v in values]
    elif pa.types.is_integer(data_type):
        values = [v if type(v) is int and v in _INT_RANGE else None for v in values]
    else:
        values = [None if v is None or type(v) is str else float(v) for v in values]
    return pa.array(values, data_type, from_pandas=True)
