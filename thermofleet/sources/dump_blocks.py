"""Split dump files into blocks at document boundaries so that one file can be decoded in parallel.

Dumps have no sync markers: boundaries are only known by following the length prefixes from the
first byte. For each byte range of a large file, a task therefore infers the first boundary and
scans forward from it. One task per file then verifies that the candidate blocks are contiguous. It
rescans only the misaligned ranges, so the result is exact without that task reading the whole file.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.sources.bson_fields import (
    LENGTH_BYTES,
    MIN_DOCUMENT_BYTES,
    iter_documents,
    read_length_prefix,
)
from thermofleet.sources.files import resolve_arrow_filesystem

# The inferred boundary is the first offset near the range start followed by this many valid
# documents.
_BOUNDARY_CHECK_DOCUMENTS = 3
_BOUNDARY_SEARCH_BYTES = 256 * 1024

Batches = Iterator[pa.RecordBatch]
RowTransform = Callable[[Iterator[dict]], Iterator[dict]]


def split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split the rows of ``read_files`` into blocks of about ``block_bytes``.

    A small file becomes a single block. Each block has its file's ``file_name`` and
    ``modified_at``, plus the index (``first_index``) and byte offset (``start``) of its first
    document. Tasks read its bytes with :func:`read_block_content`.
    """
    zero = F.lit(0).cast("long")
    length = F.col("length")
    files = files.withColumns({"first_index": zero, "start": zero})
    num_partitions = files.sparkSession.sparkContext.defaultParallelism * 2
    ranges = (
        files.filter(length > block_bytes)
        .withColumn(
            "start", F.explode(F.sequence(zero, length - 1, F.lit(block_bytes)))
        )
        .withColumns(
            {
                "stop": F.least(F.col("start") + block_bytes, length),
                "end": zero,
                "documents": zero,
                "content": F.lit(b""),
            }
        )
        .repartition(num_partitions)
    )

    def map_partitions(df: DataFrame, step: RowTransform) -> DataFrame:
        return df.mapInArrow(partial(_map_rows, step), ranges.schema)

    candidate_blocks = (
        map_partitions(ranges, _infer_block_boundaries)
        .repartition("path")
        .sortWithinPartitions("path", "stop")
    )
    large_file_blocks = map_partitions(candidate_blocks, _reconcile_blocks).repartition(
        num_partitions
    )
    return files.filter(length <= block_bytes).unionByName(
        large_file_blocks, allowMissingColumns=True
    )


def read_block_content(block: dict) -> bytes:
    """Return a block's bytes. Blocks of large files are read from storage by the decoding task."""
    return (
        block["content"]
        if block["end"] is None
        else _read_byte_range(block, block["end"])
    )


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield the rows of Arrow batches, converting one at a time because each can be large."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def _map_rows(step: RowTransform, batches: Batches) -> Batches:
    return (pa.RecordBatch.from_pylist([row]) for row in step(iter_rows(batches)))


def _infer_block_boundaries(ranges: Iterator[dict]) -> Iterator[dict]:
    for block in ranges:
        data = _read_byte_range(block, block["stop"] + LENGTH_BYTES)
        offsets = range(min(len(data), _BOUNDARY_SEARCH_BYTES))
        boundary = next(
            (offset for offset in offsets if _is_document_boundary(data, offset)), 0
        )
        yield _scan_block(block | {"start": block["start"] + boundary}, data[boundary:])


def _is_document_boundary(data: bytes, offset: int) -> bool:
    return not any(
        error
        for _, _, error in islice(
            iter_documents(data, offset), _BOUNDARY_CHECK_DOCUMENTS
        )
    )


def _reconcile_blocks(guesses: Iterator[dict]) -> Iterator[dict]:
    """Set ``first_index`` on each file's blocks, rescanning any not contiguous with the previous."""
    for _, blocks in groupby(guesses, key=lambda block: block["path"]):
        doc_index = expected_start = 0
        for block in blocks:
            if expected_start >= block["stop"]:
                continue
            if block["start"] != expected_start:
                block["start"] = expected_start
                block = _scan_block(
                    block, _read_byte_range(block, block["stop"] + LENGTH_BYTES)
                )
            block["first_index"] = doc_index
            if block["end"] < block["stop"]:
                # Stop this file at an invalid length prefix. Include it so the decoder reports it.
                yield block | {"end": block["end"] + LENGTH_BYTES}
                break
            yield block
            doc_index = doc_index + block["documents"]
            expected_start = block["end"]


def _scan_block(block: dict, data: bytes) -> dict:
    """Return the block with the count of ``documents`` starting in its range and their ``end``."""
    doc_count = offset = 0
    while block["start"] + offset < block["stop"] and offset + LENGTH_BYTES <= len(
        data
    ):
        length = read_length_prefix(data, offset)
        remaining = block["length"] - block["start"] - offset
        if not MIN_DOCUMENT_BYTES <= length <= remaining:
            break
        doc_count, offset = doc_count + 1, offset + length
    return block | {"documents": doc_count, "end": block["start"] + offset}


def _read_byte_range(block: dict, end: int) -> bytes:
    filesystem, path = resolve_arrow_filesystem(block["path"])
    with filesystem.open_input_file(path) as stream:
        return stream.read_at(
            min(end, block["length"]) - block["start"], block["start"]
        )
