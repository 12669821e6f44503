"""Token ids stored as ORC files, sorted by document id.

``<path>/documents`` has one row per document and one file per *shard*, a range of document ids. ORC
stores the integers run-length encoded, in stripes that tasks read independently. Each stripe has a
row index and Bloom filters on ``doc_id``, which enable data skipping on lookups.
``<path>/shards`` has the starting token offset of each shard. It is written last, so it also serves
as the table's completion marker.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermofleet.llm.arrays import bounds, iter_text_chunks
from thermofleet.llm.frames import as_text
from thermofleet.llm.tokens import ENCODING_CHUNK_BYTES, ID_TYPE, shared_encoder
from thermofleet.plans.broadcasts import broadcast_if_small

_ENCODED_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"
_DOCUMENTS_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_SHARDS_SCHEMA = "shard int, ids_before long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to the new directory ``path``.

    A null or empty text is stored as just ``end_id``. Every row is treated as a document: null ids
    sort last, and rows with the same id are adjacent and ordered by text hash. Other columns are
    ignored, and empty input gives an empty table. An existing table is never overwritten.
    """
    spark = docs.sparkSession
    get_encoder = shared_encoder(spark, tokenizer_path, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], ENCODING_CHUNK_BYTES):
                ids, offsets = get_encoder().encode(texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "start_in_shard": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.ListArray.from_arrays(offsets, ids.view("<i4")),
                    }
                )
                tokens_written += len(ids)

    # Shuffle before tokenizing, since texts are smaller than their token ids. The row number lets
    # range partitioning split a heavily duplicated row across shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "row"]
    texts_df = docs.select(F.col("doc_id").cast("long"), as_text("text").alias("text"))
    sorted_df = (
        texts_df.withColumns(
            {"text_hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
        # Rows are large, so use small write batches and check the stripe size often.
        "orc.row.batch.size": 128,
        "orc.rows.between.memory.checks": 128,
    }
    encoded_df = sorted_df.mapInArrow(encode_shard, _ENCODED_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    encoded_df.write.options(**options).format("orc").save(f"{path}/documents")

    # There is only one row per file, so an unpartitioned window is safe.
    shard_sizes = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_offset.alias("ids_before")).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes and Bloom filters.
    """
    shards = broadcast_if_small(spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards"))
    start = (F.col("ids_before") + F.col("start_in_shard")).alias("start")
    return (
        _read_documents(spark, path)
        .join(shards, "shard")
        .select("doc_id", start, "n_tokens", "ids")
    )


def ids_checksum(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a token id array, encoded as little-endian uint32 values."""

    def compute_checksums(arrays: pa.Array) -> pa.Array:
        flat_ids = arrays.flatten().to_numpy().view(ID_TYPE)
        offsets = bounds(arrays.value_lengths().fill_null(0).to_numpy()).tolist()
        return pa.array(
            [zlib.crc32(flat_ids[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return F.arrow_udf(compute_checksums, "long")(ids)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{path}/documents")
