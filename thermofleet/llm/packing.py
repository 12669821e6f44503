"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm import bin_packing
from thermofleet.llm.arrays import from_bytes, run_indices, places, iter_text_chunks
from thermofleet.llm.frames import as_text
from thermofleet.llm.tokens import ENCODING_CHUNK_BYTES, ID_TYPE, shared_encoder
from thermofleet.plans.workspace import materialize


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields
    one piece containing only ``end_id``. Every row is treated as a document, even if its id is null
    or duplicated. Other columns are ignored.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], ENCODING_CHUNK_BYTES):
                ids, offsets = get_encoder().encode(texts)
                pieces_per_doc = -(-np.diff(offsets) // capacity)
                doc_idx = run_indices(pieces_per_doc)
                piece_idx = places(pieces_per_doc)
                piece_offsets = np.append(
                    offsets[doc_idx] + piece_idx * capacity, len(ids)
                )
                piece_bytes = from_bytes(
                    ids, piece_offsets * ID_TYPE.itemsize, pa.large_binary()
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": piece_bytes.cast(pa.binary()),
                    }
                )

    texts_df = docs.select(F.col("doc_id").cast("long"), as_text("text").alias("text"))
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 50_000
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding a ``sequence_id`` and a contiguous ``offset``.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, so all shards have the
    same length distribution. Within each shard, dominance reduction fixes the provably optimal
    sequences and best-fit packs the rest. Other columns are passed through, so drop ``ids`` first
    if you only need the layout. Existing ``sequence_id`` and ``offset`` columns are overwritten.

    Duplicate pieces are each assigned a position, and empty input gives an empty result. A piece
    whose length is null, below 1 or above ``capacity`` cannot be packed and gets nulls.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed_df = materialize(
        pieces.select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")
        )
    )
    num_shards = max(1, -(-indexed_df.count() // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        lengths = shard["length"].fill_null(0).to_numpy()
        is_valid = (lengths > 0) & (lengths <= capacity)
        bins, offsets = np.zeros((2, len(shard)), np.int64)
        if is_valid.any():
            bins[is_valid], offsets[is_valid] = bin_packing.pack(
                lengths[is_valid], capacity
            )
        return pa.table(
            {
                "piece": shard["piece"],
                "sequence_id": pa.array(
                    bins * num_shards + shard["shard"][0].as_py(), mask=~is_valid
                ),
                "offset": pa.array(offsets, mask=~is_valid),
            }
        )

    output_schema = (
        indexed_df.select("piece")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        indexed_df.withColumn("length", F.col("piece.length").cast("long"))
        .withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.

    Group size is bounded because a sequence cannot have more pieces than tokens.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(sorted_pieces.alias("pieces")).select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
