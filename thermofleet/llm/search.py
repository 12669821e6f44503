"""Exact top-k search over embedding vectors, with a KD-tree per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from thermofleet.llm.kd_tree import METRICS, KDTree, Metric
from thermofleet.llm.vectors import as_matrix, deduplicate_vectors
from thermofleet.operators.ordering import top_per_group
from thermofleet.plans.workspace import materialize

_INT64_INFO = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product, or the negative squared distance for ``"euclidean"``. If both inputs contain integers,
    it is an exact integer clamped to the int64 range. A query never matches its own id, and ties
    are broken by the smaller id.

    Each task processes one shard of vectors and one block of queries. Each block first searches a
    single shard. The ``k``-th result is then used as a lower bound in all other shards, where it
    prunes KD-tree nodes and filters out nearly all hits before the shuffle.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Rows are
    deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded. If
    either input is empty, the result is empty.
    """
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    vectors, num_shards = _partition_vectors(vectors, element_type, "shard", shard_rows)
    min_blocks = vectors.sparkSession.sparkContext.defaultParallelism // num_shards
    queries, num_blocks = _partition_vectors(
        queries, element_type, "block", block_rows, at_least=min_blocks
    )
    search_shard = partial(_search_shard, k=k, metric=METRICS[metric])

    def search(
        queries_df: DataFrame, shards_for_block: Column, blocks_for_shard: Column
    ) -> DataFrame:
        left = queries_df.withColumn("shard", F.explode(shards_for_block))
        right = vectors.withColumn("block", F.explode(blocks_for_shard))
        cogrouped = left.groupBy("shard", "block").cogroup(
            right.groupBy("shard", "block")
        )
        hits_schema = f"query_id long, vec_id long, score {element_type}"
        return cogrouped.applyInArrow(
            lambda block, shard: search_shard(block, shard), hits_schema
        )

    def select_top_hits(hits: DataFrame) -> DataFrame:
        top_hits = top_per_group(
            hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_hits.select("query_id", "rank", "vec_id", "score")

    first_pass_hits = search(
        queries.withColumn(
            "to_beat", F.lit(None).cast(f"struct<score: {element_type}, vec_id: long>")
        ),
        F.expr(f"array(block % {num_shards})"),
        F.expr(
            f"IF(shard < {num_blocks}, sequence(shard, {num_blocks - 1}, {num_shards}), array())"
        ),
    )
    if num_shards == 1:
        return select_top_hits(first_pass_hits)

    first_pass_hits = materialize(select_top_hits(first_pass_hits))
    lower_bounds = first_pass_hits.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.struct("score", "vec_id").alias("to_beat")
    )
    second_pass_hits = search(
        queries.join(lower_bounds, "vec_id", "left"),
        F.expr(f"array_remove(sequence(0, {num_shards - 1}), block % {num_shards})"),
        F.expr(
            f"filter(sequence(0, {num_blocks - 1}), block -> block % {num_shards} != shard)"
        ),
    )
    return select_top_hits(first_pass_hits.drop("rank").unionByName(second_pass_hits))


def _partition_vectors(
    df: DataFrame, element_type: str, partition_col: str, rows: int, at_least: int = 1
) -> tuple[DataFrame, int]:
    """Hash valid vectors by id into partitions of about ``rows`` rows.

    Returns the vectors with ``partition_col`` added, and the number of partitions.
    """
    valid_df = deduplicate_vectors(df).filter("embedding IS NOT NULL")
    typed_df = materialize(
        valid_df.withColumn("embedding", F.expr(f"embedding::array<{element_type}>"))
    )
    num_partitions = max(1, at_least, -(-typed_df.count() // rows))
    return (
        typed_df.withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int"),
        ),
        num_partitions,
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, metric: Metric) -> pa.Table:
    element_type = shard.schema.field("embedding").type.value_type
    hits = []
    if len(block) and len(shard):
        dimensions = max(
            pc.max(pc.list_value_length(t["embedding"])).as_py() for t in (block, shard)
        )
        queries, points = (
            as_matrix(table["embedding"], dimensions) for table in (block, shard)
        )
        tree = KDTree(shard["vec_id"].to_numpy(), points)
        query_ids = block["vec_id"].to_numpy()
        lower_bounds = [
            bound and tuple(bound.values()) for bound in block["to_beat"].to_pylist()
        ]
        for query_id, neighbours in zip(
            query_ids, tree.search(queries, k, metric, query_ids, lower_bounds)
        ):
            for score, vec_id in neighbours:
                score = (
                    min(max(score, _INT64_INFO.min), _INT64_INFO.max)
                    if isinstance(score, int)
                    else score
                )
                hits.append({"query_id": query_id, "vec_id": vec_id, "score": score})
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": element_type}
    )
    return pa.Table.from_pylist(hits, schema)
