"""Near-duplicate detection using DartMinHash signatures, LSH banding and exact verification.

Documents whose signatures match in a band share a *bucket*. The resulting clusters are identical to
those from verifying every pair in every bucket, but the cost stays close to linear:

1. Collapse exact duplicates into one node before bucketing.
2. Verify each bucket's members against its most central member, which resolves groups of near
   duplicates of any size.
3. In buckets that still span several clusters, prune texts with too little overlap with any other
   cluster. This clears the large buckets caused by shared boilerplate.
4. Compare the remaining texts in blocks, skipping comparisons within a bucket's largest cluster.
   Each block returns only a spanning forest of its edges.

The data may be heavily skewed towards one text, bucket, centre or cluster, so joins on these keys
are salted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.llm import darts
from thermofleet.llm.arrays import bounds, from_bytes, run_indices, iter_text_chunks
from thermofleet.llm.darts import SHINGLE_CHUNK_BYTES, shingle_sets
from thermofleet.llm.frames import as_text
from thermofleet.llm.linking import compute_link_components, with_component
from thermofleet.operators.components import min_reachable_nodes
from thermofleet.operators.ordering import first_per_group
from thermofleet.plans.broadcasts import broadcast_if_small
from thermofleet.plans.joins import null_safe_join, lookup_join, salted_join
from thermofleet.plans.skew import group_sizes
from thermofleet.plans.workspace import materialize

# Join key for matching results back to input rows, even if doc_id is null or duplicated.
_ROW_KEY = ("doc_id", "text_hash")
_EDGE_SCHEMA = "a long, b long"

# Approximate amount of text, in characters, whose shingles one task sorts in step 3.
_LANE_CHARACTERS = 8_000_000
# Shingles in more than this many texts of a chunk are marked shared up front, to limit lane skew.
_COMMON_SHINGLE_THRESHOLD = 8


@dataclass(frozen=True)
class MinHashSettings:
    """Near-duplicate criteria. The default bands miss 1 in 20,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    block_docs: int = 256


def find_duplicate_clusters(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each document.

    Two texts are linked if the weighted Jaccard similarity of all their lowercased word shingles
    reaches the threshold. A shingle's weight is 1 plus the log of its count in the text. Clusters
    are the connected components; the smallest ID becomes the ``class_id``, and only its row is
    kept.

    A text with too few words forms a single shingle, so all null and blank texts share a cluster.
    Each row is a separate document, so repeated rows are duplicates. Null IDs sort last, and
    ``class_id`` is null only if the cluster has no other ID. Other columns are ignored, and empty
    input gives empty output.
    """
    rows, duplicates = _find_duplicates(docs, settings)
    clusters = broadcast_if_small(duplicates.drop(*_ROW_KEY))
    return rows.join(clusters, "node", "left").select(
        "doc_id",
        F.expr("IF(kept IS NULL, doc_id, class_id)").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("kept", F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per cluster from ``find_duplicate_clusters``, preserving the input schema."""
    _, duplicates = _find_duplicates(docs, settings)
    duplicate_keys = materialize(
        duplicates.groupBy(*_ROW_KEY)
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter("NOT all_stay")
    )
    rows = docs.select(F.struct("*").alias("doc"), *_row_key_columns())
    flagged = null_safe_join(rows, broadcast_if_small(duplicate_keys), _ROW_KEY, "left")
    result = flagged.filter("one_stays IS NULL")
    if not duplicate_keys.filter("one_stays").isEmpty():
        order_by = [F.col("doc").cast("string")]
        result = result.unionByName(
            first_per_group(flagged.filter("one_stays"), _ROW_KEY, order_by)
        )
    return result.select("doc.*")


def _row_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long"),
        F.xxhash64(as_text("text")).alias("text_hash"),
    ]


def _find_duplicates(
    docs: DataFrame, settings: MinHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return all row keys with ``node`` IDs, and the assignments for multi-row clusters."""
    texts = docs.select(*_row_key_columns(), as_text("text").alias("text"))
    node_id = F.monotonically_increasing_id()
    signatures = materialize(
        _compute_signatures(texts, settings).withColumn("node", node_id)
    )

    min_node = F.min("node").alias("first")
    count = F.count("*").alias("copies")
    exact_dups = materialize(
        signatures.groupBy("content").agg(min_node, count).filter("copies > 1")
    )
    with_first = lookup_join(
        signatures, exact_dups, "content", "left", counted_in="copies"
    )
    members = _bucket_members(with_first.filter("first IS NULL OR first = node"))

    node_keys = signatures.select("node", *_ROW_KEY)
    candidate_keys = materialize(
        node_keys.join(members.select("node").distinct(), "node")
    )
    candidate_rows = null_safe_join(texts, broadcast_if_small(candidate_keys), _ROW_KEY)
    candidates = materialize(candidate_rows.select("node", "text").distinct())

    components = compute_link_components(
        _link_to_bucket_centres(members, candidates, settings)
    )
    edges = with_first.select("node", "first").union(components).toDF("a", "b")
    unresolved = materialize(
        _filter_multi_component_buckets(
            with_component(members.filter("size > 2"), components)
        )
    )
    if not unresolved.isEmpty():
        remaining_candidates = materialize(
            _prune_candidates(unresolved, candidates, settings)
        )
        edges = edges.union(
            _links_within_blocks(unresolved, remaining_candidates, settings)
        )
    return node_keys, _mark_representatives(node_keys, compute_link_components(edges))


def _mark_representatives(node_keys: DataFrame, components: DataFrame) -> DataFrame:
    """Return the linked rows with their ``class_id``, ``class_size`` and ``kept`` flag."""
    members = node_keys.join(broadcast_if_small(components), "node")
    representative = F.min(F.struct(F.isnull("doc_id"), *_ROW_KEY, "node")).alias(
        "keeper"
    )
    clusters = members.groupBy("component").agg(
        representative, F.count("*").alias("class_size")
    )
    joined = lookup_join(
        members, materialize(clusters), "component", counted_in="class_size"
    )
    duplicates = joined.selectExpr(
        "node",
        *_ROW_KEY,
        "keeper.doc_id AS class_id",
        "class_size",
        "node = keeper.node AS kept",
    )
    return materialize(duplicates)


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each row's ``content`` fingerprint and LSH ``buckets``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"], SHINGLE_CHUNK_BYTES):
                sets = shingle_sets(chunk, settings.shingle_words)
                minhash = darts.signatures(sets, settings.bands * settings.band_rows)
                keys = darts.band_keys(minhash, settings.bands)
                offsets = np.arange(len(chunk) + 1)
                hashes = darts.fingerprints(sets)
                content = from_bytes(
                    hashes.ravel(), hashes[0].nbytes * offsets, pa.large_binary()
                )
                yield pa.record_batch(
                    {name: batch[name][rows] for name in _ROW_KEY}
                    | {"content": content.cast(pa.binary())}
                    | {
                        "buckets": pa.ListArray.from_arrays(
                            settings.bands * offsets, keys.ravel()
                        )
                    }
                )

    return texts.mapInArrow(
        hash_batches, "doc_id long, text_hash long, content binary, buckets array<long>"
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and bucket ``size`` for buckets with more than one node."""
    banded = signatures.select(F.explode("buckets").alias("bucket"), "node")
    sizes = materialize(
        banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(lookup_join(banded, sizes, "bucket", counted_in="size"))


def _link_to_bucket_centres(
    members: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Verify each member against its bucket's centre and return the matching pairs.

    The centre is the member with the largest total bucket size, which tends to be the original.
    """
    centrality = members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node"))
    )
    centre = F.max(F.struct("company", "node"))["node"].alias("a")
    centres = materialize(centrality.groupBy("bucket").agg(centre))
    pairs = lookup_join(members, centres, "bucket").selectExpr("a", "node AS b")
    pairs = materialize(pairs.filter("a != b").distinct())

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text_a"]):
                sides = (chunk, batch["text_b"][rows])
                sets = [shingle_sets(side, settings.shingle_words) for side in sides]
                is_similar = darts.paired_similarities(*sets) >= settings.threshold
                yield batch[rows].select(["a", "b"]).filter(is_similar)

    left = pairs.join(candidates.toDF("b", "text_b"), "b")
    sizes = group_sizes(pairs, ["a"])
    texts = salted_join(
        left, candidates.toDF("a", "text_a"), ["a"], sizes=sizes, spread_by=["b"]
    )
    return texts.mapInArrow(verify_pairs, _EDGE_SCHEMA)


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = materialize(
        members.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    )
    return lookup_join(members, mixed_buckets, "bucket").select(
        "bucket", "node", "component"
    )


def _prune_candidates(
    unsettled: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Drop candidates that cannot reach the similarity threshold with any other cluster.

    The fraction of a text's shingle weight shared with other clusters is an upper bound on its
    similarity to any of their texts.
    """
    texts = materialize(
        candidates.join(unsettled.select("node", "component").distinct(), "node")
    )
    n_lanes = (
        1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // _LANE_CHARACTERS
    )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                sets = shingle_sets(chunk, settings.shingle_words)
                yield _partition_shingles(batch[rows], sets, n_lanes)

    entries_type = (
        "array<struct<shingle: long, node: long, component: long, share: double>>"
    )
    pruned_nodes = (
        texts.mapInArrow(emit_shingles, f"lane long, entries {entries_type}")
        .groupBy("lane")
        .applyInArrow(_unshared_weight, "node long, share double")
        .groupBy("node")
        .agg(F.sum("share").alias("unshared"))
        .filter(F.col("unshared") > 1 - settings.threshold + 1e-9)
    )
    return texts.join(pruned_nodes, "node", "left_anti").select("node", "text")


def _partition_shingles(
    texts: pa.RecordBatch, sets: darts.WeightedSets, n_lanes: int
) -> pa.RecordBatch:
    """Hash-partition shingles into lanes, each with its share of its text's total weight.

    A common shingle is emitted only once, with share 0.
    """
    text_indices = run_indices(sets.sizes)
    shingle = sets.elements.view(np.int64)
    _, first_index, inverse, doc_counts = np.unique_all(shingle)
    is_common = doc_counts[inverse] > _COMMON_SHINGLE_THRESHOLD
    share = np.where(is_common, 0, sets.weights / sets.totals()[text_indices])
    selected = np.flatnonzero(
        ~is_common | (first_index[inverse] == np.arange(len(shingle)))
    )
    selected = selected[np.argsort(shingle[selected] % n_lanes)]
    lane, lane_sizes = np.unique_counts(shingle[selected] % n_lanes)
    entries = pa.record_batch(
        {"shingle": shingle[selected]}
        | {
            name: texts[name].take(text_indices[selected])
            for name in ("node", "component")
        }
        | {"share": share[selected]}
    )
    lane_entries = pa.ListArray.from_arrays(
        bounds(lane_sizes), entries.to_struct_array()
    )
    return pa.record_batch({"lane": lane, "entries": lane_entries})


def _unshared_weight(lane: pa.Table) -> pa.Table:
    entries = pa.Table.from_struct_array(pc.list_flatten(lane["entries"]))
    shingle, node, component, share = (column.to_numpy() for column in entries.columns)
    _, first_index, inverse, _ = np.unique_all(shingle)
    is_shared = np.zeros(len(first_index), bool)
    is_shared[
        inverse[(component != component[first_index[inverse]]) | (share == 0)]
    ] = True
    nodes, node_indices = np.unique_inverse(node[~is_shared[inverse]])
    unshared = np.bincount(node_indices, share[~is_shared[inverse]]).astype(float)
    return pa.table({"node": nodes, "share": unshared})


def _links_within_blocks(
    unsettled: DataFrame, hopeful: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare nodes outside each bucket's largest cluster with all its members, block by block."""
    members = materialize(unsettled.join(hopeful.select("node"), "node"))
    block_size = settings.block_docs
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("size")
        )
        .filter("size > largest.n")
        .selectExpr(
            "bucket",
            "largest.component AS largest_class",
            f"ceil((size - largest.n) / {block_size}) AS stray_blocks",
            f"IF(size > {block_size}, ceil(largest.n / {block_size}), 0) AS other_blocks",
        )
    )
    compare_all = "(component != largest_class OR other_blocks = 0)"
    block_expr = f"""IF({compare_all}, pmod(xxhash64(node), stray_blocks),
                stray_blocks + pmod(xxhash64(node), other_blocks))"""
    partners = f"sequence(0, stray_blocks - 1 + IF({compare_all}, other_blocks, 0))"

    def compare_blocks(group: pa.Table) -> pa.Table:
        similarities = darts.similarity_matrix(
            shingle_sets(group["text"], settings.shingle_words)
        )
        roots = min_reachable_nodes(
            len(group), *np.nonzero(similarities >= settings.threshold)
        )
        nodes = group["node"].to_numpy()
        return pa.table({"a": nodes, "b": nodes[roots]}).filter(nodes != nodes[roots])

    return (
        lookup_join(members, materialize(buckets), "bucket")
        .selectExpr(
            "bucket",
            "node",
            f"{block_expr} AS block",
            f"explode({partners}) AS partner",
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .join(hopeful, "node")
        .groupBy("bucket", "low", "high")
        .applyInArrow(compare_blocks, _EDGE_SCHEMA)
    )
