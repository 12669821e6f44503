"""Near-duplicate embedding detection using a robust-pruned graph over overlapping clusters.

1. Collapse identical vectors into one node. Assign each node to its nearest k-means tree leaves.
2. Build a graph per cluster, partitioning large clusters, and merge each node's adjacency lists.
3. For each node, run a range-expanding greedy search from the medoid of each part of its clusters.
4. Verify candidates in double precision. Tasks return only a spanning forest, so the pairs in a
   large component are never shuffled.
5. Compare each large component with every node in range, since it can fill entire clusters by
   itself. Then count the links within each component exactly, regardless of cluster assignment.
6. Estimate recall by comparing random nodes with all others by brute force, sampling until enough
   of them have links.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.arrays import bounds
from thermofleet.llm.cluster_tree import (
    assign_clusters,
    partition_clusters,
    fan_outs,
    iter_inner_products,
)
from thermofleet.llm.exact_links import (
    find_cross_component_links,
    find_intra_component_links,
)
from thermofleet.llm.linking import compute_link_components
from thermofleet.llm.pruned_graph import NO_NEIGHBOUR, build_graph, range_search
from thermofleet.llm.vectors import as_matrix, deduplicate_vectors, to_normalized_matrix
from thermofleet.operators.components import min_reachable_nodes
from thermofleet.plans.joins import lookup_join
from thermofleet.plans.workspace import materialize

_MEMBERSHIP_COLUMNS = ("cluster", "part", "parts")

_ATTEMPTS = 3

# More clusters separate more pairs, so each 4x increase beyond this count adds one to the overlap.
_MAX_CLUSTERS_AT_MIN_OVERLAP = 64

# Limits the number of vector elements in one broadcast block of probes.
_PROBE_ELEMENT_BUDGET = 1 << 21

# A component larger than this fraction of a shard may attract so many centroids that it shares no
# cluster with other nodes.
_LARGE_COMPONENT_FRACTION = 1 / 16


@dataclass(frozen=True)
class GraphSettings:
    """Settings for the graph index and its recall audit.

    Only centroids are fitted on samples: up to ``fan_out`` per fit, using at most ``sample_rows``
    vectors. Every vector is indexed in ``overlap`` clusters, or more for a large table. The audit
    starts with about ``audit_rows`` vectors and keeps sampling until ``audit_linked`` of them have
    links or all vectors have been sampled.
    """

    shard_rows: int = 2048
    overlap: int = 2
    degree: int = 16
    beam: int = 16
    fan_out: int = 1024
    sample_rows: int = 32_768
    audit_rows: int = 1000
    min_recall: float = 0.95
    audit_linked: int = 300


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link each ``embedding`` to those with a cosine similarity of at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the minimum id in its
    connected component), ``kept`` (whether it has that id), and the run's ``audited_recall``. If
    recall is below ``settings.min_recall``, the search is retried with double the overlap and beam
    width. After three failed attempts, it warns and falls back to an exact but quadratic all-pairs
    comparison. Recall is null if no two distinct vectors are linked.

    Vectors that are null, zero, or contain a null or non-finite element have no links. Short
    vectors are zero-padded. Rows are deduplicated by id, keeping the minimum vector, and rows with
    a null id are dropped. Other columns are ignored. Empty input produces empty output.
    """
    rows = _with_node_ids(materialize(deduplicate_vectors(vectors)))
    nodes = materialize(
        rows.filter("vec_id = node").filter(_is_not_zero()).drop("vec_id")
    )
    count, dim = nodes.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()

    probes = _sample_linked_probes(nodes, count, dim, threshold, settings)
    settings = replace(settings, overlap=_initial_overlap(count, settings))
    for _ in range(_ATTEMPTS):
        members = _cluster_members(nodes, count, dim, settings)
        components = _build_components(
            _search_clusters(members, dim, threshold, settings)
        )
        components = _expand_large_components(
            nodes, components, dim, threshold, settings
        )
        linked = lookup_join(nodes, components, "node")
        links = materialize(
            find_intra_component_links(linked, dim, threshold, settings.shard_rows)
        )
        recall = _estimate_recall(links, probes)
        if recall is None or recall >= settings.min_recall:
            break
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    else:
        warnings.warn(
            f"The search found only {recall:.1%} of audited links; comparing all pairs"
        )
        single_component = nodes.withColumns(
            {"component": F.lit(0), "members": F.lit(count)}
        )
        links = materialize(
            find_intra_component_links(
                single_component, dim, threshold, settings.shard_rows
            )
        )
        components = _build_components(links)
        recall = _estimate_recall(links, probes)
    recall_col = F.lit(recall).cast("double")
    return _build_vector_results(rows, links, components).withColumn(
        "audited_recall", recall_col
    )


def _with_node_ids(rows: DataFrame) -> DataFrame:
    """Add ``node``, the minimum id among identical vectors, and their count as ``copies``.

    Each invalid or zero vector gets its own node.
    """
    # Shuffle a 128-bit digest instead of the full vector, regardless of its dimension.
    digest = F.struct(*(F.xxhash64(F.lit(seed), "embedding") for seed in (0, 1)))
    rows = rows.withColumn("digest", digest)
    duplicates = materialize(
        rows.filter(_is_not_zero())
        .groupBy("digest")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup_join(
        rows, duplicates, "digest", "left", counted_in="copies"
    ).selectExpr(
        "vec_id",
        "embedding",
        "coalesce(node, vec_id) AS node",
        "coalesce(copies, 1) AS copies",
    )


def _is_not_zero() -> Column:
    return F.exists("embedding", lambda x: x != 0)


def _cluster_count(count: int, settings: GraphSettings) -> int:
    """Choose the number of clusters so that an average cluster fills two thirds of a shard."""
    n_clusters = -(-3 * count * settings.overlap // (2 * settings.shard_rows))
    return n_clusters if count > settings.shard_rows else 1


def _initial_overlap(count: int, settings: GraphSettings) -> int:
    extra_overlap = 0
    while _MAX_CLUSTERS_AT_MIN_OVERLAP * 4**extra_overlap < _cluster_count(
        count, settings
    ):
        extra_overlap += 1
    return settings.overlap + extra_overlap


def _cluster_members(
    nodes: DataFrame, count: int, dim: int, settings: GraphSettings
) -> DataFrame:
    """Assign nodes to overlapping clusters, returning one row per node and cluster."""
    levels = fan_outs(_cluster_count(count, settings), settings.fan_out)
    assigned = assign_clusters(
        nodes, dim, levels, settings.overlap, settings.sample_rows
    )
    return partition_clusters(assigned, settings.shard_rows).select(
        "node", "embedding", *_MEMBERSHIP_COLUMNS
    )


def _search_clusters(
    members: DataFrame, dim: int, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Search the clusters and return each task's spanning forest as ``(node, leader)`` edges."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        graph = build_graph(
            to_normalized_matrix(shard, dim), settings.degree, settings.beam
        )
        ids = shard["node"].to_numpy()
        is_edge = graph != NO_NEIGHBOUR
        neighbours = pa.ListArray.from_arrays(
            bounds(is_edge.sum(axis=1)), ids[graph[is_edge]]
        )
        return shard.select(["node", *_MEMBERSHIP_COLUMNS]).append_column(
            "neighbours", neighbours
        )

    def search(cell: pa.Table, edges: pa.Table) -> pa.Table:
        return _search_cell(cell, edges, dim, threshold, settings.beam)

    graph_schema = (
        "node long, cluster long, part long, parts long, neighbours array<long>"
    )
    merged_graph = (
        members.groupBy("cluster", "part")
        .applyInArrow(build_shard_graph, graph_schema)
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
            F.collect_list(F.struct(*_MEMBERSHIP_COLUMNS)).alias("memberships"),
        )
        .select("node", "neighbours", F.inline("memberships"))
    )
    cell_keys = ("cluster", "indexed", "asking")
    return (
        _assign_search_cells(members)
        .groupBy(*cell_keys)
        .cogroup(
            _assign_search_cells(merged_graph)
            .filter("part = indexed")
            .groupBy(*cell_keys)
        )
        .applyInArrow(search, "node long, leader long")
    )


def _assign_search_cells(members: DataFrame) -> DataFrame:
    """Create one cell per pair of cluster parts; the higher part queries the lower part's graph."""
    paired = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    cell_columns = {
        "indexed": F.least("part", "other"),
        "asking": F.greatest("part", "other"),
    }
    return paired.withColumns(cell_columns).drop("other", "parts")


def _search_cell(
    cell: pa.Table, edges: pa.Table, dim: int, threshold: float, beam: int
) -> pa.Table:
    cell = cell.sort_by([("part", "ascending"), ("node", "ascending")])
    ids, parts = (cell[name].to_numpy() for name in ("node", "part"))
    index_part, query_part = (cell[name][0].as_py() for name in ("indexed", "asking"))
    unit_vectors = to_normalized_matrix(cell, dim)
    n_indexed = np.sum(parts == index_part)
    query_start = np.sum(parts != query_part)

    labels = indices = np.arange(len(ids))
    if n_indexed and query_start < len(ids):
        graph = _induced_subgraph(edges.sort_by("node"))
        queries = unit_vectors[query_start:] if query_start else None
        for query, b in range_search(
            unit_vectors[:n_indexed], graph, queries, threshold, beam
        ):
            a = query_start + query
            unmerged = labels[a] != labels[b]
            a, b = a[unmerged], b[unmerged]
            verified = (
                np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b]) >= threshold
            )
            if verified.any():
                a, b = a[verified], b[verified]
                labels = min_reachable_nodes(
                    len(ids), np.append(a, indices), np.append(b, labels)
                )
    return pa.table({"node": ids, "leader": ids[labels]}).filter(labels != indices)


def _induced_subgraph(shard: pa.Table) -> np.ndarray:
    """Restrict the merged graph to edges within the shard, which must be sorted by ``node``."""
    ids = shard["node"].to_numpy()
    neighbours = shard["neighbours"].combine_chunks()
    targets = neighbours.flatten().to_numpy()
    local_indices = np.searchsorted(ids, targets).clip(max=len(ids) - 1)
    local_indices = np.where(ids[local_indices] == targets, local_indices, NO_NEIGHBOUR)
    rows = pa.ListArray.from_arrays(
        bounds(neighbours.value_lengths().to_numpy()), local_indices
    )
    graph = -np.sort(-as_matrix(rows, fill=NO_NEIGHBOUR), axis=1)
    return graph[:, : (graph != NO_NEIGHBOUR).sum(axis=1).max(initial=1)]


def _build_components(forest: DataFrame) -> DataFrame:
    """Materialize each linked ``node`` with its ``component`` (minimum id) and component size."""
    components = compute_link_components(
        forest.select(F.col("node").alias("a"), F.col("leader").alias("b"))
    )
    sizes = components.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("members")
    )
    labelled = lookup_join(
        components, materialize(sizes), "component", counted_in="members"
    )
    return materialize(
        labelled.select("node", F.col("least").alias("component"), "members")
    )


def _expand_large_components(
    nodes: DataFrame,
    components: DataFrame,
    dim: int,
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Merge each large component with every node and component linked to one of its members."""
    is_large = F.col("members") > _LARGE_COMPONENT_FRACTION * settings.shard_rows
    if components.filter(is_large).isEmpty():
        return components
    labelled = lookup_join(nodes, components, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    cross_links = materialize(
        find_cross_component_links(
            labelled.filter(is_large), labelled, dim, threshold, settings.shard_rows
        )
    )
    if cross_links.isEmpty():
        return components
    return _build_components(
        cross_links.select("node", "leader").union(
            components.select("node", "component")
        )
    )


def _sample_linked_probes(
    nodes: DataFrame, count: int, dim: int, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Sample nodes in growing blocks and return the linked ones with ``expected`` link counts."""
    # Salt the hash to be independent of the centroid sample, whose links are the easiest to find.
    bucket = F.pmod(F.xxhash64(F.lit("audit"), "node"), F.lit(max(count, 1)))
    probes, n_linked, n_sampled = None, 0, 0
    while probes is None or (n_linked < settings.audit_linked and n_sampled < count):
        n_rows = max(
            1,
            min(max(settings.audit_rows, 3 * n_sampled), _PROBE_ELEMENT_BUDGET // dim),
        )
        block = nodes.filter(
            bucket.between(n_sampled, n_sampled + n_rows - 1)
        ).toArrow()
        link_counts = _count_exact_links(nodes, block, dim, threshold)
        probes = (
            link_counts if probes is None else materialize(probes.union(link_counts))
        )
        n_linked = probes.count()
        n_sampled = n_sampled + n_rows
    return probes


def _count_exact_links(
    nodes: DataFrame, probes: pa.Table, dim: int, threshold: float
) -> DataFrame:
    broadcast_probes = nodes.sparkSession.sparkContext.broadcast(probes)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(block := broadcast_probes.value):
            return
        probe_ids = block["node"].to_numpy()
        probe_vectors = to_normalized_matrix(block, dim)
        counts = np.zeros(len(probe_ids), np.int64)
        for batch in batches:
            ids = batch["node"].to_numpy()
            for rows, cosines in iter_inner_products(
                to_normalized_matrix(batch, dim), probe_vectors
            ):
                counts += ((cosines >= threshold) & (ids[rows, None] != probe_ids)).sum(
                    axis=0
                )
        yield pa.record_batch({"node": probe_ids, "expected": counts}).filter(
            counts > 0
        )

    per_task = nodes.mapInArrow(count_links, "node long, expected long")
    link_counts = materialize(
        per_task.groupBy("node").agg(F.sum("expected").alias("expected"))
    )
    broadcast_probes.unpersist()
    return link_counts


def _estimate_recall(links: DataFrame, probes: DataFrame) -> float | None:
    """Return the lower of micro-averaged (per link) and macro-averaged (per probe) recall."""
    probe_links = links.join(F.broadcast(probes.select("node")), "node")
    micro_recall, macro_recall = (
        probes.unionByName(probe_links, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("expected").alias("expected"),
            F.zeroifnull(F.sum("nodes")).alias("found"),
        )
        .agg(F.expr("sum(found) / sum(expected)"), F.expr("avg(found / expected)"))
        .first()
    )
    return None if micro_recall is None else min(micro_recall, macro_recall, 1.0)


def _build_vector_results(
    rows: DataFrame, links: DataFrame, components: DataFrame
) -> DataFrame:
    link_counts = materialize(
        links.groupBy("node").agg(F.sum("vectors").alias("vectors"))
    )
    with_counts = lookup_join(
        materialize(rows.drop("embedding")), link_counts, "node", "left"
    )
    component = F.coalesce("component", "node")
    return lookup_join(with_counts, components, "node", "left").select(
        "vec_id",
        (F.zeroifnull("vectors") + F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
