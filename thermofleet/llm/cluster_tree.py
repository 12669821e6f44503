"""Assign vectors to overlapping clusters of bounded size using hierarchical spherical k-means.

The top-level centroids are fitted on a bounded sample and broadcast. If more clusters are needed
than one level allows, executors fit each cluster's child centroids on a bounded sample of its
members, and each vector is reassigned to the nearest children of its current clusters. The cost per
vector is therefore logarithmic in the table size, and no process holds more than one cluster's
centroids at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.vectors import (
    as_lists,
    as_matrix,
    normalize_rows,
    to_normalized_matrix,
)
from thermofleet.plans.joins import lookup_join
from thermofleet.plans.workspace import materialize

_KMEANS_STEPS = 8
_SAMPLE_PER_CLUSTER = 128
_PRODUCTS_PER_BATCH = 1 << 22

# Target number of cluster members that share one copy of the child centroids.
_ROUTED_PER_TASK = 32_768


def fan_outs(num_clusters: int, widest: int) -> list[int]:
    """Return the per-level fan-out of the shallowest tree with at least ``num_clusters`` leaves.

    ``widest`` is the maximum fan-out.
    """
    if widest < 2:
        raise ValueError("A cluster must be allowed at least two children")
    depth = 1
    while widest**depth < num_clusters:
        depth += 1
    return [min(math.ceil(num_clusters ** (1 / depth)), widest)] * depth


def assign_clusters(
    nodes: DataFrame, dim: int, levels: list[int], overlap: int, sample_rows: int
) -> DataFrame:
    """Add a ``clusters`` column with the sorted IDs of each vector's ``overlap`` nearest clusters.

    ``nodes`` must be a materialized table of non-zero vectors. ``levels`` is the output of
    ``fan_outs``. Each k-means fit uses at most ``sample_rows`` vectors.
    """
    sample_sizes = [
        min(sample_rows, fan_out * _SAMPLE_PER_CLUSTER) for fan_out in levels
    ]
    assigned = _assign_first_level(nodes, dim, levels[0], overlap, sample_sizes[0])
    for fan_out, sample_size in zip(levels[1:], sample_sizes[1:]):
        assigned = _assign_next_level(assigned, dim, fan_out, overlap, sample_size)
    return assigned


def partition_clusters(assigned: DataFrame, rows_per_partition: int) -> DataFrame:
    """Explode to one row per ``node`` and ``cluster``, and hash-partition each cluster.

    Adds the partition index (``part``) and the cluster's partition count (``parts``), size
    (``members``) and minimum node ID (``least_node``).
    """
    members = assigned.withColumn("cluster", F.explode("clusters"))
    cluster_stats = members.groupBy("cluster").agg(
        F.count("*").alias("members"), F.min("node").alias("least_node")
    )
    return (
        lookup_join(
            members, materialize(cluster_stats), "cluster", counted_in="members"
        )
        .withColumn("parts", F.ceil(F.col("members") / rows_per_partition))
        .withColumn("part", F.pmod(F.xxhash64("node", "cluster"), "parts"))
    )


def sample_nodes(nodes: DataFrame, rows: int) -> pa.Table:
    """Collect up to ``rows`` rows from a materialized table, sampled by the hash of ``node``."""
    sample_key = F.pmod(F.xxhash64("node"), F.lit(max(nodes.count(), 1)))
    return (
        nodes.filter(sample_key < 2 * rows)
        .orderBy(sample_key, "node")
        .limit(rows)
        .toArrow()
    )


def iter_inner_products(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(row slice, inner products with all targets)`` for bounded batches of ``points``."""
    batch_size = max(1, _PRODUCTS_PER_BATCH // len(targets))
    for start in range(0, len(points), batch_size):
        yield slice(start, start + batch_size), points[
            start : start + batch_size
        ] @ targets.T


def _assign_first_level(
    nodes: DataFrame, dim: int, fan_out: int, overlap: int, sample_rows: int
) -> DataFrame:
    centroids = np.ones((1, dim), np.float32)
    if fan_out > 1:
        centroids = _spherical_kmeans(
            to_normalized_matrix(sample_nodes(nodes, sample_rows), dim), fan_out
        )
    centroids_bc = nodes.sparkSession.sparkContext.broadcast(centroids)

    def find_nearest_clusters(embeddings: pa.Array) -> pa.Array:
        points = normalize_rows(as_matrix(embeddings, dim))
        return as_lists(
            np.sort(_nearest_centroids(points, centroids_bc.value, overlap), axis=1)
        )

    clusters = F.arrow_udf(find_nearest_clusters, "array<long>")("embedding")
    return materialize(nodes.withColumn("clusters", clusters))


def _assign_next_level(
    assigned: DataFrame, dim: int, fan_out: int, overlap: int, sample_rows: int
) -> DataFrame:
    def fit_child_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("draw", "ascending"), ("node", "ascending")])[
            :sample_rows
        ]
        centroids = _spherical_kmeans(to_normalized_matrix(sample, dim), fan_out)
        parent = sample.select(["cluster", "parts"])[: len(centroids)]
        child_ids = parent["cluster"].to_numpy() * fan_out + np.arange(len(centroids))
        return parent.append_column("child", [child_ids]).append_column(
            "centre", as_lists(centroids)
        )

    def find_nearest_children(partition: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("child")
        points = to_normalized_matrix(partition, dim)
        centroids = as_matrix(candidates["centre"])
        nearest = _nearest_centroids(points, centroids, overlap)
        similarities = [
            np.einsum("ij,ij->i", points, centroids[indices]) for indices in nearest.T
        ]
        return pa.table(
            {
                "node": np.tile(partition["node"].to_numpy(), len(similarities)),
                "cosine": np.concatenate(similarities),
                "child": candidates["child"].take(nearest.T.ravel()),
            }
        )

    members = partition_clusters(assigned, _ROUTED_PER_TASK)
    # Always sample the minimum node ID so that every cluster gets at least one child.
    centroids = materialize(
        members.withColumn("draw", F.pmod(F.xxhash64("cluster", "node"), "members"))
        .filter(f"draw < {sample_rows} OR node = least_node")
        .groupBy("cluster")
        .applyInArrow(
            fit_child_centroids,
            "cluster long, parts long, child long, centre array<float>",
        )
    )
    replicated = centroids.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    ranked_children = F.sort_array(
        F.collect_list(F.struct("cosine", "child")), asc=False
    )
    child_assignments = (
        members.groupBy("cluster", "part")
        .cogroup(replicated.groupBy("cluster", "part"))
        .applyInArrow(find_nearest_children, "node long, cosine double, child long")
        .groupBy("node")
        .agg(
            F.sort_array(F.slice(ranked_children["child"], 1, overlap)).alias(
                "clusters"
            )
        )
    )
    return materialize(assigned.drop("clusters").join(child_assignments, "node"))


def _spherical_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].astype(np.float32)
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros(centroids.shape)
        np.add.at(sums, _nearest_centroids(points, centroids, 1)[:, 0], points)
        centroids[sums.any(axis=1)] = normalize_rows(sums[sums.any(axis=1)])
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    n = min(n, len(centroids))
    nearest = np.empty((len(points), n), np.int64)
    for row_slice, similarities in iter_inner_products(
        points.astype(np.float32), centroids
    ):
        nearest[row_slice] = np.argpartition(-similarities, n - 1, axis=1)[:, :n]
    return nearest
