"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.plans.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` linked to another by an edge (``a``, ``b``).

    Each iteration merges every node into the minimum-hash node reachable within any one batch of
    edges. Even with one edge per batch this removes a constant fraction of the nodes, so long
    chains converge in O(log n) iterations (Bögeholz, Brand and Todor, 2020). Node ids are strings
    or numbers, and each label is the id of a node in that component.
    """
    edges = _normalize_edges(edges)
    merges = []
    while not edges.isEmpty():
        merges.append(materialize(_find_leaders(edges, seed=len(merges))))
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        )

    labels = merges.pop() if merges else edges.toDF("node", "component")
    for merge in reversed(merges):
        labels = _relabel(merge, "component", labels)
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node; isolated nodes form their own component."""
    singletons = df.withColumn("component", F.col(node_col))
    return _relabel(singletons, "component", connected_components(edges))


def min_reachable_nodes(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's minimum reachable node over the edges (``a``, ``b``), within a task."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter("a != b").distinct())


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns(
            {f"hash_{column}": F.xxhash64(F.lit(seed), column) for column in "ab"}
        )
        .mapInArrow(
            _find_leaders_per_batch, f"node {node_type}, hash long, leader {node_type}"
        )
        .groupBy("node")
        .agg(F.min(F.struct("hash", "leader"))["leader"].alias("component"))
    )


def _find_leaders_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[endpoints.indices] = np.concatenate([batch["hash_a"], batch["hash_b"]])
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
        nodes = endpoints.dictionary
        leaders = hash_order[min_reachable_nodes(len(hashes), a, b)]
        yield pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "hash": hashes[leaders],
                "leader": nodes.take(leaders),
            }
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(
        labels.select("node", "component").toDF(column, "_label"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
