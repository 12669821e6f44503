"""Exact similarity links within and across components, by pairwise comparison of bounded blocks.

The input has one row per ``node`` with its non-zero ``embedding``, duplicate count (``copies``),
``component`` and component size (``members``). The output has one row per task and linked ``node``
with counts of its linked ``nodes`` and their ``vectors``, plus its root in a spanning forest
(``leader``). Individual pairs are never shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.cluster_tree import iter_inner_products
from thermofleet.llm.pruned_graph import medoid
from thermofleet.llm.vectors import as_lists, as_matrix, to_normalized_matrix
from thermofleet.operators.components import min_reachable_nodes
from thermofleet.plans.broadcasts import broadcast_if_small
from thermofleet.plans.workspace import materialize

_CELL_KEYS = ("component", "first", "second")
_CELL_COLUMNS = ("node", "embedding", "copies", "block", *_CELL_KEYS)

_BLOCK_BOUNDS_PER_BATCH = 16_384

# Loosens a block's cosine bound by more than the possible floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-6


def find_intra_component_links(
    nodes: DataFrame, dim: int, threshold: float, block_rows: int
) -> DataFrame:
    """Find links within each component, comparing each pair of nodes once."""
    cells = (
        _assign_blocks(nodes, block_rows)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
        )
    )
    return _compare_cells(cells, dim, threshold)


def find_cross_component_links(
    large_components: DataFrame,
    nodes: DataFrame,
    dim: int,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Find links from ``large_components``, a subset of ``nodes``, to nodes in other components.

    A block prunes a node only if the triangle inequality rules out a link to any of its members.
    """

    def compute_bound(block: pa.Table) -> pa.Table:
        unit_vectors = to_normalized_matrix(block, dim)
        centre = unit_vectors[[medoid(unit_vectors)]]
        angle = np.arccos(
            np.clip([(unit_vectors @ centre.T).min(), threshold], -1, 1)
        ).sum()
        min_cos = np.cos(min(angle, np.pi)) - _ROUNDING_TOLERANCE
        key_row = block.select(keys)[:1]
        return key_row.append_column("centre", as_lists(centre)).append_column(
            "least", [[min_cos]]
        )

    keys = ["component", "first"]
    blocks = _assign_blocks(large_components, block_rows).withColumn(
        "first", F.col("block")
    )
    bounds_schema = "component long, first long, centre array<double>, least double"
    bounds = materialize(
        blocks.groupBy(*keys).applyInArrow(compute_bound, bounds_schema)
    )
    n_batches = bounds.count() // _BLOCK_BOUNDS_PER_BATCH + 1
    batches = (
        bounds.filter(F.pmod(F.xxhash64(*keys), F.lit(n_batches)) == i)
        for i in range(n_batches)
    )
    batch_candidates = [
        _find_candidate_blocks(nodes, batch.toArrow(), dim) for batch in batches
    ]
    candidates = reduce(lambda acc, df: acc.union(df), batch_candidates)

    # Split each block's candidates into chunks, which are treated as blocks with negative ids.
    chunk_counts = candidates.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_rows).alias("turns")
    )
    chunk_counts = broadcast_if_small(materialize(chunk_counts))
    chunk_id = -1 - F.pmod(F.xxhash64("node"), "turns")
    candidate_nodes = (
        candidates.join(chunk_counts, keys)
        .join(nodes.select("node", "embedding", "copies"), "node")
        .withColumns({"block": chunk_id, "second": chunk_id})
    )
    blocks = blocks.join(chunk_counts, keys).withColumn(
        "second", F.expr("explode(sequence(-turns, -1))")
    )
    cells = blocks.select(*_CELL_COLUMNS).union(candidate_nodes.select(*_CELL_COLUMNS))
    return _compare_cells(cells, dim, threshold)


def _assign_blocks(nodes: DataFrame, block_rows: int) -> DataFrame:
    with_block_counts = nodes.withColumn(
        "blocks", F.ceil(F.col("members") / block_rows)
    )
    return with_block_counts.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))


def _find_candidate_blocks(nodes: DataFrame, bounds: pa.Table, dim: int) -> DataFrame:
    """Materialize one row per ``node`` and block of another component that it may link to."""
    broadcast_bounds = nodes.sparkSession.sparkContext.broadcast(bounds)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(blocks := broadcast_bounds.value):
            return
        components, block_ids, min_cos = (
            blocks[c].to_numpy() for c in ("component", "first", "least")
        )
        centres = as_matrix(blocks["centre"])
        for batch in batches:
            ids = batch["node"].to_numpy()
            node_components = batch["component"].to_numpy()
            for rows, cosines in iter_inner_products(
                to_normalized_matrix(batch, dim), centres
            ):
                a, b = np.nonzero(
                    (cosines >= min_cos) & (node_components[rows, None] != components)
                )
                pairs = {
                    "node": ids[rows][a],
                    "component": components[b],
                    "first": block_ids[b],
                }
                yield pa.record_batch(pairs)

    return materialize(
        nodes.mapInArrow(find_candidates, "node long, component long, first long")
    )


def _compare_cells(cells: DataFrame, dim: int, threshold: float) -> DataFrame:
    def compare(cell: pa.Table) -> pa.Table:
        ids, copies, blocks = (
            cell[name].to_numpy() for name in ("node", "copies", "block")
        )
        first = cell["first"][0].as_py()
        second = cell["second"][0].as_py()
        a = np.flatnonzero(blocks == first)
        b = np.flatnonzero(blocks == second)
        unit_vectors = to_normalized_matrix(cell, dim)
        adjacency = unit_vectors[a] @ unit_vectors[b].T >= threshold
        if first == second:
            adjacency = np.triu(adjacency, 1)

        node_counts, vector_counts = np.zeros((2, len(ids)), np.int64)
        for sources, targets, is_link in ((a, b, adjacency), (b, a, adjacency.T)):
            node_counts[sources] += is_link.sum(axis=1)
            vector_counts[sources] += np.einsum("ij,j->i", is_link, copies[targets])
        roots = ids[_dense_component_labels(len(ids), a, b, adjacency)]
        columns = {
            "node": ids,
            "nodes": node_counts,
            "vectors": vector_counts,
            "leader": roots,
        }
        return pa.table(columns).filter(node_counts > 0)

    schema = "node long, nodes long, vectors long, leader long"
    return (
        cells.select(*_CELL_COLUMNS).groupBy(*_CELL_KEYS).applyInArrow(compare, schema)
    )


def _dense_component_labels(
    n_nodes: int, a: np.ndarray, b: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Run ``min_reachable_nodes`` on a dense adjacency matrix, using one link per node per pass."""
    labels = indices = np.arange(n_nodes)
    while (unmerged := adjacency & (labels[a, None] != labels[b])).any():
        from_a = unmerged.any(axis=1)
        from_b = unmerged.any(axis=0)
        sources = np.concatenate([a[from_a], b[from_b], indices])
        targets = [
            b[unmerged.argmax(axis=1)[from_a]],
            a[unmerged.argmax(axis=0)[from_b]],
            labels,
        ]
        labels = min_reachable_nodes(n_nodes, sources, np.concatenate(targets))
    return labels
