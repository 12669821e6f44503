"""A flat proximity graph over a shard's unit vectors, using RobustPrune (Subramanya et al., 2019).

The graph is stored as a matrix with one adjacency list per row, padded with -1. Search steps are
vectorized across all queries in a batch.
"""

from collections.abc import Iterator

import numpy as np

from thermofleet.llm.arrays import bounds, places

NO_NEIGHBOUR = -1

# One build pass per value. An alpha above 1 retains some long edges, which shorten search paths.
_ALPHAS = (1.0, 1.2)

# Range search also expands points whose similarity is up to this far below the threshold.
_RANGE_SLACK = 0.03

# Limits the number of array elements gathered in one step.
_MAX_BATCH_ELEMENTS = 1 << 22


def medoid(points: np.ndarray) -> int:
    """Return the index of the point nearest to the mean, the entry point for every search."""
    return int(np.argmax(points @ points.mean(axis=0)))


def build_graph(points: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build the graph by refining random edges with greedy search, pruning and reverse edges."""
    points = points.astype(np.float32)
    graph = np.random.default_rng(0).integers(len(points), size=(len(points), degree))
    for alpha in _ALPHAS:
        candidates = greedy_search(points, graph, points, beam)
        graph = robust_prune(points, np.hstack([graph, candidates]), degree, alpha)
        graph = robust_prune(
            points,
            np.hstack([graph, _nearest_in_neighbours(points, graph)]),
            degree,
            alpha,
        )
    return graph


def greedy_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return each query's ``beam`` most similar points found by beam search from the medoid."""
    entry_point = medoid(points)
    best = np.full((len(queries), beam), NO_NEIGHBOUR)
    best_scores = np.full(best.shape, -np.inf, np.float32)
    best[:, 0], best_scores[:, 0] = entry_point, queries @ points[entry_point]
    unexpanded = best != NO_NEIGHBOUR
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, [entry_point, NO_NEIGHBOUR]] = True

    batch_size = max(1, _MAX_BATCH_ELEMENTS // (graph.shape[1] * points.shape[1]))
    while len(active := np.flatnonzero(unexpanded.any(axis=1))[:batch_size]):
        slot = unexpanded[active].argmax(axis=1)
        unexpanded[active, slot] = False
        neighbours = graph[best[active, slot]]
        is_new = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        scores = np.where(
            is_new, _similarities(points, neighbours, queries[active]), -np.inf
        )

        order = np.argsort(-np.hstack([best_scores[active], scores]), axis=1)[:, :beam]
        for current, new in (
            (best_scores, scores),
            (best, neighbours),
            (unexpanded, is_new),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], new]), order, axis=1
            )
    return best


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to ``degree`` neighbours per point from its candidates, nearest first.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the point.
    """
    graph = np.full((len(points), degree), NO_NEIGHBOUR)
    batch_size = max(1, _MAX_BATCH_ELEMENTS // (candidates.shape[1] * points.shape[1]))
    for batch_start in range(0, len(points), batch_size):
        rows = np.arange(batch_start, min(batch_start + batch_size, len(points)))
        candidate_ids = np.sort(candidates[rows], axis=1)
        is_duplicate = np.diff(candidate_ids, axis=1, prepend=NO_NEIGHBOUR) == 0
        candidate_vectors = points[candidate_ids]
        pairwise_distance = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        distance = 1 - _similarities(points, candidate_ids, points[rows])
        distance[is_duplicate | (candidate_ids == rows[:, None])] = np.inf
        batch_idx = np.arange(len(rows))
        for slot in range(degree):
            nearest = distance.argmin(axis=1)
            has_candidate = distance[batch_idx, nearest] < np.inf
            graph[rows, slot] = np.where(
                has_candidate, candidate_ids[batch_idx, nearest], NO_NEIGHBOUR
            )
            distance[alpha**2 * pairwise_distance[batch_idx, nearest] < distance] = (
                np.inf
            )
            distance[batch_idx, nearest] = np.inf
    return graph


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray | None,
    min_similarity: float,
    beam: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, point) indices with a similarity near or above ``min_similarity``.

    The search starts from the greedy search results and follows edges in both directions until it
    finds no more points in range. With ``queries=None`` it performs a self-join, and each point is
    also a seed for its own search.
    """
    is_self_join = queries is None
    points = points.astype(np.float32)
    queries = points if is_self_join else queries.astype(np.float32)
    seeds = greedy_search(points, graph, queries, beam)
    if is_self_join:
        seeds = np.hstack([seeds, np.arange(len(points))[:, None]])

    source, target = _edges(graph)
    undirected_edges = np.unique(
        np.append(source * len(points) + target, target * len(points) + source)
    )
    degrees = np.bincount(undirected_edges // len(points), minlength=len(points))
    edge_offsets = bounds(degrees)
    neighbours = undirected_edges % len(points)

    batch_size = max(1, _MAX_BATCH_ELEMENTS // max(points.size, len(neighbours)))
    for batch_start in range(0, len(queries), batch_size):
        batch = queries[batch_start : batch_start + batch_size]
        visited, reached = np.zeros((2, len(batch), len(points)), bool)
        reached[_edges(seeds[batch_start : batch_start + batch_size])] = True
        while len((frontier := np.nonzero(reached & ~visited))[0]):
            visited |= reached
            similarities = np.einsum(
                "ij,ij->i", batch[frontier[0]], points[frontier[1]]
            )
            in_range = similarities >= min_similarity - _RANGE_SLACK
            query_idx = frontier[0][in_range]
            point_idx = frontier[1][in_range]
            yield batch_start + query_idx, point_idx
            edges = np.repeat(edge_offsets[point_idx], degrees[point_idx]) + places(
                degrees[point_idx]
            )
            reached[np.repeat(query_idx, degrees[point_idx]), neighbours[edges]] = True


def _similarities(
    points: np.ndarray, candidate_ids: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (points.take(candidate_ids, axis=0) @ queries[:, :, None])[:, :, 0]


def _edges(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(graph != NO_NEIGHBOUR)[0], graph[graph != NO_NEIGHBOUR]


def _nearest_in_neighbours(points: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """Return each point's nearest in-neighbours, up to the graph's maximum degree."""
    source, target = _edges(graph)
    order = np.lexsort((-np.einsum("ij,ij->i", points[source], points[target]), target))
    rank = places(np.bincount(target, minlength=len(points)))
    within_degree = rank < graph.shape[1]
    incoming = np.full(graph.shape, NO_NEIGHBOUR)
    incoming[target[order][within_degree], rank[within_degree]] = source[order][
        within_degree
    ]
    return incoming
