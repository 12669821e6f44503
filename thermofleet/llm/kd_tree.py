"""Per-shard KD-tree (Friedman, Bentley and Finkel, 1977) with best-first search.

Each query has its own priority queue of nodes, but all queries advance in lockstep: each visits its
node with the highest score bound, and queries visiting the same leaf are scored as one matrix.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Doubles represent all integers below this value exactly.
_MAX_EXACT_DOUBLE_INT = 2**53

# Limits the number of intermediate terms computed at once when scoring a leaf.
_TERMS_PER_BATCH = 1 << 17


class Metric(NamedTuple):
    """Functions to score points against a query and find a bounding box's highest-scoring point.

    ``matrix_score`` scores all queries against all points with a matrix product. It rounds
    differently from ``score``, so it is only used for integers.
    """

    score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    matrix_score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    best_in_box: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _negated_squared_distances(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (
        2 * queries @ points.T
        - (points**2).sum(axis=1)
        - (queries**2).sum(axis=1)[:, None]
    )


# A box's upper bound is the score of its best point, summed in the same order as for data points.
# Rounding is monotonic, so the bound also holds in floating point.
METRICS = {
    "inner_product": Metric(
        lambda points, query: (points * query).sum(axis=-1),
        lambda points, queries: queries @ points.T,
        lambda low, high, query: np.where(query > 0, high, low),
    ),
    "euclidean": Metric(
        lambda points, query: -((points - query) ** 2).sum(axis=-1),
        _negated_squared_distances,
        lambda low, high, query: np.minimum(np.maximum(query, low), high),
    ),
}


class _TopKHits:
    """Running top-k hits per query, best first. Unfilled slots hold the ``to_beat`` cutoff."""

    def __init__(self, k: int, to_beat: Sequence[tuple | None], number: type) -> None:
        scores, ids = zip(*(cutoff or (-math.inf, 0) for cutoff in to_beat))
        self.scores = np.repeat(np.array(scores, number)[:, None], k, axis=1)
        self.ids = np.repeat(np.array(ids, np.int64)[:, None], k, axis=1)
        self.found = np.zeros(len(ids), np.int64)

    def are_beaten(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that outrank each query's current k-th hit."""
        kth = self.scores[queries, -1:]
        kth_id = self.ids[queries, -1:]
        return (scores > kth) | ((scores == kth) & (ids < kth_id) & (kth > -math.inf))

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a row of candidates into the top-k hits of each given query."""
        is_better = self.are_beaten(queries, scores, ids)
        self.found[queries] += is_better.sum(axis=1)
        rows = np.flatnonzero(is_better.any(axis=1))
        idx = np.argsort(~is_better[rows], axis=1, stable=True)[
            :, : is_better.sum(axis=1).max()
        ]
        queries, idx = queries[rows], (rows[:, None], idx)
        scores = np.hstack([self.scores[queries], scores[idx]])
        ids = np.hstack([self.ids[queries], ids[idx]])
        top_k = np.lexsort((ids, -scores), axis=1)[:, : self.ids.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[queries] = np.take_along_axis(ids, top_k, axis=1)


class KDTree:
    """KD-tree with median splits on the widest dimension and a tight bounding box per node.

    Node ``n`` has children ``2n`` and ``2n + 1``, and the root is 1.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = 256
    ) -> None:
        self._first_leaf = 1 << max(
            0, math.ceil(math.log2(len(ids) / max(leaf_size, 2)))
        )
        self._ids = ids.copy()
        self._points = points.copy()
        self._low, self._high = np.zeros(
            (2, 2 * self._first_leaf, points.shape[1]), points.dtype
        )
        self._least_id = np.zeros(2 * self._first_leaf, np.int64)
        self._rows = {1: slice(0, len(ids))}
        self.leaves_searched = 0
        for node in range(1, 2 * self._first_leaf):
            rows = self._rows[node]
            node_points = self._points[rows]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            self._least_id[node] = self._ids[rows].min()
            if node < self._first_leaf:
                axis = np.argmax(self._high[node] - self._low[node])
                mid = len(node_points) // 2
                order = np.argpartition(node_points[:, axis], mid)
                self._points[rows], self._ids[rows] = (
                    node_points[order],
                    self._ids[rows][order],
                )
                self._rows[2 * node] = slice(rows.start, rows.start + mid)
                self._rows[2 * node + 1] = slice(rows.start + mid, rows.stop)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        metric: Metric,
        query_ids: np.ndarray,
        to_beat: Sequence[tuple | None] = (),
    ) -> list[list[tuple]]:
        """Return the top ``k`` ``(score, id)`` hits per query, excluding the query's own id.

        Requires at least one query. Ties go to the smaller id, and integer scores are exact.
        ``to_beat`` holds each query's ``k``-th hit from an earlier search, if any. Only better hits
        are returned, and a node is pruned unless its bound could beat the current ``k``-th hit.
        """
        is_integer = all(
            np.issubdtype(m.dtype, np.integer) for m in (queries, self._points)
        )
        dtype = object if is_integer and self._outgrows_doubles(queries) else np.float64
        queries, points = queries.astype(dtype), self._points.astype(dtype)
        low = self._low.astype(dtype)
        high = self._high.astype(dtype)
        scorer = metric.matrix_score if is_integer else _elementwise_scorer(metric)

        top_k = _TopKHits(k, to_beat or [None] * len(queries), dtype)
        queue = np.full((len(queries), len(low)), -math.inf, dtype)
        queue[:, 1] = math.inf
        active = np.arange(len(queries))
        while len(active):
            nodes = queue[active].argmax(axis=1)
            bound = queue[active, nodes]
            queue[active, nodes] = -math.inf
            visit = top_k.are_beaten(
                active, bound[:, None], self._least_id[nodes, None]
            )[:, 0]

            expand = visit & (nodes < self._first_leaf)
            batch = queries[active[expand]]
            for children in (2 * nodes[expand], 2 * nodes[expand] + 1):
                best = metric.score(
                    metric.best_in_box(low[children], high[children], batch), batch
                )
                # Terms overflowing to both +inf and -inf sum to NaN; treat that as unbounded.
                queue[active[expand], children] = np.where(
                    best < math.inf, best, math.inf
                )

            if len(at_leaf := active[visit & ~expand]):
                scores, ids = self._score_leaves(
                    points, nodes[visit & ~expand], queries[at_leaf], scorer
                )
                scores[ids == query_ids[at_leaf, None]] = -math.inf
                top_k.offer(at_leaf, scores, ids)
            active = active[(bound > -math.inf) & (bound >= top_k.scores[active, -1])]

        ranked = zip(top_k.scores.tolist(), top_k.ids.tolist(), top_k.found)
        score_type = int if is_integer else float
        return [
            list(zip(map(score_type, scores[:n_hits]), ids))
            for scores, ids, n_hits in ranked
        ]

    def _outgrows_doubles(self, queries: np.ndarray) -> bool:
        max_abs = max(
            np.abs(m, dtype=float).max() for m in (queries, self._low, self._high)
        )
        return queries.shape[1] * (2 * max_abs) ** 2 >= _MAX_EXACT_DOUBLE_INT

    def _score_leaves(
        self,
        points: np.ndarray,
        leaves: np.ndarray,
        queries: np.ndarray,
        scorer: Callable,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids in each query's leaf, padding short score rows with -inf."""
        self.leaves_searched += len(leaves)
        shape = (len(leaves), -(-len(points) // self._first_leaf))
        scores = np.full(shape, -math.inf, points.dtype)
        ids = np.zeros(shape, np.int64)
        order = np.argsort(leaves)
        for query_idx in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1):
            rows = self._rows[leaves[query_idx[0]]]
            cells = query_idx, slice(rows.stop - rows.start)
            scores[cells], ids[cells] = (
                scorer(points[rows], queries[query_idx]),
                self._ids[rows],
            )
        return scores, ids


def _elementwise_scorer(
    metric: Metric,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a scorer like ``metric.matrix_score`` whose rounding matches the box bounds."""

    def score(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
        step = max(1, _TERMS_PER_BATCH // points.size)
        batches = (
            queries[start : start + step, None]
            for start in range(0, len(queries), step)
        )
        return np.vstack([metric.score(points, batch) for batch in batches])

    return score
