"""Tests that KD-tree search matches brute force and prunes nodes by bounding box."""

import numpy as np
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns
from thermofleet.llm.kd_tree import METRICS, KDTree
from thermofleet.llm.search import top_k


def brute_force_top_k(points, query, query_id, k, metric="inner_product"):
    scores = (
        points @ query
        if metric == "inner_product"
        else -((points - query) ** 2).sum(axis=1)
    )
    ranked = sorted(
        (-score, i) for i, score in enumerate(scores.tolist()) if i != query_id
    )
    return [(-cost, i) for cost, i in ranked[:k]]


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("unit", [1, 0.25, 2**26 + 1])
@pytest.mark.parametrize(("count", "width"), [(1, 3), (5, 1), (300, 2), (257, 12)])
def test_kd_tree_matches_brute_force_with_many_ties(metric, unit, count, width):
    points = unit * np.random.default_rng(count).integers(-3, 4, (count, width))
    tree = KDTree(np.arange(count), points, leaf_size=4)
    query_ids = np.arange(count)[:40]
    expected = [
        brute_force_top_k(points, points[query_id], query_id, 7, metric)
        for query_id in query_ids
    ]
    assert tree.search(points[query_ids], 7, METRICS[metric], query_ids) == expected

    cutoffs = [
        hits[3] if len(hits) > 3 and n % 2 else None for n, hits in enumerate(expected)
    ]
    above_cutoff = [
        hits[:3] if cutoff else hits for hits, cutoff in zip(expected, cutoffs)
    ]
    assert (
        tree.search(points[query_ids], 7, METRICS[metric], query_ids, to_beat=cutoffs)
        == above_cutoff
    )


@pytest.mark.parametrize("metric", METRICS)
def test_search_visits_few_leaves_and_none_when_cutoff_exceeds_all_scores(metric):
    points = np.random.default_rng(0).normal(size=(8192, 3))
    tree = KDTree(np.arange(len(points)), points, leaf_size=16)
    [hits] = tree.search(points[:1], 5, METRICS[metric], np.array([0]))
    assert [i for _, i in hits] == [
        i for _, i in brute_force_top_k(points, points[0], 0, 5, metric)
    ]
    assert (leaves_searched := tree.leaves_searched) < 30
    assert tree.search(
        points[:1], 5, METRICS[metric], np.array([0]), to_beat=[(99.0, 0)]
    ) == [[]]
    assert tree.leaves_searched == leaves_searched


@pytest.mark.parametrize(
    ("shard_rows", "block_rows"), [(1000, 1000), (60, 3), (8, 1000)]
)
def test_top_k_with_duplicates_is_invariant_to_shard_and_block_size(
    spark, shard_rows, block_rows
):
    points = np.random.default_rng(1).integers(-5, 6, (150, 4))
    points[::3] = points[0]
    vectors = table(
        spark, list(enumerate(points.tolist())), "vec_id long, embedding array<int>"
    )
    queries = vectors.filter("vec_id % 10 = 0")
    assert collect_sorted_rows(
        top_k(queries, vectors, 10, shard_rows=shard_rows, block_rows=block_rows)
    ) == [
        (query_id, rank, vec_id, score)
        for query_id in range(0, 150, 10)
        for rank, (score, vec_id) in enumerate(
            brute_force_top_k(points, points[query_id], query_id, 10), 1
        )
    ]


def test_invalid_vectors_are_ignored_and_short_vectors_are_zero_padded(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (None, [9.0, 9.0]),
        (3, None),
    ]
    rows += [(4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0])]
    vectors = with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<float>")
    )
    queries = vectors.filter("vec_id NOT IN (1, 2)")
    assert collect_sorted_rows(top_k(queries, vectors)) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 0.0),
    ]
    assert (
        top_k(queries, vectors.limit(0)).isEmpty()
        and top_k(queries.limit(0), vectors).isEmpty()
    )


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [(0, [2**31, 1]), (1, [2**31, 2]), (2, [2**62, 0])]
    vectors = table(spark, rows, "vec_id long, embedding array<long>")
    actual = collect_sorted_rows(top_k(vectors.filter("vec_id = 0"), vectors))
    assert actual == [(0, 1, 2, 2**63 - 1), (0, 2, 1, 2**62 + 2)]
