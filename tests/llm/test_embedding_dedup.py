"""Tests for graph-based embedding deduplication, checked against brute-force search."""

import numpy as np
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import reference_components, table, with_conflicting_columns
from thermofleet.llm import cluster_tree, embedding_dedup, pruned_graph
from thermofleet.llm.embedding_dedup import GraphSettings, embedding_duplicates
from thermofleet.llm.vectors import normalize_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(points, cosine, rng):
    noise = rng.normal(size=points.shape)
    orthogonal = normalize_rows(
        noise - (noise * points).sum(axis=1, keepdims=True) * points
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def test_robust_prune_drops_redundant_neighbour():
    angles = np.radians([0, 10, 12, -30])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    candidates = np.tile([3, 2, 1, 1, 0, pruned_graph.NO_NEIGHBOUR], (4, 1))
    assert pruned_graph.robust_prune(points, candidates, 3, 1.2)[0].tolist() == [
        1,
        3,
        -1,
    ]


def test_range_search_from_medoid_has_high_recall_on_unindexed_queries():
    rng = np.random.default_rng(0)
    points = normalize_rows(rng.normal(size=(1000, 32)))
    graph = pruned_graph.build_graph(points, degree=16, beam=16)
    hits = pruned_graph.range_search(
        points, graph, make_vectors_at_cosine(points, 0.951, rng), 0.95, beam=16
    )
    assert sum((query == point).sum() for query, point in hits) >= 950


def test_link_counts_and_components_match_brute_force_when_skewed_cluster_is_split(
    spark,
):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(500, 24)))
    dense_cluster = make_vectors_at_cosine(np.tile(base[0], (400, 1)), 0.976, rng)
    above_threshold, below_threshold = (
        make_vectors_at_cosine(base[:150], cosine, rng) for cosine in (0.9501, 0.9499)
    )
    points = np.vstack(
        [base, dense_cluster, above_threshold, below_threshold, base[:20], base[:5]]
    )
    adjacency = (points @ points.T >= 0.95) & ~np.eye(len(points), dtype=bool)

    vectors = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    result_df = embedding_duplicates(vectors, settings=GraphSettings(shard_rows=200))
    _, n_links, components, is_kept, recall = map(
        np.array, zip(*collect_sorted_rows(result_df))
    )
    expected = np.array(
        reference_components(len(points), np.argwhere(adjacency).tolist())
    )
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() >= 0.98 * adjacency.sum()
    assert (expected[components] == expected).all() and (
        components == expected
    ).mean() >= 0.98
    assert (is_kept == (components == np.arange(len(points)))).all() and 0.95 <= recall[
        0
    ] <= 1


@pytest.mark.parametrize(
    ("clusters", "levels"),
    [(1, [1]), (1024, [1024]), (1025, [33, 33]), (10**8, [465] * 3)],
)
def test_tree_uses_minimum_depth_for_cluster_count(clusters, levels):
    assert cluster_tree.fan_outs(clusters, widest=1024) == levels


def test_deep_tree_assigns_every_vector_to_balanced_clusters(spark, monkeypatch):
    monkeypatch.setattr(cluster_tree, "_ROUTED_PER_TASK", 2)
    points = np.random.default_rng(3).normal(size=(300, 8))
    nodes = table(
        spark, list(enumerate(points.tolist())), "node long, embedding array<double>"
    )
    assignments_df = cluster_tree.assign_clusters(
        nodes, 8, [3, 3, 3], overlap=2, sample_rows=60
    )
    ids, clusters = map(
        np.array, zip(*collect_sorted_rows(assignments_df.select("node", "clusters")))
    )
    assert ids.tolist() == list(range(300)) and (clusters[:, 0] < clusters[:, 1]).all()
    sizes = np.bincount(clusters.ravel())
    assert len(sizes) == 27 and sizes.max() <= 3 * sizes.mean()


def test_finds_links_with_multilevel_cluster_tree(spark):
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.normal(size=(400, 24)))
    points = np.vstack([base, make_vectors_at_cosine(base, 0.97, rng)])
    vectors = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    result_df = embedding_duplicates(
        vectors, settings=GraphSettings(shard_rows=100, fan_out=8)
    )
    ids, n_links, components, _, _ = map(np.array, zip(*collect_sorted_rows(result_df)))
    assert len(ids) == 800 and n_links.mean() >= 0.95
    assert (components == np.where(n_links == 1, ids % 400, ids)).all()


def test_low_recall_index_fails_audit_with_warning(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_ATTEMPTS", 1)
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(150, 24)))
    points = np.vstack([base, make_vectors_at_cosine(base, 0.951, rng)])
    vectors = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    low_recall_settings = GraphSettings(shard_rows=40, overlap=1, sample_rows=48)
    with pytest.warns(UserWarning, match="audited links"):
        result_df = embedding_duplicates(vectors, settings=low_recall_settings)
    rows = result_df.collect()
    assert rows[0].audited_recall == pytest.approx(
        np.mean([row.n_links for row in rows])
    )
    assert sum(row.n_links for row in rows) == 300
    assert all(row.component_id == row.vec_id % 150 for row in rows)


@pytest.mark.filterwarnings("error:.*audited links")
def test_finds_all_links_for_near_duplicates_spanning_many_clusters(spark):
    rng = np.random.default_rng(5)
    base = normalize_rows(rng.normal(size=(51, 64)))
    points = np.vstack(
        [make_vectors_at_cosine(np.tile(base[0], (1500, 1)), 0.99, rng), base[1:]]
    )
    vectors = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    result_df = embedding_duplicates(vectors, settings=GraphSettings(shard_rows=100))
    ids, n_links, components, _, _ = map(np.array, zip(*collect_sorted_rows(result_df)))
    assert int(n_links.sum()) == 1500 * 1499 and (n_links[:1500] == 1499).all()
    assert (components == np.where(ids < 1500, 0, ids)).all()


def test_merges_nearby_dense_groups_in_disjoint_clusters_without_audit(spark):
    rng = np.random.default_rng(6)
    centre = normalize_rows(rng.normal(size=(1, 64)))
    centres = np.vstack([centre, make_vectors_at_cosine(centre, 0.95, rng)])
    points = make_vectors_at_cosine(np.repeat(centres, 300, axis=0), 0.9999, rng)
    points = np.vstack([points, points[:7]])
    vectors = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    result_df = embedding_duplicates(
        vectors, settings=GraphSettings(shard_rows=100, min_recall=0)
    )
    _, n_links, components, _, _ = map(np.array, zip(*collect_sorted_rows(result_df)))
    assert set(components.tolist()) == {0}
    assert (n_links == (points @ points.T >= 0.95).sum(axis=1) - 1).all()


def test_audit_keeps_sampling_until_rare_links_are_found(spark):
    rng = np.random.default_rng(7)
    base = normalize_rows(rng.normal(size=(1500, 64)))
    points = np.vstack([base, make_vectors_at_cosine(base[-15:], 0.951, rng)])
    vectors = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    settings = GraphSettings(shard_rows=100, overlap=1, sample_rows=48, audit_rows=3)
    rows = embedding_duplicates(vectors, settings=settings).collect()
    assert (sum(row.n_links for row in rows), rows[0].audited_recall) == (30, 1.0)


def test_audited_recall_is_null_without_links(spark):
    result_df = embedding_duplicates(
        table(spark, list(enumerate(np.eye(3).tolist())), VECTORS_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(n, 0, n, True, None) for n in range(3)]
    assert dict(result_df.dtypes)["audited_recall"] == "double"


@pytest.mark.parametrize(
    ("count", "overlap"), [(0, 2), (40_000, 2), (690_000, 4), (10**8, 8)]
)
def test_initial_overlap_grows_with_cluster_count(count, overlap):
    assert embedding_dedup._initial_overlap(count, GraphSettings()) == overlap


def test_invalid_vectors_have_no_links_and_chains_form_one_component(spark):
    chain = [(n, [np.cos(0.3 * n), np.sin(0.3 * n)]) for n in range(3)]
    scaled = [
        (3, [-1e300]),
        (4, [-1e-300, 0.0]),
        (4, [-1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 0.0],
    ]
    vectors = with_conflicting_columns(
        table(spark, [*chain, *scaled, *enumerate(invalid, 5)], VECTORS_SCHEMA)
    )
    assert collect_sorted_rows(
        embedding_duplicates(vectors).drop("audited_recall")
    ) == [
        *[
            (0, 1, 0, True),
            (1, 2, 0, False),
            (2, 1, 0, False),
            (3, 1, 3, True),
            (4, 1, 3, False),
        ],
        *((n, 0, n, True) for n in range(5, 12)),
    ]
    assert embedding_duplicates(vectors.limit(0)).collect() == []
