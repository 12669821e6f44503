"""Tests that signatures estimate weighted Jaccard similarity and clusters match brute force."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import column, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from thermofleet.llm import darts, linking, minhash_dedup
from thermofleet.llm.minhash_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    find_duplicate_clusters,
)


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def weighted_jaccard(a: Counter, b: Counter) -> float:
    intersection = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("left", "right"),
    [([1, 1, 1], [1, 1, 1]), ([4, 1, 0.5], [1, 2, 0.25]), ([1] * 3000, [3] * 3000)],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    elements = np.tile(np.arange(len(left), dtype=np.uint64), 2)
    sets = darts.WeightedSets(
        elements, np.array(left + right, float), np.array([len(left)] * 2)
    )
    a, b = darts.signatures(sets, 4000)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (a == b).mean() == pytest.approx(expected, abs=0.025)


def test_signatures_are_independent_of_batching():
    texts = pa.array([prose(seed, seed) for seed in range(80)])
    batched = darts.signatures(darts.shingle_sets(texts, 5), 125)
    unbatched = [
        darts.signatures(darts.shingle_sets(texts[n : n + 1], 5), 125)[0]
        for n in range(80)
    ]
    assert (batched == unbatched).all()


def test_paired_and_matrix_similarities_match_reference_jaccard():
    texts = [
        *EDGE_CASE_TEXTS,
        "WORD " * 15_000,
        prose(1),
        apply_random_edits(prose(1), 2, 0),
        f"{prose(1)} " * 2,
    ]
    pairs = list(combinations(range(len(texts)), 2))
    weights = list(map(shingles, texts))
    expected = pytest.approx(
        [weighted_jaccard(weights[a], weights[b]) for a, b in pairs]
    )
    paired_sets = [
        darts.shingle_sets(pa.array(texts).take(list(indices)), 5)
        for indices in zip(*pairs)
    ]
    assert darts.paired_similarities(*paired_sets).tolist() == expected
    matrix = darts.similarity_matrix(darts.shingle_sets(pa.array(texts), 5))
    assert [matrix[pair] for pair in pairs] == expected


def test_clusters_match_brute_force_with_skew_chains_and_shared_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "_LANE_CHARACTERS", 20_000)
    passage = prose(1, 100)
    texts = [prose(0, 100)] * 150 + [
        apply_random_edits(prose(0, 100), 1 + n % 4, n) for n in range(100)
    ]
    texts += [f"{passage} {prose(100 + n, 8 + n)}" for n in range(60)]
    for seed in range(2, 14):
        texts.append(prose(seed, 100))
        for step in range(8):
            texts.append(
                apply_random_edits(texts[-1], 2 + step % 3 // 2, 100 * seed + step)
            )
    Random(0).shuffle(texts)
    weights = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    expected = reference_components(
        len(texts),
        [(a, b) for a, b in pairs if weighted_jaccard(weights[a], weights[b]) >= 0.8],
    )

    clusters_df = find_duplicate_clusters(
        documents(spark, texts), MinHashSettings(block_docs=16)
    )
    sizes = Counter(expected)
    assert collect_sorted_rows(clusters_df) == [
        (n, cluster_id, sizes[cluster_id], n == cluster_id)
        for n, cluster_id in enumerate(expected)
    ]


def test_skips_block_comparison_for_texts_sharing_only_a_passage(spark, monkeypatch):
    candidate_counts = []
    original_fn = minhash_dedup._links_within_blocks

    def spy(unresolved, candidates, settings):
        candidate_counts.append(candidates.count())
        return original_fn(unresolved, candidates, settings)

    monkeypatch.setattr(minhash_dedup, "_links_within_blocks", spy)
    docs = documents(spark, [f"{prose(0, 100)} {prose(1 + n, 35)}" for n in range(300)])
    assert all(
        column(find_duplicate_clusters(docs), "kept", "doc_id")
    ) and candidate_counts == [0]


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    at_threshold = ["a b c d e f g h", "A B c d e f g h i"]
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "other text of that id",
        "x",
        "no id",
        *at_threshold,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(8), 8, 8, 8, None, None, 9, 10])
    )
    assert collect_sorted_rows(find_duplicate_clusters(docs)) == [
        *[(None, None, 1, True), (None, 3, 2, False)],
        *[(0, 0, 3, True), (1, 0, 3, False), (2, 0, 3, False), (3, 3, 2, True)],
        *((n, n, 1, True) for n in range(4, 9)),
        *[(8, 8, 2, False), (8, 8, 2, True), (9, 9, 2, True), (10, 9, 2, False)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        9,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []


def test_components_are_correct_when_links_exceed_one_task(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    links = table(
        spark, [(n, n + 2) for n in range(40)] + [(7, 7), (7, None)], "a long, b long"
    )
    labels = column(linking.compute_link_components(links), "component", "node")
    assert labels == labels[:2] * 21 and labels[0] != labels[1]


def test_small_link_table_is_not_coalesced_to_one_partition(spark, monkeypatch):
    links = spark.range(0, 40, numPartitions=4).selectExpr("id AS a", "id + 1 AS b")
    monkeypatch.setattr(
        type(links), "coalesce", lambda *_: pytest.fail("links were gathered")
    )
    labels = column(linking.compute_link_components(links), "component", "node")
    assert labels == labels[:1] * 41


def test_repeated_boilerplate_does_not_make_distinct_texts_similar():
    texts = pa.array([prose(seed) + f" {prose(9, 10)}" * 100 for seed in (1, 2)])
    assert darts.similarity_matrix(darts.shingle_sets(texts, 5))[0, 1] < 0.4
