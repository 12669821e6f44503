"""Tests that salted joins give the same results when tables are too large to broadcast."""

import numpy as np
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import documents, prose, table
from thermofleet.llm import mixing
from thermofleet.llm.embedding_dedup import embedding_duplicates
from thermofleet.llm.minhash_dedup import find_duplicate_clusters
from thermofleet.llm.url_filter import classify_urls
from thermofleet.llm.vectors import deduplicate_vectors
from thermofleet.plans import broadcasts, skew


@pytest.fixture
def outgrow_broadcasts(monkeypatch, setting):
    """Return a function that sets the broadcast limit to 0 and the skew threshold to 10 rows."""

    def force_salted_joins():
        monkeypatch.setattr(broadcasts, "BROADCAST_ROWS", 0)
        setting(skew.LONG_GROUP_SETTING, 10)

    return force_salted_joins


def test_salting_preserves_large_duplicate_document_clusters(spark, outgrow_broadcasts):
    near_duplicates = [f"{prose(1, 100)} ending{n}" for n in range(40)]
    docs = documents(spark, [prose(0)] * 40 + near_duplicates + [prose(2)])
    outgrow_broadcasts()
    expected_duplicates = [(n, n // 40 * 40, 40, n % 40 == 0) for n in range(80)]
    assert collect_sorted_rows(find_duplicate_clusters(docs)) == [
        *expected_duplicates,
        (80, 80, 1, True),
    ]


def test_salting_preserves_large_duplicate_vector_components(spark, outgrow_broadcasts):
    near_duplicates = [[np.cos(n / 1000), np.sin(n / 1000)] for n in range(30)]
    rows = list(enumerate([[0.0, 1.0]] * 30 + near_duplicates + [None]))
    outgrow_broadcasts()
    result_df = embedding_duplicates(
        table(spark, rows, "vec_id long, embedding array<double>")
    )
    expected_duplicates = [(n, 29, n // 30 * 30, n % 30 == 0) for n in range(60)]
    assert collect_sorted_rows(result_df.drop("audited_recall")) == [
        *expected_duplicates,
        (60, 0, 60, True),
    ]


def test_duplicate_id_keeps_minimum_vector_with_and_without_broadcast(
    spark, outgrow_broadcasts
):
    rows = [(0, [2.0]), (0, [1.0]), (0, None), (1, [3.0]), (2, [None]), (None, [0.0])]
    vectors = table(spark, rows, "vec_id long, embedding array<double>")
    broadcast_result = collect_sorted_rows(deduplicate_vectors(vectors))
    outgrow_broadcasts()
    assert (
        collect_sorted_rows(deduplicate_vectors(vectors))
        == broadcast_result
        == [(0, [1.0]), (1, [3.0]), (2, None)]
    )


def test_salting_preserves_url_classification_for_skewed_host(
    spark, outgrow_broadcasts
):
    # These hostnames are fictional.
    hosts = ["gardennews"] * 40 + ["luckycasino"] * 12 + ["luckyclub", "123"]
    rows = [
        (n, f"http://{host}/a", "garden news lucky club")
        for n, host in enumerate(hosts)
    ]
    pages = table(
        spark, [*rows, (None, None, None)], "page_id long, url string, html string"
    )
    expected = collect_sorted_rows(classify_urls(pages).drop("block_odds"))
    outgrow_broadcasts()
    assert collect_sorted_rows(classify_urls(pages).drop("block_odds")) == expected


def test_salting_preserves_sample_for_skewed_source(spark, outgrow_broadcasts):
    sources = ["big"] * 80 + [None] * 15 + ["small"] * 5
    rows = [(n, prose(n, 5), source, {"n": n}) for n, source in enumerate(sources)]
    docs = table(
        spark, rows, "doc_id long, text string, source string, notes map<string, long>"
    )

    def collect_sample():
        margins = [mixing.Margin("source", exponent=0.8)]
        return collect_sorted_rows(
            mixing.mix_documents(docs, margins, mixing.word_count("text"), 0.5)
        )

    expected = collect_sample()
    outgrow_broadcasts()
    assert collect_sample() == expected
