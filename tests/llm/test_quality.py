"""Tests for the subword classifier on held-out texts. Low-quality examples are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from thermofleet.llm import subwords
from thermofleet.llm.quality import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)

SMALL_SETTINGS = subwords.SubwordSettings(buckets=1 << 14)


def example(seed: int) -> tuple[str, int]:
    words = prose(seed, 20 + seed % 50).split()
    junk = [" | ".join(words), "$$$ ".join(words), " ".join(sorted(words[:3] * 15))]
    return (junk[seed % 9], 0) if seed % 9 < 3 else (" ".join(words), 1)


def make_labels_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id long, quality int"))


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = map(list, zip(*map(example, range(300))))
    docs = documents(
        spark, [*texts, texts[0], None, "no id"], [*range(300), 0, 300, None]
    )
    edge_case_labels = [
        (0, 0),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (300, 1),
        (999, 0),
    ]
    labels_df = make_labels_df(spark, [*enumerate(labels), *edge_case_labels])
    return train_quality_model(
        with_conflicting_columns(docs),
        labels_df,
        sample_rows=200,
        settings=SMALL_SETTINGS,
    )


def test_classifies_held_out_documents_using_full_text(spark, model):
    mostly_junk = prose(1, 2000) + " | ".join(prose(2, 30_000).split())
    texts, labels = map(list, zip(*map(example, range(1000, 1200)), (mostly_junk, 0)))
    docs = with_conflicting_columns(documents(spark, texts))
    assert column(score_quality(docs, model), "predicted", "doc_id") == labels
    filtered_df = filter_by_quality(docs, model)
    assert column(filtered_df, "doc_id", "doc_id") == np.flatnonzero(labels).tolist()
    assert filtered_df.dtypes == docs.dtypes


def test_batch_scoring_matches_per_text_embedding_average(model):
    texts = pa.array(["", "é", "a a", "a", example(0)[0], example(5)[0]])
    embeddings, output_weights, bias = model.weights
    expected = []
    for i in range(len(texts)):
        buckets, frequencies = subwords._feature_frequencies(
            texts[i : i + 1], SMALL_SETTINGS
        )
        exp_logits = np.exp(frequencies @ embeddings[buckets] @ output_weights + bias)
        expected.append(exp_logits / exp_logits.sum())
    scores = subwords.SubwordScorer(SMALL_SETTINGS, *model.weights).probabilities(texts)
    np.testing.assert_allclose(scores, expected, rtol=1e-3)


def test_scores_edge_case_and_duplicate_texts(spark, model):
    scores = column(
        score_quality(documents(spark, EDGE_CASE_TEXTS * 2), model), "score", "doc_id"
    )
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert score_quality(documents(spark, []), model).collect() == []


def test_untrained_model_returns_neutral_scores_and_keeps_all_documents(spark):
    docs = documents(spark, ["a text", None])
    untrained = train_quality_model(
        docs, make_labels_df(spark, []), settings=SMALL_SETTINGS
    )
    assert column(score_quality(docs, untrained), "score", "doc_id") == [0.5, 0.5]
    assert filter_by_quality(docs, untrained).count() == 2
