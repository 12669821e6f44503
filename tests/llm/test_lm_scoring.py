"""Tests that the language model is normalised, learns word order, and counts tokens exactly."""

import math
import re
from collections import Counter
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import column
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from thermofleet.llm.lm_scoring import ModelSettings, score_texts, train_language_model
from thermofleet.llm.log_bilinear import Predictor, init_network

SMALL_SETTINGS = ModelSettings(word_classes=12, ending_classes=8, dimensions=8)


def sentences(seed: int) -> str:
    rng = Random(seed)
    parts = (
        ["The", "a"],
        ["cat", "dog", f"pet{rng.randrange(60)}"],
        ["sleeps.", "runs."],
    )
    return " ".join(rng.choice(words) for _ in range(30) for words in parts)


def tokens_of(text: str | None) -> list[str]:
    return [
        *re.findall("[^\x20\x09-\x0d]+", (text or "").encode().lower().decode()),
        "",
    ]


TRAINING_TEXTS = [*map(sentences, range(200)), *EDGE_CASE_TEXTS[:6], "y" * 99, "once"]
TOKEN_COUNTS = Counter(token for text in TRAINING_TEXTS for token in tokens_of(text))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS)), SMALL_SETTINGS
    )


def test_predictor_matches_full_softmax():
    frequencies = np.array([0.5, 0.3, 0.2, 0.0])
    network = init_network(frequencies, 3)
    network.parameters[:] = np.random.default_rng(0).normal(
        size=len(network.parameters)
    )
    inputs, positions, outputs, bias = network.layers()
    for context in product(range(5), repeat=2):
        weights = frequencies * np.exp(
            outputs @ (inputs[list(context)].ravel() @ positions) + bias
        )
        log_probs = Predictor(network).log_probabilities(
            np.array([context] * 4), np.arange(4)
        )
        np.testing.assert_allclose(
            np.exp(log_probs), weights / weights.sum(), atol=1e-5
        )


def test_token_counts_and_base_score_are_exact_for_edge_cases_and_duplicates(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        "y" * 99,
        "ONCE unseen İ i̇",
        sentences(999),
        sentences(999),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 1), len(texts) - 2])
    )
    rows = sorted(score_texts(docs, model).collect(), key=lambda row: row.doc_id)
    smoothed_total = TOKEN_COUNTS.total() + len(TOKEN_COUNTS) + 1
    for row, tokens in zip(rows, map(tokens_of, texts), strict=True):
        assert (row.n_tokens, row.train_tokens) == (len(tokens), TOKEN_COUNTS.total())
        assert row.n_known == sum(token in TOKEN_COUNTS for token in tokens)
        base_score = sum(
            math.log10((TOKEN_COUNTS[token] + 1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(base_score) and -math.inf < row.score < 0
        assert row.tokens == "extra"


def test_held_out_text_scores_above_unigram_baseline_reversed_text_and_gibberish(
    spark, model
):
    text = sentences(999)
    texts = [text, " ".join(text.split()[::-1]), " ".join(f"zz{n}" for n in range(90))]
    fluent, backward, gibberish = sorted(
        score_texts(documents(spark, texts), model).collect()
    )
    assert fluent.score > 0.75 * fluent.base_score
    assert fluent.score > backward.score > gibberish.score


def test_broadcast_and_join_lookups_give_same_scores(spark, model):
    docs = documents(spark, [sentences(5), "once unseen", None])
    join_model = replace(model, common_words=model.common_words[:2])
    assert_same_rows(score_texts(docs, join_model), score_texts(docs, model))


def test_first_token_probabilities_sum_to_one(spark, model):
    words = [word for word in TOKEN_COUNTS if word]
    scores = np.array(
        column(score_texts(documents(spark, [*words, ""]), model), "score", "doc_id")
    )
    classes = model.classes.of(pa.array([*words, ""], pa.large_string()))
    contexts = np.array([(len(model.classes), class_id) for class_id in classes[:-1]])
    eos_class_share = (
        TOKEN_COUNTS[""] / TOKEN_COUNTS.total() / model.network.frequencies[classes[-1]]
    )
    eos_probs = (
        np.exp(Predictor(model.network).log_probabilities(contexts, classes[-1]))
        * eos_class_share
    )
    known_prob = (
        10 ** scores[:-1] / (eos_probs * (1 - model.unknown_share))
    ).sum() + 10 ** scores[-1]
    assert known_prob + model.unknown_share == pytest.approx(1)


def test_all_tokens_are_unknown_without_training_data(spark, model):
    untrained = train_language_model(documents(spark, []), SMALL_SETTINGS)
    assert score_texts(documents(spark, ["a b"]), untrained).first() == (
        0,
        3,
        0,
        0,
        0.0,
        0.0,
    )
    assert score_texts(documents(spark, []), model).collect() == []
