"""A text classifier on averaged subword embeddings (Joulin et al., 2017), for use inside tasks.

Every word brings hashed features: itself, its character n-grams, and its pair with the word before.
A document's vector is the mean over its words of their features' vectors, and a softmax layer turns
that into the probabilities of the classes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from thermofleet.llm.arrays import (
    Words,
    as_bytes,
    bounds,
    hash_texts,
    run_indices,
    run_sums,
    splitmix64,
    split_words,
)

# A word that repeats the one before it makes the same pair whichever word it is, so what the model
# learns about stuttering also holds for words it has never seen.
_REPEATED_WORD = np.uint64(0)

# Stands before and after each word. It is white space, so no word holds it.
_WORD_BOUNDARY = ord(" ")


@dataclass(frozen=True)
class SubwordSettings:
    """The shape of the model and how long it trains."""

    buckets: int = 1 << 18
    dimensions: int = 8
    shortest_gram: int = 2
    longest_gram: int = 4
    epochs: int = 4
    min_steps: int = 4000
    learning_rate: float = 1.0
    seed: int = 0


class SubwordWeights(NamedTuple):
    """A vector per feature bucket, and the softmax layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class SubwordScorer:
    """Applies a trained model.

    Averaging and the output layer are both linear, so each bucket's vector is multiplied by that
    layer once, and documents average the products.
    """

    def __init__(self, settings: SubwordSettings, *weights: np.ndarray) -> None:
        embeddings, output, self._bias = weights
        self._settings = settings
        self._logits = np.ascontiguousarray((embeddings @ output).T)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row per non-null text and a column per class. A blank text has only the bias."""
        words = split_words(texts)
        hashes = hash_texts(words.distinct)
        per_word = np.zeros((len(self._logits), len(hashes)))
        for word, bucket in _word_features(words.distinct, hashes, self._settings):
            for sums, logits in zip(per_word, self._logits):
                sums += np.bincount(word, logits.take(bucket), len(hashes))
        pairs = _pair_features(words, hashes, self._settings)
        totals = [
            run_sums(sums.take(words.codes) + logits.take(pairs), words.per_text)
            for sums, logits in zip(per_word, self._logits)
        ]
        return _softmax(
            (np.stack(totals) / np.maximum(words.per_text, 1)).T + self._bias
        )


def init_weights(
    labels: Sequence[int], classes: int, settings: SubwordSettings
) -> SubwordWeights:
    """Weights that give every text the add-one smoothed shares of the labels."""
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    random = np.random.default_rng(settings.seed)
    output = random.normal(0, settings.dimensions**-0.5, (settings.dimensions, classes))
    bias = np.log(np.bincount([*labels, *range(classes)]), dtype=np.float32)
    return SubwordWeights(embeddings, output.astype(np.float32), bias)


def train(
    texts: pa.Array, labels: Sequence[int], classes: int, settings: SubwordSettings
) -> SubwordWeights:
    """Minimise cross-entropy by stochastic gradient descent, one document at a time."""
    embeddings, output, bias = init_weights(labels, classes, settings)
    random = np.random.default_rng(settings.seed)
    examples = [
        _feature_frequencies(texts[row : row + 1], settings)
        for row in range(len(texts))
    ]
    epochs = max(settings.epochs, -(-settings.min_steps // len(examples)))
    order = np.concatenate([random.permutation(len(examples)) for _ in range(epochs)])
    whole_rows = embeddings.view(f"V{embeddings[0].nbytes}").ravel()
    for row, rate in zip(
        order, np.linspace(settings.learning_rate, 0, len(order)).tolist()
    ):
        buckets, shares = examples[row]
        vectors = embeddings.take(buckets, axis=0)
        document = shares @ vectors
        error = _softmax(document @ output + bias)
        error[labels[row]] -= 1
        # Each layer's step shrinks with the size of its input, or short texts would overshoot.
        vectors -= np.outer(shares, output @ error * (rate / (1 + shares @ shares)))
        whole_rows[buckets] = vectors.view(whole_rows.dtype).ravel()
        output -= np.outer(document, error * (rate / (1 + document @ document)))
        bias -= 0.01 * rate * error
    return SubwordWeights(embeddings, output, bias)


def _feature_frequencies(
    text: pa.Array, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of one text, and how often each occurs per word."""
    words = split_words(text)
    hashes = hash_texts(words.distinct)
    word, bucket = map(
        np.concatenate, zip(*_word_features(words.distinct, hashes, settings))
    )
    pairs = _pair_features(words, hashes, settings)
    counts = np.concatenate([np.bincount(words.codes)[word], np.ones(len(pairs))])
    buckets, which = np.unique(np.concatenate([bucket, pairs]), return_inverse=True)
    shares = np.bincount(which, counts) / max(len(words.codes), 1)
    return buckets.astype(np.int32), shares.astype(np.float32)


def _word_features(
    distinct: pa.Array, hashes: np.ndarray, settings: SubwordSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and their buckets: first of the whole words, then of the n-grams of each length."""
    yield np.arange(len(hashes)), _bucket(hashes, settings)

    data, offsets = as_bytes(distinct)
    letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    lengths = run_sums(data & 0xC0 != 0x80, np.diff(offsets), np.int64)
    letters = np.insert(letters, bounds(lengths), _WORD_BOUNDARY).astype(np.uint64)
    word = run_indices(lengths + 1)
    grams = splitmix64(letters)
    inside = np.ones(len(word), bool)
    for n in range(2, settings.longest_gram + 1):
        grams = splitmix64(grams[:-1] ^ letters[n - 1 :])
        if n > 2:
            inside = inside[:-1] & (letters[n - 2 : -1] != _WORD_BOUNDARY)
        if n >= settings.shortest_gram:
            yield word[: len(inside)][inside], _bucket(grams[inside], settings)


def _pair_features(
    words: Words, hashes: np.ndarray, settings: SubwordSettings
) -> np.ndarray:
    """For each word of the texts, the bucket of its pair with the word before it."""
    current = hashes.take(words.codes)
    previous = np.roll(current, 1)
    previous[bounds(words.per_text)[:-1][words.per_text > 0]] = 0
    pairs = splitmix64(previous * np.uint64(3) + current)
    return _bucket(np.where(previous == current, _REPEATED_WORD, pairs), settings)


def _bucket(hashes: np.ndarray, settings: SubwordSettings) -> np.ndarray:
    return (hashes.astype(np.uint32) % np.uint32(settings.buckets)).astype(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)
