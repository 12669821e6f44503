"""Score documents with a log-bilinear language model trained on the corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. The
network predicts a token's *class*: each frequent word has its own class, and other words share
classes by suffix. Within a class, a word's probability is proportional to its count. The total
probability of out-of-vocabulary (OOV) words is a Good-Turing estimate, split evenly over an assumed
V + 1 words for a vocabulary of size V. The probabilities therefore sum to 1. The vocabulary remains
a DataFrame and may be of any size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.arrays import (
    Words,
    bounds,
    hash_texts,
    places,
    run_sums,
    split_words,
    iter_text_chunks,
)
from thermofleet.llm.frames import (
    as_text,
    count_words,
    map_texts,
    cache_per_worker,
    columns_except,
)
from thermofleet.llm.log_bilinear import (
    CONTEXT_SIZE,
    Network,
    Predictor,
    Trainer,
    init_network,
)
from thermofleet.plans.workspace import materialize

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""

_MAX_BROADCAST_WORD_LENGTH = 40
_MAX_WARM_UP_EPOCHS = 10


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. ``broadcast_words`` affects only the query plan, not the scores."""

    word_classes: int = 768
    ending_classes: int = 256
    dimensions: int = 16
    warm_up_tokens: int = 1_000_000
    broadcast_words: int = 400_000


@dataclass(frozen=True)
class WordClassEncoder:
    """Maps words to class IDs: one per frequent word, then suffix hash buckets for the rest."""

    frequent: pa.Array
    endings: int

    def __len__(self) -> int:
        return len(self.frequent) + self.endings

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class ID of each word."""
        word_ids = pc.index_in(words, self.frequent).fill_null(-1).to_numpy()
        suffix_ids = hash_texts(pc.utf8_slice_codeunits(words, -2)) % np.uint64(
            self.endings
        )
        return np.where(
            word_ids >= 0, word_ids, len(self.frequent) + suffix_ids.view(np.int64)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its vocabulary (``word``, ``count``) and corpus statistics."""

    vocabulary: DataFrame
    common_words: pa.Table
    classes: WordClassEncoder
    network: Network
    train_tokens: int
    distinct_tokens: int
    unknown_share: float


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Build the vocabulary and train the network on all tokens in ``text``.

    A single task warms up the network on a sample of about ``warm_up_tokens``. Each partition then
    trains its own copy, and the parameters are averaged, weighted by token count. The weights
    therefore depend slightly on the partitioning; the counts do not. Null texts are treated as
    empty, and duplicate rows count each time. With empty input, every word is out of vocabulary.
    """
    texts = docs.select(as_text("text").alias("text"))
    vocabulary = materialize(count_words(texts, "text", _tokenize))
    common_words = _most_common_words(
        vocabulary, max(settings.broadcast_words, 2 * settings.word_classes)
    )
    frequent_words = common_words["word"][: settings.word_classes].to_pylist()
    encoder = WordClassEncoder(
        pa.array(frequent_words, pa.large_string()), settings.ending_classes
    )

    class_stats = (
        vocabulary.withColumn(
            "class", map_texts("word", lambda w: pa.array(encoder.of(w)), "long")
        )
        .groupBy("class")
        .agg(F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1))
    )
    totals = np.zeros((len(encoder), 3), np.int64)
    for word_class, *sums in class_stats.collect():
        totals[word_class] = sums
    n_tokens, vocab_size, n_singletons = totals.sum(axis=0).tolist()

    network = init_network(totals[:, 0] / max(n_tokens, 1), settings.dimensions)
    if n_tokens:
        warm_up_ratio = settings.warm_up_tokens / n_tokens
        sample = texts.sample(min(warm_up_ratio, 1.0), seed=0).repartition(1)
        epochs = min(math.ceil(warm_up_ratio), _MAX_WARM_UP_EPOCHS)
        network = _train_with_parameter_averaging(
            sample, encoder, network, rate=0.2, epochs=epochs
        )
        network = _train_with_parameter_averaging(
            texts, encoder, network, rate=0.05, epochs=1
        )
    oov_mass = (n_singletons + 1) / (n_tokens + n_singletons + 1)
    return LanguageModel(
        vocabulary, common_words, encoder, network, n_tokens, vocab_size, oov_mass
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each row's ``text`` with token counts and base-10 log-probabilities.

    ``score`` is the log-probability of the full text under the model, and ``base_score`` under a
    unigram baseline with add-one smoothing. ``n_tokens`` counts the text's tokens, ``n_known`` its
    in-vocabulary tokens, and ``train_tokens`` the tokens in the training corpus. Common words are
    looked up in a size-limited broadcast table; all others are joined against the vocabulary.

    A null or empty text consists of just the end-of-text token. Every row is scored, including
    duplicates, and empty input gives empty output. Other columns are preserved unless their names
    collide with an output column.
    """
    new_columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    # Parquet cannot store an empty struct, so always include a placeholder text field.
    passthrough_columns = [
        F.lit(0).alias("text"),
        *columns_except(docs, "text", *new_columns),
    ]
    scorer = cache_per_worker(
        docs.sparkSession,
        _CommonWordScorer,
        model.common_words,
        model.classes.frequent,
        model.classes.endings,
        *model.network,
    )
    rare_words_type = "array<struct<word: string, class_score: double>>"
    schema = f"tokens long, known long, smoothed double, modelled double, rare {rare_words_type}"
    partial_scores = materialize(
        docs.select(
            F.struct(*passthrough_columns).alias("doc"),
            map_texts("text", lambda texts: scorer().score(texts), schema).alias(
                "sums"
            ),
        ).select("doc", "sums.*", F.monotonically_increasing_id().alias("row"))
    )
    rare_scores = (
        partial_scores.select("row", F.inline("rare"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_smoothed"),
            F.sum(F.col("class_score") + F.log10("count")).alias("rare_modelled"),
        )
    )
    n_known, smoothed_sum, model_sum = (
        F.col(name) + F.zeroifnull(f"rare_{name}")
        for name in ("known", "smoothed", "modelled")
    )
    n_tokens = F.col("tokens")
    train_tokens = model.train_tokens
    known_log_scale = (
        math.log10((1 - model.unknown_share) / train_tokens) if train_tokens else 0.0
    )
    oov_log_prob = math.log10(model.unknown_share / (model.distinct_tokens + 1))
    scores = [
        n_tokens,
        n_known,
        F.lit(train_tokens).cast("long"),
        smoothed_sum - n_tokens * math.log10(train_tokens + model.distinct_tokens + 1),
        model_sum + n_known * known_log_scale + (n_tokens - n_known) * oov_log_prob,
    ]
    score_cols = [score.alias(name) for score, name in zip(scores, new_columns)]
    return (
        partial_scores.join(rare_scores, "row", "left")
        .select("doc.*", *score_cols)
        .drop("text")
    )


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, bounds(words.per_text)[1:], len(words.distinct))
    distinct = pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)])
    return Words(distinct, codes, words.per_text + 1)


def _build_examples(
    tokens: Words, encoder: WordClassEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's context (preceding classes in its text, in order) and target class."""
    targets = encoder.of(tokens.distinct).take(tokens.codes)
    positions = places(tokens.per_text)
    context_columns = [
        np.where(positions >= lag, np.roll(targets, lag), len(encoder))
        for lag in range(CONTEXT_SIZE, 0, -1)
    ]
    return np.stack(context_columns, axis=1), targets


def _most_common_words(vocabulary: DataFrame, top_k: int) -> pa.Table:
    """Return the ``top_k`` short words by count, using a histogram to avoid a full sort."""
    words = vocabulary.filter(F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    count_bin = F.floor(4 * F.log2("count")).alias("level")
    min_bin, n_words = 0, 0
    for min_bin, size in sorted(
        words.groupBy(count_bin).agg(F.count("*")).collect(), reverse=True
    ):
        if (n_words := n_words + size) >= top_k:
            break
    return (
        words.filter(count_bin >= min_bin)
        .orderBy(F.desc("count"), "word")
        .limit(top_k)
        .toArrow()
    )


def _train_with_parameter_averaging(
    texts: DataFrame,
    encoder: WordClassEncoder,
    network: Network,
    rate: float,
    epochs: int,
) -> Network:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, rate, seed=TaskContext.get().partitionId())
        n_tokens = 0
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                contexts, targets = _build_examples(_tokenize(chunk), encoder)
                for _ in range(epochs):
                    trainer.learn(contexts, targets)
                n_tokens += len(targets)
        if n_tokens:
            yield pa.record_batch(
                {"seen": [n_tokens], "parameters": [trainer.network.parameters]}
            )

    means = (
        texts.mapInArrow(train_partition, "seen long, parameters array<float>")
        .select("seen", F.posexplode("parameters"))
        .groupBy("pos")
        .agg(F.expr("sum(seen * double(col)) / sum(seen)").alias("mean"))
        .toArrow()
        .sort_by("pos")
    )
    if not len(means):
        return network
    return network._replace(parameters=means["mean"].to_numpy().astype(np.float32))


class _CommonWordScorer:
    """Scores tokens found in the broadcast table and returns the rest for the vocabulary join."""

    def __init__(
        self, common: pa.Table, frequent: pa.Array, n_suffixes: int, *network
    ) -> None:
        self._words = common["word"].combine_chunks().cast(pa.large_string())
        self._counts = np.append(common["count"].to_numpy(), 0)
        self._classes = WordClassEncoder(frequent, n_suffixes)
        self._predictor = Predictor(Network(*network))
        self._log_frequencies = np.log(
            np.maximum(Network(*network).frequencies, 1e-200)
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's partial sums over common words, plus a list of its rare words.

        A *class score* is the log ratio of a class's probability in context to its prior. Adding
        the word's log relative frequency gives its log-probability among in-vocabulary words.
        """
        tokens = _tokenize(texts)
        contexts, targets = _build_examples(tokens, self._classes)
        log_probs = self._predictor.log_probabilities(contexts, targets)
        class_scores = (log_probs - self._log_frequencies[targets]) / math.log(10)

        counts = self._counts[
            pc.index_in(tokens.distinct, self._words).fill_null(-1).to_numpy()
        ]
        is_common = (counts > 0)[tokens.codes]
        n_known = run_sums(is_common, tokens.per_text, np.int64)
        model_scores = (
            class_scores + np.log10(np.maximum(counts, 1))[tokens.codes]
        ) * is_common
        rare_words = tokens.distinct.take(tokens.codes[~is_common]).cast(pa.string())
        rare_batch = pa.record_batch(
            {"word": rare_words, "class_score": class_scores[~is_common]}
        )
        return pa.record_batch(
            {
                "tokens": tokens.per_text,
                "known": n_known,
                "smoothed": run_sums(
                    np.log10(counts + 1)[tokens.codes], tokens.per_text
                ),
                "modelled": run_sums(model_scores, tokens.per_text),
                "rare": pa.ListArray.from_arrays(
                    bounds(tokens.per_text - n_known), rare_batch.to_struct_array()
                ),
            }
        ).to_struct_array()
