"""Document quality scoring and filtering with a subword classifier trained on labelled examples."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.llm import subwords
from thermofleet.llm.frames import as_text, map_texts, cache_per_worker
from thermofleet.llm.subwords import SubwordScorer, SubwordSettings, SubwordWeights

THRESHOLD = 0.7

_NUM_CLASSES = 2


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, with a flag for whether its training data contained both classes."""

    settings: SubwordSettings
    weights: SubwordWeights
    saw_both_labels: bool


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 3000,
    settings: SubwordSettings = SubwordSettings(),
) -> QualityModel:
    """Train a binary classifier on each document's full ``text``, joining ``labels`` on ``doc_id``.

    Training runs in a single task on at most ``sample_rows`` labelled documents, sampled by id
    hash. Null ids and labels other than 0 or 1 are ignored, and null text is treated as empty. Rows
    are deduplicated by id, keeping the lowest label and the lexicographically first text. With no
    training examples, the model scores every text 0.5.
    """
    texts = docs.select("doc_id", F.coalesce(as_text("text"), F.lit("")).alias("text"))
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("doc_id")
        targets = sample["label"].to_numpy()
        weights = subwords.train(
            sample["text"].combine_chunks(), targets, _NUM_CLASSES, settings
        )
        columns = {
            name: [values.tobytes()] for name, values in weights._asdict().items()
        }
        return pa.table(columns | {"labels": [len(set(targets))]})

    model_schema = "embeddings binary, output binary, bias binary, labels long"
    model_row = examples.groupBy().applyInArrow(fit, model_schema).first()
    if model_row is None:
        return QualityModel(
            settings, subwords.init_weights([], _NUM_CLASSES, settings), False
        )
    weights = SubwordWeights(
        np.frombuffer(model_row.embeddings, np.float32).reshape(settings.buckets, -1),
        np.frombuffer(model_row.output, np.float32).reshape(-1, _NUM_CLASSES),
        np.frombuffer(model_row.bias, np.float32),
    )
    return QualityModel(
        settings, weights, saw_both_labels=model_row.labels == _NUM_CLASSES
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of label 1 for the full ``text``) and ``predicted`` (0 or 1).

    Null and empty texts get the model's prior. Rows are scored independently, so duplicates are
    preserved and empty input gives an empty result. Existing ``score`` and ``predicted`` columns
    are overwritten.
    """
    scored = docs.withColumn("score", _score_column(docs.sparkSession, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, with the schema unchanged.

    A model that was not trained on both classes cannot separate them, so all rows are kept.
    """
    if not model.saw_both_labels:
        return docs
    return docs.filter(_score_column(docs.sparkSession, model) >= threshold)


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    get_scorer = cache_per_worker(
        spark, partial(SubwordScorer, model.settings), *model.weights
    )
    return map_texts(
        "text",
        lambda texts: pa.array(get_scorer().probabilities(texts)[:, 1]),
        "double",
    )
