"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
but the last return a subset of their input rows with the schema unchanged, regardless of column
names. Empty input produces empty output. ``run`` materializes each result as Parquet in the shared
directory, so losing an executor only requires rerunning that executor's tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.llm import language_id, minhash_dedup, quality, recipe
from thermofleet.llm.recipe import read_corpus_table
from thermofleet.plans.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text matches one of the corpus's labelled languages.

    Texts that are null, contain no letters or match no language are dropped. Documents with a null
    ``lang`` are excluded from training but can still pass the filter. Duplicate rows are kept or
    dropped together.
    """
    return language_id.filter_by_language(docs, language_id.learn_languages(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass a quality classifier trained on the ``labels`` table.

    Null and empty texts are scored with the classifier's prior. Duplicate rows are kept or dropped
    together. If the input has no positive or no negative labelled example, all documents are kept.
    """
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, model)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster.

    Identical rows count as duplicates, as do all null and blank texts. Null IDs sort last.
    """
    return minhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target source, language and topic proportions.

    A null source or language is its own category, and a null text has zero tokens. Duplicate rows
    are kept or dropped together.
    """
    wrapped_df = docs.select(
        F.struct("*").alias("row"), "doc_id", "text", "source", "lang"
    )
    return recipe.sample_balanced_mix(wrapped_df).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2048-token sequences and return one row per chunk.

    A null text yields only the EOS token. Duplicate rows are each packed separately.
    """
    return recipe.build_sequence_layout(docs)


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
