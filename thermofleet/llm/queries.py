"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.llm import (
    embedding_dedup,
    language_id,
    lm_scoring,
    minhash_dedup,
    quality,
    recipe,
    search,
    token_files,
    url_filter,
)
from thermofleet.llm.recipe import read_corpus_table
from thermofleet.llm.tokens import resolve_tokenizer_path
from thermofleet.llm.vectors import finite_vector
from thermofleet.plans.workspace import new_run_dir


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 embeddings by inner product for every 100th id, quantised to 1/1024."""
    quantised = F.transform(
        finite_vector("embedding"), lambda x: F.floor(x.cast("double") * 1024)
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantised
    )
    return search.top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack document pieces into 2048-token sequences and return each piece's position."""
    return recipe.build_sequence_layout(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability, holding out one seventh of them from training."""
    docs = _read_documents(spark, data_dir, _is_held_out(folds=7, fold=2))
    model = lm_scoring.train_language_model(docs.filter("NOT held_out"))
    return lm_scoring.score_texts(docs.select("doc_id", "held_out", "text"), model)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to match the target token shares by source, language and topic."""
    sampled = recipe.sample_balanced_mix(
        read_corpus_table(spark, data_dir, "documents")
    )
    return sampled.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95 and its duplicate cluster."""
    return embedding_dedup.embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir, _is_held_out(folds=4, fold=2))
    labels = read_corpus_table(spark, data_dir, "labels")
    model = quality.train_quality_model(docs.filter("NOT held_out"), labels)
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to the URL's words."""
    classified = url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), recipe.URL_RULES
    )
    return classified.withColumn("words", F.array_join("words", " "))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents at a five-word shingle similarity >= 0.8."""
    return minhash_dedup.find_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a third of the documents from training."""
    docs = _read_documents(spark, data_dir, _is_held_out(folds=3, fold=1))
    samples = language_id.learn_languages(docs.filter("NOT held_out"))
    identified = language_id.identify_languages(
        docs.select("doc_id", "held_out", "text"), samples
    )
    return identified.drop("text")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to ORC, then read them back and compute their checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = new_run_dir(spark, "token-ids")
    token_files.write_token_files(
        docs, path, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    stored = token_files.read_token_files(spark, path)
    return stored.withColumn("ids_crc32", token_files.ids_checksum("ids")).drop("ids")


def _read_documents(spark: SparkSession, data_dir: str, held_out: Column) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )
