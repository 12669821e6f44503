"""Tests for the predefined corpus queries on sample data and for each pipeline stage."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    needs_tokenizers,
    prose,
    table,
    with_conflicting_columns,
)
from thermofleet.llm import definitions, queries
from thermofleet.plans.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_vectors, definitions.NEAREST_VECTORS),
        (queries.duplicate_embeddings, definitions.DUPLICATE_EMBEDDINGS),
        (queries.language_model_scores, definitions.UNIGRAM_SCORES),
        (queries.url_verdicts, definitions.URL_RULES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, samples, query, sql):
    data_dir = samples / "sf0.001"
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    assert_same_rows(
        query(spark, str(data_dir)).select(*expected.column_names), expected
    )


@pytest.mark.parametrize(
    ("query", "truth", "is_right"),
    [
        (queries.document_languages, "documents", "lang = lang_pred"),
        (queries.quality_scores, "labels", "quality = predicted"),
    ],
)
def test_classifier_is_accurate_on_held_out_documents(
    spark, samples, query, truth, is_right
):
    data_dir = samples / "sf0.01"
    predictions = query(spark, str(data_dir)).join(
        spark.read.parquet(f"{data_dir}/{truth}.parquet"), "doc_id"
    )
    assert (
        predictions.filter("held_out").selectExpr(f"avg(int({is_right}))").first()[0]
        >= 0.97
    )


def run_materialized_stages(spark, docs, data_dir):
    """Yield each stage's output rows, materializing the result between stages."""
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs, str(data_dir)))
        assert name == "best_fit_packing" or result_df.dtypes == docs.dtypes
        yield (docs := result_df).collect()


@needs_tokenizers
def test_each_stage_drops_expected_rows_from_edge_case_input(spark, tmp_path):
    languages = ["north", "south", "east"]
    sources = ["hot", "hot", "cold", None]
    rows = [
        (n, prose(n, 80, languages[n % 3]), languages[n % 3], sources[n % 4], 0)
        for n in range(120)
    ]
    rows += [
        (None, prose(500), None, None, None),
        (120, prose(501, 9000), "north", "hot", 0),
    ]
    clean = Counter(row[0] for row in rows)
    # Synthetic low-quality texts, exact and near duplicates, and texts without letters.
    junk = [
        (200 + n, "$$$ ".join(prose(n).split()), "north", "hot", 0) for n in range(20)
    ]
    duplicates = [
        rows[0],
        (300, *rows[1][1:]),
        (301, f"{rows[3][1]} more", *rows[3][2:]),
    ]
    non_alphabetic = [
        (400 + n, text, "north", "hot", 0) for n, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    labels = (
        [(n, 1) for n in range(60)] + [(200 + n, 0) for n in range(10)] + [(None, None)]
    )
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = with_conflicting_columns(
        table(spark, rows + junk + duplicates + non_alphabetic, DOCUMENTS_SCHEMA)
    )
    *outputs, pieces = run_materialized_stages(spark, docs, tmp_path)
    readable, high_quality, deduplicated, mixed = (
        Counter(row.doc_id for row in output) for output in outputs
    )
    assert readable == clean + Counter(row[0] for row in junk + duplicates)
    assert high_quality == clean + Counter(row[0] for row in duplicates)
    assert deduplicated == clean
    assert mixed < clean and len(mixed) > 30
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == mixed


@needs_tokenizers
def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
