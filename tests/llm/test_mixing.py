"""Tests that raked sampling probabilities and the resulting sample match the target margins."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.llm.corpus import documents, table, with_conflicting_columns
from thermofleet.llm import mixing
from thermofleet.llm.mixing import Margin, calibrate, mix_documents

MARGINS = [
    Margin("source", exponent=0),
    Margin("lang", {"a": 3, None: 1}),
    Margin("topic", {0: 0.4, 1: 0.6}),
]


@pytest.fixture
def docs(spark):
    return spark.range(30_000, numPartitions=2).selectExpr(
        "id AS doc_id",
        "'text' AS text",
        "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 < 9 THEN 'warm' END AS source",
        "IF(id % 7 < 3 OR id % 10 = 0, 'a', NULL) AS lang",
        "int(id % 11 < 4) AS topic",
        "10 + id % 13 AS size",
    )


def shares(rows, column, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[column]] += weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items()}


def test_sampled_tokens_match_all_margins_without_python_udfs(docs, capsys):
    mixed_df = mix_documents(docs, MARGINS, "size", 0.1)
    mixed_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    sampled_rows = mixed_df.collect()
    assert sum(row.size for row in sampled_rows) == pytest.approx(
        0.1 * 30_000 * 16, rel=0.05
    )
    cells = calibrate(docs, MARGINS, "size", 0.1).collect()
    targets = {
        "source": dict.fromkeys(["hot", "warm", None], 1 / 3),
        "lang": {"a": 0.75, None: 0.25},
        "topic": {0: 0.4, 1: 0.6},
    }
    for name, target in targets.items():
        calibrated_shares = shares(
            cells, name, lambda cell: cell.cell_tokens * cell.probability
        )
        assert calibrated_shares == pytest.approx(target, abs=1e-4)
        assert shares(sampled_rows, name, lambda row: row.size) == pytest.approx(
            target, abs=0.03
        )


def test_distributed_raking_matches_single_task_raking(spark, monkeypatch):
    rows = [
        (source, lang, size * multiplier)
        for source, size in (("x", 30), (None, 10))
        for lang, multiplier in (("a", 1), ("b", 4))
    ]
    cells = table(spark, rows, "source string, lang string, size long")
    margins = [Margin("source", exponent=0), Margin("lang", exponent=0.5)]
    single_task = collect_sorted_rows(calibrate(cells, margins, "size", 0.15))
    assert [row[3] for row in single_task] == pytest.approx(
        [1 / 2, 1 / 4, 1 / 6, 1 / 12]
    )
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 0)
    distributed = collect_sorted_rows(calibrate(cells, margins, "size", 0.15))
    assert [row[3] for row in distributed] == pytest.approx(
        [row[3] for row in single_task]
    )


def test_small_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    rows = [
        ("large", 900),
        ("small", 50),
        ("small", None),
        ("small", -5),
        ("unnamed", 50),
    ]
    margins = [Margin("source", {"large": 1, "small": 1})]
    rates_df = calibrate(
        table(spark, rows, "source string, size long"), margins, "size", 0.5
    )
    expected = [
        ("large", 900, pytest.approx(250 / 900)),
        ("small", 50, 1),
        ("unnamed", 50, 0),
    ]
    assert collect_sorted_rows(rates_df) == expected


def test_sampling_is_deterministic_and_handles_edge_cases(spark):
    rows = [(n, "a b", "s") for n in range(200)] * 2 + [
        (None, None, None),
        (None, "", "s"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, source string")
    )

    def sample(df, seed=0):
        return mix_documents(
            df, [Margin("source")], mixing.word_count("text"), 0.5, seed
        )

    sampled_df = sample(docs)
    assert sorted(sampled_df.columns) == sorted(docs.columns)
    id_counts = Counter(
        row.doc_id for row in sampled_df.collect() if row.doc_id is not None
    )
    assert set(id_counts.values()) == {2} and 70 < len(id_counts) < 130
    assert (
        collect_sorted_rows(sample(docs.repartition(3)))
        == collect_sorted_rows(sampled_df)
        != collect_sorted_rows(sample(docs, seed=1))
    )
    assert sample(docs.limit(0)).collect() == []


def test_counts_words_and_assigns_first_matching_topic(spark):
    docs = documents(spark, [None, " ", "pay\tthe\n law ", "word " * 30_000 + "pay"])
    topic = mixing.keyword_topic(
        "text", {"legal": ["law"], "money": ["cash", "pay"]}, "other"
    )
    result_df = docs.select(mixing.word_count(F.col("text")), topic)
    assert collect_sorted_rows(result_df) == [
        (0, "other"),
        (0, "other"),
        (3, "legal"),
        (30_001, "money"),
    ]
