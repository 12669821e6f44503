"""Builders for small test corpora. All languages, texts and sites here are synthetic."""

import os
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from thermofleet.llm.tokens import resolve_tokenizer_path

SYLLABLES = {
    "north": ["sk", "or", "vik", "hal", "en", "dra", "ø"],
    "south": ["la", "mi", "co", "en", "rú", "te", "zza"],
    "east": ["ра", "ни", "ко", "ст", "во", "же"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !?",
    "İ ß Σς 😀 \x00 a b",
    "word " * 30_000,
    "y" * 20_000,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "predicted",
        "lang_pred",
        "probability",
        "doc",
        "row",
        "node",
        "piece",
        "shard",
    ),
    *(
        "draw",
        "tokens",
        "topic",
        "word",
        "count",
        "host",
        "rule",
        "bucket",
        "kept",
        "ids",
        "a.b",
    ),
)

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the tokenizer files",
)


def prose(seed: int, words: int = 60, lang: str = "north") -> str:
    rng = Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(tokens)


def table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(2)


def documents(
    spark: SparkSession, texts: list[str | None], ids: list | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def reference_token_ids(
    name: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
        for text in texts
    ]


def reference_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each node with the lowest node ID in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
