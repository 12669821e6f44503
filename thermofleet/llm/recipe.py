"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.llm import mixing, packing
from thermofleet.llm.mixing import Margin
from thermofleet.llm.tokens import resolve_tokenizer_path
from thermofleet.llm.url_filter import ALLOW, BLOCK, Rule
from thermofleet.sources.tables import table_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Substrings used to infer a document's topic, for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("icense", "opyright"),
    "technical": ("://", "="),
    "correspondence": ("@",),
}
GENERAL_TOPIC = "general"

# Rebalance sources most strongly, languages moderately, and topics slightly.
MARGINS = (
    Margin("source", exponent=0.3),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.9),
)
MIX_FRACTION = 0.5

SEQUENCE_TOKENS = 2048
SEQUENCE_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_END_ID = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def sample_balanced_mix(docs: DataFrame) -> DataFrame:
    """Sample half of the tokens by ``MARGINS``; add ``topic``, ``n_tokens`` and ``probability``."""
    topic = mixing.keyword_topic("text", TOPIC_KEYWORDS, GENERAL_TOPIC)
    annotated = docs.withColumns(
        {"topic": topic, "n_tokens": mixing.word_count("text")}
    )
    return mixing.mix_documents(annotated, MARGINS, "n_tokens", MIX_FRACTION)


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    tokenizer_path = resolve_tokenizer_path(SEQUENCE_TOKENIZER)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    piece_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(piece_checksums, SEQUENCE_TOKENS)
