"""Tests that per-word encoding matches the tokenizers library and that token files round-trip."""

import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    needs_tokenizers,
    prose,
    with_conflicting_columns,
)
from thermofleet.llm import tokens
from thermofleet.llm.token_files import (
    ids_checksum,
    read_token_files,
    write_token_files,
)
from thermofleet.llm.tokens import Encoder, resolve_tokenizer_path

pytestmark = needs_tokenizers

TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aZé0.,'!<Σİ \n\t\r\x1c\x85\xa0́ 　",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 150_000)
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"), 2)
    rng = Random(0)
    for _ in range(6):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)
        ]
        assert encode_to_lists(encoder, texts) == reference_token_ids(name, texts, 2)
    assert encode_to_lists(encoder, ["", ""]) == [[2], [2]]


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    assert encode_to_lists(Encoder(tokenizer.to_str(), 9), ["a a"]) == [[2, 0, 9]]


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [*EDGE_CASE_TEXTS, *["again"] * 15, *map(prose, range(20)), "no id"]
    ids = [*range(-3, len(EDGE_CASE_TEXTS) - 3), *[50] * 15, *range(100, 120), None]
    docs = with_conflicting_columns(documents(spark, texts[::-1], ids[::-1]))
    write_token_files(
        docs, f"{tmp_path}/ids", resolve_tokenizer_path(TOKENIZER), end_id=2
    )

    stored_df = read_token_files(spark, f"{tmp_path}/ids").withColumn(
        "crc", ids_checksum("ids")
    )
    rows = sorted(stored_df.collect(), key=lambda row: row.start)
    expected = reference_token_ids(TOKENIZER, texts, 2)
    assert [(row.doc_id, row.ids) for row in rows] == list(zip(ids, expected))
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        list(map(len, expected))
    ).tolist()
    assert [row.crc for row in rows] == [
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in expected
    ]
    files = sorted(tmp_path.glob("ids/documents/*.orc"))
    ids_per_file = [orc.read_table(file)["doc_id"].to_pylist() for file in files]
    assert (
        sum(ids_per_file, []) == ids
        and sum(50 in doc_ids for doc_ids in ids_per_file) > 1
    )


def test_orc_files_use_stripes_rle_bloom_filters_and_predicate_pushdown(
    spark, tmp_path, capsys
):
    docs = documents(spark, [prose(seed) for seed in range(4000)])
    write_token_files(
        docs,
        f"{tmp_path}/ids",
        resolve_tokenizer_path(TOKENIZER),
        2,
        stripe_bytes=65_536,
    )
    (file,) = tmp_path.glob("ids/documents/*.orc")
    orc_file_cls = spark._jvm.org.apache.orc.OrcFile
    options = orc_file_cls.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file_cls.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(file)), options
    )
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert len(reader.getStripes()) > 1 and reader.getRowIndexStride() == 1000
    for part in ("ROW_INDEX column: 1", "BLOOM_FILTER_UTF8 column: 1", "DIRECT_V2"):
        assert part in footer

    lookup_df = read_token_files(spark, f"{tmp_path}/ids").filter("doc_id = 3210")
    lookup_df.explain("formatted")
    assert "EqualTo(doc_id,3210)" in capsys.readouterr().out
    assert [row.ids for row in lookup_df.collect()] == reference_token_ids(
        TOKENIZER, [prose(3210)], 2
    )


def test_empty_input_produces_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), f"{tmp_path}/ids", resolve_tokenizer_path(TOKENIZER), 2
    )
    assert read_token_files(spark, f"{tmp_path}/ids").collect() == []
