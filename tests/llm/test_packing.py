"""Tests that packing preserves all tokens and dominance reduction preserves optimality."""

from functools import cache
from itertools import accumulate
from random import Random

import numpy as np

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    needs_tokenizers,
    prose,
    table,
    with_conflicting_columns,
)
from thermofleet.llm import bin_packing, packing
from thermofleet.llm.tokens import resolve_tokenizer_path

TOKENIZER = "word_bpe_49k.json"


def optimal_bin_count(sizes, capacity):
    @cache
    def min_bins(index, residuals):
        if index == len(sizes):
            return len(residuals)
        choices = [
            (*residuals[:i], r - sizes[index], *residuals[i + 1 :])
            for i, r in enumerate(residuals)
        ]
        choices.append((*residuals, capacity - sizes[index]))
        return min(
            min_bins(index + 1, tuple(sorted(c))) for c in choices if min(c) >= 0
        )

    return min_bins(0, ())


def test_fixed_bins_are_part_of_an_optimal_packing():
    rng, item_counts = Random(0), set()
    for _ in range(600):
        min_size = rng.choice([1, 6, 9])
        sizes = [
            rng.randint(min_size, rng.choice([18, 36]))
            for _ in range(rng.randint(1, 8))
        ]
        fixed, remaining = bin_packing.reduce_by_dominance(sizes, 36)
        assert sorted(
            [*(size for items in fixed for size in items), *remaining]
        ) == sorted(sizes)
        assert all(sum(items) <= 36 for items in fixed)
        assert len(fixed) + optimal_bin_count(remaining, 36) == optimal_bin_count(
            sizes, 36
        )
        item_counts |= set(map(len, fixed))
    assert item_counts == {1, 2, 3}


def test_best_fit_selects_tightest_bin():
    assert bin_packing.best_fit_decreasing([1, 4, 5, 7], 10) == [(7,), (5, 4, 1)]


def test_sharded_packing_is_dense_and_contiguous_with_duplicate_rows(spark):
    lengths = [*np.random.default_rng(0).integers(1, 65, 2000).tolist(), *[7] * 1000]
    pieces = table(
        spark, [(length, 1) for length in lengths], "length long, offset int"
    )
    sequences = {}
    for length, sequence, offset in packing.pack_pieces(
        pieces, 64, shard_pieces=800
    ).collect():
        sequences.setdefault(sequence, []).append((offset, length))
    assert sorted(
        length for spans in sequences.values() for _, length in spans
    ) == sorted(lengths)
    for spans in sequences.values():
        offsets, sizes = zip(*sorted(spans))
        assert offsets == (0, *accumulate(sizes[:-1])) and sum(sizes) <= 64
    assert len(sequences) <= 1.02 * sum(lengths) / 64


def test_pieces_with_invalid_lengths_get_null_offsets(spark):
    pieces = with_conflicting_columns(
        table(spark, [(None,), (0,), (4,), (5,)], "length int")
    )
    packed_df = packing.pack_pieces(pieces, 4).select("length", "offset", "shard")
    assert collect_sorted_rows(packed_df) == [
        (n, 0 if n == 4 else None, "extra") for n in (None, 0, 4, 5)
    ]


@needs_tokenizers
def test_sequences_preserve_all_pieces_of_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, seed * 9) for seed in range(20)),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=0, capacity=128
    )
    sequences = packing.assemble_sequences(packing.pack_pieces(pieces, 128)).collect()

    actual = [
        (doc_id, piece.tolist())
        for row in sequences
        for doc_id, piece in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]
    expected = [
        (doc_id, token_ids[start : start + 128])
        for doc_id, token_ids in zip(ids, reference_token_ids(TOKENIZER, texts, 0))
        for start in range(0, len(token_ids), 128)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@needs_tokenizers
def test_empty_input_produces_no_pieces(spark):
    pieces = packing.tokenize_and_split(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER), 0, 128
    )
    assert packing.pack_pieces(pieces, 128).collect() == []
