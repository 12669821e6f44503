"""Tests that cross-parsing matches a naive parser and identifies synthetic languages."""

from random import Random

import numpy as np
import pytest

from tests.builders import column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from thermofleet.llm.language_id import (
    LanguageSamples,
    identify_languages,
    filter_by_language,
    learn_languages,
)
from thermofleet.llm.suffix_automaton import SuffixAutomaton


def naive_phrase_count(text: bytes, sample: bytes) -> int:
    phrase_count = 0
    while text:
        match_length = max(n for n in range(len(text) + 1) if text[:n] in sample)
        text, phrase_count = text[max(match_length, 1) :], phrase_count + 1
    return phrase_count


def test_automaton_phrase_counts_match_naive_parser():
    rng = Random(0)
    for _ in range(30):
        sample = bytes(rng.choices(b"abc", k=rng.randint(1, 80)))
        texts = [bytes(rng.choices(b"aabbccd", k=rng.randrange(41))) for _ in range(20)]
        padded_batch = np.array(
            [list(text.ljust(40, b"\0")) for text in texts], np.uint8
        ).T
        expected = [naive_phrase_count(text, sample) for text in texts]
        assert SuffixAutomaton(sample).count_phrases(padded_batch).tolist() == expected


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(lang, prose(seed, lang=lang)) for lang in SYLLABLES for seed in range(8)]
    rows += [("north", prose(seed)) for seed in range(8, 300)] + [
        ("south", prose(0, lang="south"))
    ] * 150
    rows += [(None, prose(1)), ("digits", "12 34"), ("blank", None)]
    return with_conflicting_columns(table(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def learned(labelled):
    return learn_languages(labelled, sample_rows=40, sample_bytes=9000)


def test_samples_are_bounded_and_independent_of_partitioning(labelled, learned):
    assert learned.texts.keys() == SYLLABLES.keys()
    assert max(map(len, learned.texts.values())) == 9000
    assert (
        learn_languages(labelled.repartition(5), sample_rows=40, sample_bytes=9000)
        == learned
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_languages(labelled, max_languages=2)


def test_identifies_language_of_unseen_documents_from_full_text(spark, learned):
    examples = [
        (lang, prose(seed, 8, lang).upper())
        for lang in SYLLABLES
        for seed in range(900, 930)
    ]
    examples.append(("south", prose(1, 3000) + " " + prose(2, 30_000, "south")))
    languages, texts = map(list, zip(*examples))
    predictions_df = identify_languages(documents(spark, texts), learned)
    assert column(predictions_df, "lang_pred", "doc_id") == languages


def test_texts_without_letters_are_undetermined_and_other_columns_are_preserved(
    spark, learned
):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    rows = sorted(
        identify_languages(docs, learned).collect(), key=lambda row: row.doc_id
    )
    has_letter = [any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS * 2]
    assert [row.lang_pred != "und" for row in rows] == has_letter
    assert all(0 <= row.score <= 1 and row.doc == "extra" for row in rows)
    assert identify_languages(docs.limit(0), learned).collect() == []


def test_tie_resolves_to_first_language(spark):
    identical_samples = LanguageSamples({"a": b" same text ", "b": b" same text "})
    assert identify_languages(documents(spark, ["same"]), identical_samples).first()[
        2:
    ] == ("a", 0.5)


def test_filter_drops_unknown_scripts_and_unwanted_languages(spark, labelled, learned):
    docs = with_conflicting_columns(
        documents(spark, [prose(900), prose(901, lang="east"), "未知の文字です", None])
    )
    filtered_df = filter_by_language(docs, learned)
    assert (
        column(filtered_df, "doc_id", "doc_id") == [0, 1]
        and filtered_df.dtypes == docs.dtypes
    )
    assert column(
        filter_by_language(docs, learned, wanted=["east"]), "doc_id", "doc_id"
    ) == [1]
    empty_samples = learn_languages(labelled.limit(0))
    assert column(filter_by_language(docs, empty_samples), "doc_id", "doc_id") == [
        0,
        1,
        2,
    ]
    assert (
        column(identify_languages(docs, empty_samples), "lang_pred", "doc_id")
        == ["und"] * 4
    )
