"""Word segmentation of hostnames such as ``bestcasinobonus``, using a unigram model and Viterbi."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.arrays import Words, as_bytes, from_bytes, split_words
from thermofleet.llm.frames import count_words
from thermofleet.plans.joins import lookup_join
from thermofleet.plans.workspace import materialize

MAX_WORD_LENGTH = 24

# Caller-supplied seed words get a count of at least this fraction of the corpus total.
_NAMED_WORD_SHARE = 1e-4


def letter_runs(text: Column | str) -> Column:
    """Extract all sequences of consecutive letters from a text column."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def learn_lexicon(pages: DataFrame, seed_words: Sequence[str] = ()) -> DataFrame:
    """Build a ``(word, count)`` lexicon from the tag-stripped ``html`` and ``seed_words``."""
    counts = count_words(pages, "html", _visible_words).filter(
        F.length("word") <= MAX_WORD_LENGTH
    )
    counts = materialize(counts)
    total = counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
    seed_counts = pages.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(seed_words)).cast("array<string>")).alias("word"),
        F.lit(1 + int(total * _NAMED_WORD_SHARE)).cast("long").alias("count"),
    )
    return counts.unionByName(seed_counts)


def segment_hosts(hosts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct ``host`` that contains letters into its most likely ``words``.

    Host substrings are joined against the lexicon, so the lexicon can be arbitrarily large.
    """
    total = lexicon.agg(F.zeroifnull(F.sum("count"))).first()[0] + 1
    substrings = f"""array_distinct(flatten(transform(runs, run ->
        flatten(transform(sequence(1, length(run)), start ->
            transform(sequence(1, least({MAX_WORD_LENGTH}, length(run) - start + 1)), size ->
                substr(run, start, size)))))))"""
    # A valid DNS label has at most 63 characters, so longer runs are split at that length.
    runs = F.regexp_extract_all("host", F.lit(r"\p{L}{1,63}"), 0)
    unique_hosts = materialize(
        hosts.select("host")
        .distinct()
        .withColumns({"runs": runs, "number": F.monotonically_increasing_id()})
    )
    candidates = unique_hosts.select(
        "number", F.explode(F.expr(substrings)).alias("word")
    )
    matches = (
        lookup_join(candidates, lexicon, "word")
        .groupBy("number")
        .agg(F.sort_array(F.collect_list(F.struct("word", "count"))).alias("found"))
    )

    def segment(batch_runs: pa.Array, batch_matches: pa.Array) -> pa.Array:
        batch_words = []
        for host_runs, entries in zip(
            batch_runs.to_pylist(), batch_matches.to_pylist()
        ):
            counts = {entry["word"]: entry["count"] for entry in entries or ()}
            batch_words.append(
                [w for run in host_runs for w in viterbi_split(run, counts, total)]
            )
        return pa.array(batch_words, pa.list_(pa.string()))

    words = F.arrow_udf(segment, "array<string>")("runs", "found").alias("words")
    return (
        unique_hosts.filter("size(runs) > 0")
        .join(matches, "number", "left")
        .select("host", words)
    )


def viterbi_split(text: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the segmentation of ``text`` that maximizes the product of word probabilities.

    A known word has probability ``count / total``. An out-of-vocabulary word has probability
    ``1 / total``, divided by 10 for each letter.
    """
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(end):
            count = counts.get(text[start:end], 10.0 ** (start - end))
            candidates.append((best[start][0] + math.log(total / count), start))
        best.append(min(candidates))

    words, end = [], len(text)
    while end:
        start = best[end][1]
        words.append(text[start:end])
        end = start
    return words[::-1]


def _visible_words(html: pa.Array) -> Words:
    data, offsets = as_bytes(
        pc.utf8_lower(pc.replace_substring_regex(html, "<[^<>]*>", " "))
    )
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    cleaned = np.where(is_letter, data, np.uint8(ord(" ")))
    return split_words(from_bytes(cleaned, offsets, pa.large_string()))
