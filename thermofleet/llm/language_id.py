"""Language identification by cross-parsing entropy.

Each language is modelled by a suffix automaton built from labelled text. An input text is greedily
parsed into longest matches against each automaton. A match costs the number of bits needed to
encode its position in the sample, which makes match counts comparable across sample sizes. The
language with the lowest total cost is predicted.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.llm.arrays import as_bytes, places, run_sums
from thermofleet.llm.frames import as_text, map_texts, cache_per_worker
from thermofleet.llm.suffix_automaton import PADDING, SuffixAutomaton

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_EXTRA_SAMPLES = 20

# The full text is split into lanes of this many bytes, which are parsed in lockstep. A lane
# boundary terminates the current match, so it affects all languages equally.
_LANE_SIZE = 256


@dataclass(frozen=True)
class LanguageSamples:
    """The normalised sample text of each learned language."""

    texts: dict[str, bytes]


def learn_languages(
    labelled_df: DataFrame,
    sample_rows: int = 150,
    sample_bytes: int = 60_000,
    max_languages: int = 256,
) -> LanguageSamples:
    """Build a reference sample from ``text`` for each language in ``lang``.

    Up to ``sample_rows`` texts per language are sampled by hash, concatenated shortest first for
    diversity, and truncated to ``sample_bytes``. Rows with a null language or no letters are
    ignored, and duplicates count once. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    rows = labelled_df.select(
        F.col("lang").cast("string"), as_text("text").alias("text")
    )
    valid_df = rows.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    hashed_df = valid_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    text_counts = hashed_df.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    text_counts = text_counts.limit(max_languages + 1).toArrow()
    if len(text_counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")

    def build_sample(group: pa.Table) -> pa.Table:
        sampled_texts = group.sort_by("draw")["text"][:sample_rows].to_pylist()
        data, _ = _normalise_texts(pa.array(sorted(sampled_texts, key=len)))
        return pa.table(
            {"lang": group["lang"][:1], "sample": [data[:sample_bytes].tobytes()]}
        )

    # Filter before the shuffle to about twice the requested rows per language, whatever its size.
    samples = (
        hashed_df.join(
            F.broadcast(labelled_df.sparkSession.createDataFrame(text_counts)), "lang"
        )
        .filter(F.col("draw") * F.col("texts") <= 2 * sample_rows + _EXTRA_SAMPLES)
        .distinct()
        .groupBy("lang")
        .applyInArrow(build_sample, "lang string, sample binary")
    )
    return LanguageSamples(
        {lang: bytes(sample) for lang, sample in sorted(samples.collect())}
    )


def identify_languages(docs: DataFrame, samples: LanguageSamples) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``.

    The score is low if another language fits nearly as well, or if little of the text matches.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``samples`` is
    empty. Ties go to the language that sorts first. Rows are classified independently, so
    duplicates are preserved and empty input gives empty output. Existing ``lang_pred`` and
    ``score`` columns are replaced.
    """
    predictions = docs.drop("lang_pred", "score").select(
        F.struct("*").alias("doc"),
        _predict_language(docs.sparkSession, samples).alias("guess"),
    )
    return predictions.select("doc.*", "guess.*")


def filter_by_language(
    docs: DataFrame,
    samples: LanguageSamples,
    wanted: Collection[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep rows classified as a ``wanted`` language with a score of at least ``min_score``.

    ``wanted`` defaults to all learned languages. The schema is unchanged. Null texts and texts
    without letters are always dropped; if ``samples`` is empty, no other rows are dropped.
    """
    if not samples.texts:
        return docs.filter(as_text("text").rlike(_LETTER_PATTERN))
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), samples
    )
    is_wanted = F.col("lang_pred").isin(
        list(samples.texts if wanted is None else wanted)
    )
    return predictions.filter(is_wanted & (F.col("score") >= min_score)).select("row.*")


def _predict_language(spark: SparkSession, samples: LanguageSamples) -> Column:
    parser = cache_per_worker(spark, CrossParser, samples.texts)
    return map_texts(
        "text", lambda texts: parser().guess(texts), "lang_pred string, score double"
    )


class CrossParser:
    """Executor-side language classifier with one suffix automaton per language."""

    def __init__(self, samples: dict[str, bytes]) -> None:
        self._names = pa.array([*samples, UNDETERMINED], pa.string())
        self._automata = [SuffixAutomaton(sample) for sample in samples.values()]
        self._bits_per_phrase = np.log2(
            [len(sample) + 1 for sample in samples.values()]
        )

    def guess(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for each text. Texts must be non-null."""
        lang_ids = np.full(len(texts), len(self._automata))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self._automata and has_letter.any():
            data, lengths = _normalise_texts(texts.filter(has_letter))
            phrase_counts = self._count_phrases(data, lengths)
            bits = phrase_counts * self._bits_per_phrase
            excess_cost = (
                bits - bits.min(axis=1, keepdims=True)
            ) / self._bits_per_phrase.mean()
            confidence = 1 / np.exp(-2 * excess_cost).sum(axis=1)
            # Falls from 1 to 0 as the mean match length drops from two bytes to one.
            coverage = np.minimum(1, 2 * (1 - phrase_counts.min(axis=1) / lengths))
            lang_ids[has_letter], scores[has_letter] = (
                bits.argmin(axis=1),
                confidence * coverage,
            )
        columns = [self._names.take(lang_ids), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _count_phrases(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        n_lanes = -(-lengths // _LANE_SIZE)
        lane_lengths = np.minimum(
            np.repeat(lengths, n_lanes) - places(n_lanes) * _LANE_SIZE, _LANE_SIZE
        )
        lanes = np.full((len(lane_lengths), _LANE_SIZE), PADDING, np.uint8)
        lanes[
            np.arange(_LANE_SIZE, dtype=np.int16)
            < lane_lengths.astype(np.int16)[:, None]
        ] = data
        lanes = np.ascontiguousarray(lanes.T)
        counts = [automaton.count_phrases(lanes) for automaton in self._automata]
        return run_sums(np.stack(counts, axis=1), n_lanes)


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and delimit letter runs with single spaces; return the bytes and lengths."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    data, offsets = as_bytes(padded)
    is_separator = (data < ord("a")) | ((data > ord("z")) & (data < 0x80))
    mask = np.ones(len(data), bool)
    mask[1:] = ~(is_separator[1:] & is_separator[:-1])
    mask[offsets[:-1]] = True
    dropped_before = np.searchsorted(np.flatnonzero(~mask), offsets)
    return np.where(is_separator, np.uint8(_SPACE), data)[mask], np.diff(
        offsets - dropped_before
    )
