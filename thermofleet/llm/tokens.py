"""Encode full texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from thermofleet.llm.arrays import as_bytes, bounds, from_bytes
from thermofleet.llm.frames import cache_per_worker

ID_TYPE = np.dtype("<u4")

# Larger chunks contain more repeated words, so they benefit more from deduplication.
ENCODING_CHUNK_BYTES = 4 << 20

_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 512
_PLAIN_WORD_PATTERN = r"^ ?\p{L}+$"

# The leading UTF-8 bytes of all whitespace characters and of special tokens.
_MAY_NOT_START_WORD = np.isin(
    np.arange(256), [*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]
)
_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&)*,.:;?"))

_PROBE_TEXT = "It's  a Probe:\n\n 12 345 of\nthe words, ÉTÉ \u00a0 e \u0301 <s> so... 'll \n\nend.\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Return a getter for the encoder cached on each worker. Only the driver needs the file."""
    return cache_per_worker(spark, Encoder, Path(path).read_text("utf-8"), end_id)


class Encoder:
    """Encodes texts without adding special tokens, and appends ``end_id`` to each.

    Common tokenizers never merge across word boundaries, so the encoder splits texts into words
    and encodes each distinct word once, which gives the same ids many times faster. If a probe
    text shows that this does not hold for the tokenizer, it falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._forget_words()
        probe_ids, _ = self._encode_by_words(pa.array([_PROBE_TEXT]))
        self._may_cut = np.array_equal(probe_ids, self._encode_uncut([_PROBE_TEXT])[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the offsets delimiting each text."""
        if self._may_cut:
            ids, offsets = self._encode_by_words(texts)
        else:
            ids, offsets = self._encode_uncut(texts.to_pylist())
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_uncut(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy().astype(ID_TYPE), bounds(
            ids.value_lengths().to_numpy()
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = as_bytes(texts)
        boundaries = _word_boundaries(data, offsets)
        words = from_bytes(data, boundaries, pa.large_string()).dictionary_encode()
        ids, id_offsets = as_bytes(
            self._ids_of_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._forget_words()
        # Probe this smaller batch with the cached words, not the reverse, to keep the hash table small.
        batch_idx = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx.drop_null()] = pc.indices_nonzero(batch_idx.is_valid())
        missing = np.flatnonzero(cache_idx < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(missing), _PLAIN_WORD_PATTERN)
        )
        new_ids = []
        for mask, encode in (
            (is_plain, self._encode_joined),
            (~is_plain, self._encode_uncut),
        ):
            new_words = np.asarray(words.take(missing[mask])).tolist()
            for start in range(0, len(new_words), _WORDS_PER_CALL):
                ids, offsets = encode(new_words[start : start + _WORDS_PER_CALL])
                new_ids.append(
                    from_bytes(ids, offsets * ID_TYPE.itemsize, pa.large_binary())
                )
        missing = np.concatenate([missing[is_plain], missing[~is_plain]])
        cache_idx[missing] = len(self._words) + np.arange(len(missing))
        self._words = pa.concat_arrays([self._words, words.take(missing)])
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_idx)

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one digit-delimited string, which halves the encoding time."""
        ids, _ = self._encode_uncut(["0".join(words) + "0"])
        delimiter_idx = np.flatnonzero(ids == ids[-1])
        if len(delimiter_idx) != len(words):
            return self._encode_uncut(words)
        return np.delete(ids, delimiter_idx), np.append(
            0, delimiter_idx - np.arange(len(delimiter_idx))
        )

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_binary())


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, at a space or newline before a word, and at punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    # A text's last byte never precedes a word, regardless of how the next text starts.
    is_boundary[offsets] = True
    separators = separators[
        ~_MAY_NOT_START_WORD[data[separators + 1]] & ~is_boundary[separators + 1]
    ]
    is_boundary[separators] = True
    is_boundary[separators[data[separators] == ord("\n")] + 1] = True
    punctuation_idx = np.flatnonzero(_PUNCTUATION[data])
    is_boundary[punctuation_idx[_LETTER[data[punctuation_idx - 1]]]] = True
    return np.flatnonzero(is_boundary)
