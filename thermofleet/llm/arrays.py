"""Executor-side helpers for ragged arrays, word tokenization and hashing."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

# Per-row memory overhead, which applies even to empty strings.
_BYTES_PER_ROW = 512


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    ``distinct`` is the vocabulary, ``codes`` holds each word's vocabulary index in reading order,
    and ``per_text`` holds the word count of each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def iter_text_chunks(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, texts)`` chunks of about ``size`` bytes without splitting any text.

    Nulls are replaced with empty strings.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)
    chunk_starts = np.flatnonzero(np.diff(cumulative_bytes // size, prepend=-1))
    for start, end in pairwise([*chunk_starts.tolist(), len(texts)]):
        yield slice(start, end), texts[start:end]


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null strings."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Invert ``as_bytes``. ``arrow_type`` must be ``large_string`` or ``large_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> Words:
    """Split non-null strings on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    word_counts = np.diff(tokens.offsets.to_numpy()).astype(np.int64)
    empty_code = vocabulary.index("").as_py()
    if empty_code >= 0:
        word_counts -= run_sums(codes == empty_code, word_counts, np.int64)
        codes = codes[codes != empty_code]
        codes -= codes > empty_code
        vocabulary = pa.concat_arrays(
            [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
        )
    return Words(vocabulary, codes, word_counts)


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive runs with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = bounds(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each consecutive run along the first axis. Empty runs sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, bounds(lengths)[:-1][non_empty], dtype=dtype
        )
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 step (Steele, Lea and Flood, 2014)."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each non-null string, deterministic across machines."""
    data, offsets = as_bytes(texts)
    lengths = np.diff(offsets)
    position_tagged_bytes = ((places(lengths) << 8) | data).view(np.uint64)
    return splitmix64(run_sums(splitmix64(position_tagged_bytes), lengths, np.uint64))
