"""Weighted word shingle sets, DartMinHash signatures and exact similarity computation.

Similarity is weighted Jaccard: the sum of element-wise minimum weights over the sum of the maxima.

DartMinHash (Christiani, 2020) hashes each element to pseudorandom points ("darts") in an unbounded
weight-rank plane. A dart hits a set if it falls below that element's weight in the set. Each dart
maps to one signature slot, and each slot keeps its lowest-ranked hit, so the probability that two
sets collide in a slot equals their similarity. Only low ranks are generated, so a signature costs
the set's total weight plus ``k log k`` darts, rather than their product.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermofleet.llm.arrays import (
    bounds,
    hash_texts,
    run_indices,
    places,
    run_sums,
    splitmix64,
    split_words,
    iter_text_chunks,
)

# Small enough that a chunk's darts fit in the CPU cache and its text indices fit in the bits not
# used by the shingle hash.
SHINGLE_CHUNK_BYTES = 256 << 10
_SHINGLE_BITS = np.uint64(52)

_EMPTY_SLOT = np.iinfo(np.uint64).max

# The dart count in a unit-area region is Poisson distributed; this maps 16 random bits to a count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
)


class WeightedSets(NamedTuple):
    """Flattened weighted sets: elements (sorted within each set), their weights, and set sizes."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return run_sums(self.weights, self.sizes)


def shingle_sets(texts: pa.Array, n: int) -> WeightedSets:
    """Build a weighted set of lowercase ``n``-word shingles for each text in a non-empty array.

    A shingle's weight is ``1 + log(count)``, so a frequently repeated line cannot dominate. A text
    with fewer than ``n`` words, including an empty one, produces a single padded shingle.
    """
    chunks = [
        _shingle_sets(chunk, n)
        for _, chunk in iter_text_chunks(texts, SHINGLE_CHUNK_BYTES)
    ]
    return WeightedSets(*map(np.concatenate, zip(*chunks)))


def _shingle_sets(texts: pa.Array, n: int) -> WeightedSets:
    words = split_words(texts)
    hashes = hash_texts(pc.utf8_lower(words.distinct)).take(words.codes)
    padding = np.maximum(n - words.per_text, 0)
    hashes = np.insert(hashes, np.repeat(bounds(words.per_text)[1:], padding), 0)

    rolling_hashes = np.zeros(len(hashes) - n + 1, np.uint64)
    for offset in range(n):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += hashes[offset : offset + len(rolling_hashes)]
    row = run_indices(words.per_text + padding - n + 1)
    shingles = rolling_hashes[np.arange(len(row)) + row * (n - 1)] >> (
        np.uint64(64) - _SHINGLE_BITS
    )

    keys, counts = np.unique(
        row.view(np.uint64) << _SHINGLE_BITS | shingles, return_counts=True
    )
    sizes = np.bincount((keys >> _SHINGLE_BITS).view(np.int64), minlength=len(texts))
    elements = keys & ((np.uint64(1) << _SHINGLE_BITS) - np.uint64(1))
    return WeightedSets(elements, 1 + np.log(counts), sizes)


def signatures(sets: WeightedSets, k: int) -> np.ndarray:
    """Compute a length-``k`` signature per set. Each set's total weight must be at least 1."""
    min_ranks = np.full((len(sets.sizes), k), _EMPTY_SLOT)

    # An element of weight w covers ceil(w) unit strips of its plane, the last one partially.
    strip_counts = np.ceil(sets.weights).astype(np.int64)
    element = run_indices(strip_counts)
    height = places(strip_counts)
    strips = splitmix64(splitmix64(sets.elements)[element] + height.view(np.uint64))
    coverage = (np.minimum(sets.weights[element] - height, 1) * (1 << 16)).astype(
        np.uint32
    )
    set_ids = run_indices(sets.sizes)[element]

    rank_limit = k * (math.log(k) + 3) / sets.totals()
    while len(strips):
        # Each strip has one region per unit of rank, up to its set's rank limit.
        region_counts = np.ceil(rank_limit).astype(np.int64)[set_ids]
        strip = run_indices(region_counts)
        rank = places(region_counts).view(np.uint64)
        regions = splitmix64(strips[strip] + rank)
        dart_counts = _DART_COUNT_LOOKUP.take(regions.astype(np.uint16))
        region = run_indices(dart_counts)
        darts = splitmix64(regions[region] + places(dart_counts).view(np.uint64))

        # A dart's 64 bits encode its rank within the region, its weight, and its signature slot.
        ranks = rank[region] << np.uint64(48) | darts >> np.uint64(16)
        strip = strip[region]
        below_limit = ranks < (rank_limit * 2.0**48).astype(np.uint64)[set_ids[strip]]
        hits = np.flatnonzero(below_limit & (ranks.astype(np.uint16) < coverage[strip]))
        slots = darts[hits].astype(np.uint16).astype(np.int64) * k >> 16
        np.minimum.at(min_ranks.ravel(), set_ids[strip[hits]] * k + slots, ranks[hits])

        # Retry sets that still have an empty slot with double the rank limit.
        retry = (min_ranks == _EMPTY_SLOT).any(axis=1)[set_ids]
        strips = strips[retry]
        coverage = coverage[retry]
        set_ids = set_ids[retry]
        rank_limit = 2 * rank_limit
    return min_ranks


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature row."""
    per_band = splitmix64(signature).reshape(len(signature), bands, -1)
    return per_band.sum(axis=2, dtype=np.uint64).view(np.int64)


def fingerprints(sets: WeightedSets) -> np.ndarray:
    """Return two 64-bit hashes per set. Equal sets have equal fingerprints."""
    hashes = splitmix64(splitmix64(sets.elements) + sets.weights.view(np.uint64))
    halves = [
        run_sums(half, sets.sizes, np.uint64) for half in (hashes, splitmix64(hashes))
    ]
    return np.stack(halves, axis=1)


def paired_similarities(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the exact similarity between the left and right sets at each index."""
    left_offsets = bounds(left.sizes)
    right_offsets = bounds(right.sizes)
    intersection = np.zeros(len(left.sizes))
    for pair in range(len(intersection)):
        a = slice(*left_offsets[pair : pair + 2])
        b = slice(*right_offsets[pair : pair + 2])
        match = np.searchsorted(right.elements[b][:-1], left.elements[a])
        min_weights = np.minimum(left.weights[a], right.weights[b][match])
        intersection[pair] = min_weights[
            right.elements[b][match] == left.elements[a]
        ].sum()
    return intersection / (left.totals() + right.totals() - intersection)


def similarity_matrix(sets: WeightedSets, layers_per_batch: int = 2048) -> np.ndarray:
    """Compute exact pairwise similarities for a small number of sets. The diagonal is undefined.

    Each shared element is split into layers at its distinct weights across the sets. The minimum of
    two weights is the total thickness of the layers in both sets, which a matrix product computes.
    """
    order = np.lexsort((sets.weights, sets.elements))
    counts = np.unique_counts(sets.elements).counts
    order = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    row = run_indices(sets.sizes)[order]
    weights = sets.weights[order]
    rank = places(counts)
    thickness = np.where(rank == 0, weights, np.diff(weights, prepend=0))
    # A layer belongs to the entry that starts it and all later (no lighter) entries of its element.
    layers = np.flatnonzero(thickness)
    set_counts = np.repeat(counts, counts) - rank

    intersection = np.zeros((len(sets.sizes), len(sets.sizes)))
    for start in range(0, len(layers), layers_per_batch):
        batch = layers[start : start + layers_per_batch]
        column = run_indices(set_counts[batch])
        membership = np.zeros((len(sets.sizes), len(batch)))
        membership[row[batch[column] + places(set_counts[batch])], column] = 1
        intersection += (membership * thickness[batch]) @ membership.T
    totals = sets.totals()
    return intersection / (totals[:, None] + totals - intersection)
