"""Per-tile steps of the Jaccard join: prune candidate pairs using their sketches, then verify the rest.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

import math
from collections.abc import Sequence

import numpy as np

from casecast.llm.shingles import Shingles
from casecast.llm.words import offsets_to_group_ids

# Sketches store one byte of every MinHash value and are compared this many values at a time.
HASHES_PER_STEP = 32
COLLISION_PROBABILITY = 1 / 256

WORDS_PER_BATCH = 1 << 18


def posterior(n_matches: int, n_compared: int, threshold: float) -> float:
    """Return the probability that a pair meets the threshold, given that ``n_matches`` of ``n_compared`` hashes match.

    Under a uniform prior the match rate has a beta distribution, whose tail is a binomial sum.
    """
    rate = threshold + (1 - threshold) * COLLISION_PROBABILITY
    trials = n_compared + 1
    return sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(n_matches + 1)
    )


def min_agreements(n_hashes: int, threshold: float, tolerance: float) -> list[int]:
    """Return, for each step, the minimum cumulative match count that keeps the posterior at or above the tolerance."""
    return [
        next(
            (
                k
                for k in range(n_compared)
                if posterior(k, n_compared, threshold) >= tolerance
            ),
            n_compared,
        )
        for n_compared in range(HASHES_PER_STEP, n_hashes + 1, HASHES_PER_STEP)
    ]


def find_candidate_pairs(
    sides: np.ndarray, sketches: np.ndarray, min_matches: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that pass every pruning step, across the tile's two blocks or within its single block."""
    if sides.min() == sides.max():
        left, right = np.triu_indices(len(sides), 1)
    else:
        left, right = np.nonzero(sides[:, None] < sides)
    n_matches = np.zeros(len(left), np.int16)
    for step, cutoff in enumerate(min_matches):
        hashes = np.ascontiguousarray(
            sketches[:, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP]
        )
        is_match = hashes.take(left, axis=0) == hashes.take(right, axis=0)
        n_matches += np.bitwise_count(np.packbits(is_match).view(np.uint32))
        is_candidate = n_matches >= cutoff
        left = left[is_candidate]
        right = right[is_candidate]
        n_matches = n_matches[is_candidate]
    return left, right


def jaccard_similarities(
    shingle_sets: Shingles, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity, using per-set bitmaps of the shingles found in two or more sets."""
    _, shingle_ids, frequencies = np.unique(
        shingle_sets.hashes, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    shared_mask = is_shared[shingle_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    n_words = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros((len(shingle_sets.counts), n_words), np.uint64)
    word_indices = (
        offsets_to_group_ids(shingle_sets.bounds)[shared_mask] * n_words
        + bit_indices // 64
    )
    np.bitwise_or.at(
        bitmaps.reshape(-1),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )

    intersection_sizes = np.zeros(len(left), np.int64)
    chunk_size = WORDS_PER_BATCH // n_words + 1
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        intersection_sizes[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return intersection_sizes / (
        shingle_sets.counts[left] + shingle_sets.counts[right] - intersection_sizes
    )


def local_roots(n_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return, for each row, the smallest row index in its connected component."""
    roots = np.arange(n_rows)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
