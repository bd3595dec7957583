"""Compute 64-bit word shingle hashes and their MinHash signatures."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from casecast.llm.words import STRIDE, Words, counts_to_offsets, concat_ranges, mix64


class Shingles(NamedTuple):
    """Flattened shingle hashes for a batch of texts. Those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of shingles in each text."""
        return np.diff(self.bounds)


def shingle(words: Words, width: int) -> Shingles:
    """Hash every ``width``-word shingle, in order. A shorter text yields one shingle, or none if it has no words."""
    n_words = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(n_words))
    padded = np.zeros(len(words.hashes) + width * (len(n_words) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes *= STRIDE
        window_hashes += padded[offset : offset + len(window_hashes)]
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return Shingles(
        mix64(window_hashes[concat_ranges(starts, counts)]), counts_to_offsets(counts)
    )


def distinct(shingles: Shingles) -> Shingles:
    """Sort and deduplicate the shingles within each text."""
    sorted_segments = [
        np.sort(shingles.hashes[start:stop])
        for start, stop in pairwise(shingles.bounds)
    ]
    hashes = np.concatenate([shingles.hashes[:0], *sorted_segments])
    keep_mask = np.ones(len(hashes) + 1, bool)
    keep_mask[1:-1] = hashes[1:] != hashes[:-1]
    keep_mask[shingles.bounds] = True
    return Shingles(
        hashes[keep_mask[:-1]], counts_to_offsets(keep_mask[:-1])[shingles.bounds]
    )


def minhash(hashes: np.ndarray, starts: np.ndarray, n_permutations: int) -> np.ndarray:
    """Return MinHash signatures, one per column, for the consecutive, non-empty segments that begin at ``starts``.

    The shingles are already hashed, so multiplying their odd 32-bit keys by an odd number is an adequate permutation.
    """
    keys = hashes.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) * STRIDE).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.empty((n_permutations, len(starts)), np.uint32)
    permuted = np.empty_like(keys)
    for multiplier, min_hashes in zip(multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), starts, out=min_hashes
        )
    return signatures
