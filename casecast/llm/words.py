"""Vectorised tokenisation and word hashing within a task, without allocating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from casecast.llm.columns import WHITESPACE, text_or_empty

# Texts are processed in chunks of about this size to bound task memory and improve CPU cache locality.
RUN_BYTES = 1 << 20

# Lookup tables marking the bytes that are part of a word, with and without punctuation.
NON_WHITESPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"

PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
STRIDE = np.uint64(0x9E3779B97F4A7C15)
MIXERS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


class Words(NamedTuple):
    """The lowercased words of a batch of texts, stored as flat arrays.

    ``data`` holds the texts as UTF-8, each with its original number of code points plus a trailing newline.
    Text ``i`` starts at byte ``text_starts[i]`` and contains the words ``bounds[i]:bounds[i + 1]``.
    Each word has a byte offset (``starts``), a byte length, an eight-byte prefix (``heads``) and a hash.
    """

    data: bytes
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    hashes: np.ndarray


def valid_utf8_text() -> Column:
    """Sanitise the ``text`` column for Arrow: convert nulls to empty strings and replace invalid UTF-8."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    for shift, factor in MIXERS:
        values = (values ^ (values >> shift)) * factor
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values that start at ``starts[i]`` and increase by ``step``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + step * np.arange(
        offsets[-1]
    )


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def runs(texts: pa.Array) -> Iterator[slice]:
    """Return slices that group texts into chunks of about ``RUN_BYTES``, without splitting any text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // RUN_BYTES
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))


def split_words(texts: pa.Array, keep_punctuation: bool) -> Words:
    """Tokenise non-null texts on whitespace if ``keep_punctuation`` is set, otherwise into alphanumeric sequences."""
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    if not keep_punctuation:
        lowered = pc.replace_substring_regex(lowered, NON_ASCII_PUNCTUATION, " ")
    terminated = pc.binary_join_element_wise(lowered, "", "\n")
    text_starts = counts_to_offsets(pc.binary_length(terminated).to_numpy())
    data = terminated.buffers()[2][: text_starts[-1]].to_pybytes()

    in_word = np.frombuffer(
        data.translate(NON_WHITESPACE if keep_punctuation else ALPHANUMERIC), bool
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    prefixes = uint64_windows[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.astype(np.uint64) * STRIDE)

    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, n_tail_blocks)
    offsets = concat_ranges(np.full(len(long_words), 8), n_tail_blocks, 8)
    blocks = (
        uint64_windows[starts[word_ids] + offsets]
        & PREFIX_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
    )
    np.add.at(hashes, word_ids, mix64(blocks - offsets.astype(np.uint64) * STRIDE))
    return Words(
        data,
        text_starts,
        np.searchsorted(starts, text_starts),
        starts,
        lengths,
        prefixes,
        hashes,
    )
