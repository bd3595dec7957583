"""Test vectorized tokenization and shingling against pure Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from casecast.llm.shingles import distinct, minhash, shingle
from casecast.llm.words import RUN_BYTES, runs, split_words
from tests.llm.corpus import generate_text, words_of

TEXTS = st.lists(st.text("abAÉé \n\t.—", max_size=40), max_size=6)


def _same_grouping(hashes, values) -> bool:
    return len(hashes) == len(values) and len(set(zip(hashes, values))) == len(
        set(hashes)
    ) == len(set(values))


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_word_hashes_are_equal_iff_words_are_equal(texts, keep_punctuation):
    tokenize = words_of if keep_punctuation else re.compile(r"\w+").findall
    expected = [tokenize(text.lower()) for text in texts]
    words = split_words(pa.array(texts, pa.string()), keep_punctuation)
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert _same_grouping(words.hashes, sum(expected, []))


@settings(deadline=None)
@given(TEXTS)
def test_shingles_do_not_cross_document_boundaries(texts):
    tokenized = [words_of(text.lower()) for text in texts]
    expected = [
        (
            [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
            if words
            else []
        )
        for words in tokenized
    ]
    shingles = shingle(split_words(pa.array(texts, pa.string()), True), 3)
    assert _same_grouping(shingles.hashes, sum(expected, []))
    assert distinct(shingles).counts.tolist() == [
        len(set(doc_shingles)) for doc_shingles in expected
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    assert len(set(split_words(pa.array(variants), True).hashes)) == len(variants)


def test_minhash_match_rate_has_binomial_mean_and_variance():
    hashes = shingle(
        split_words(pa.array([generate_text(1, 45_004)]), True), 5
    ).hashes.reshape(-1, 90)
    offsets = np.arange(len(hashes)) * 81
    left, right = (
        minhash(subset.ravel(), offsets, 160)
        for subset in (hashes[:, :81], hashes[:, 9:])
    )
    match_rates = (left == right).mean(axis=0)
    assert abs(match_rates.mean() - 0.8) < 0.005
    assert match_rates.std() < 1.1 * (0.8 * 0.2 / 160) ** 0.5


def test_chunks_cover_all_texts_in_order():
    chunks = list(
        runs(pa.array(["a" * (RUN_BYTES // 3)] * 7 + ["b" * 3 * RUN_BYTES, ""]))
    )
    assert (chunks[0].start, chunks[-1].stop) == (0, 9)
    assert len(chunks) > 2 and all(
        previous.stop == current.start for previous, current in pairwise(chunks)
    )
