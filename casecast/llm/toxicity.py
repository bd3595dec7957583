"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from word and stem features, and a noisy-OR aggregates the scores per document.
Labels are document-level only, so the sentence model is trained by maximising the noisy-OR likelihood.
Weights are constrained to be non-negative, so padding a toxic sentence with benign words cannot lower its score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.llm.columns import unique_column_name
from casecast.llm.words import (
    PREFIX_BYTE_MASKS,
    NON_WHITESPACE,
    Words,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    valid_utf8_text,
    runs,
    split_words,
)
from casecast.session import register_pickle_by_value
from casecast.sources.files import materialize

STEM_BYTES = (4, 5, 6, 7, 8)
SENTENCE_TERMINATORS = bytes(chr(byte) in ".!?" for byte in range(256))

# Longer sentences are scored in chunks, so weak features cannot accumulate without bound in unpunctuated text.
MAX_SENTENCE_WORDS = 128

# Minimum score of a toxic sentence. Sentences below it form the noisy-OR leak term, which is capped at this score.
# Without the cap, their small probabilities would accumulate until every long text is classified as toxic.
TOXIC_SENTENCE_THRESHOLD = 0.25

# A candidate feature must be at least MIN_LIFT times as frequent in toxic texts as in clean ones, with a G statistic
# of at least MIN_EVIDENCE (p = 0.01). At HALF_EVIDENCE above that minimum, its log odds ratio is shrunk by half.
MIN_LIFT = 3.0
MIN_EVIDENCE = 6.63
HALF_EVIDENCE = 20.0

INITIAL_BIAS = -7.0
TRAINING_STEPS = 400
LEARNING_RATE = 0.2

TOXICITY_SCHEMA = "struct<score: double, sentences: array<struct<start: bigint, end: bigint, score: double>>>"


class ToxicityModel(NamedTuple):
    """Sentence-level logistic model: the log odds are the bias plus the weights of all feature occurrences."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Sentences in a batch of texts: the sentence index per word, sentence offsets per text, and byte ranges."""

    of_word: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _split_sentences(words: Words) -> Sentences:
    """Split at newlines and at whitespace after ``.``, ``!`` or ``?``, skipping sentences with no words."""
    is_terminator, is_non_space = (
        np.frombuffer(words.data.translate(table), bool)
        for table in (SENTENCE_TERMINATORS, NON_WHITESPACE)
    )
    is_break = np.frombuffer(words.data, np.uint8) == ord("\n")
    is_break[1:] |= is_terminator[:-1] & ~is_non_space[1:]
    breaks = np.flatnonzero(is_break)
    n_words = np.diff(np.searchsorted(words.starts, breaks), prepend=0)
    n_chunks = -(-n_words // MAX_SENTENCE_WORDS)
    word_offsets = np.append(
        concat_ranges(counts_to_offsets(n_words)[:-1], n_chunks, MAX_SENTENCE_WORDS),
        len(words.starts),
    )
    starts = np.append(words.starts, len(words.data))[word_offsets]
    ends = np.minimum(np.repeat(breaks, n_chunks), starts[1:])
    return Sentences(
        offsets_to_group_ids(word_offsets),
        np.searchsorted(word_offsets, words.bounds),
        starts[:-1],
        ends,
    )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and features: each word's hash and its stems (proper prefixes)."""
    word_ids = [np.arange(len(words.hashes))]
    features = [words.hashes]
    for length in STEM_BYTES:
        word_ids.append(np.flatnonzero(words.lengths > length))
        features.append(words.heads[word_ids[-1]] & PREFIX_BYTE_MASKS[length])
    return np.concatenate(word_ids), np.concatenate(features).view(np.int64)


def _match_features(
    words: Words, sentences: Sentences, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and feature index of each vocabulary match, in text order."""
    word_ids, features = _extract_features(words)
    feature_ids = vocabulary.get_indexer(features)
    matches = np.flatnonzero(feature_ids >= 0)
    matches = matches[np.argsort(word_ids[matches], kind="stable")]
    return sentences.of_word[word_ids[matches]], feature_ids[matches]


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with the toxic label, ranked by G statistic, and their prior weights."""

    def extract_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in runs(batch["text"])
        ):
            words = split_words(rows["text"], keep_punctuation=False)
            word_ids, features = _extract_features(words)
            order = np.argsort(word_ids, kind="stable")
            offsets = np.searchsorted(word_ids[order], words.bounds)
            yield pa.record_batch(
                {
                    "toxic": rows["toxic"],
                    "features": _to_list_array(offsets, features[order]),
                }
            )

    class_counts = [
        F.count_if(F.col("toxic")).alias("n_toxic"),
        F.count_if(~F.col("toxic")).alias("n_clean"),
    ]
    total_toxic, total_clean = sample.agg(*class_counts).first()
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            F.coalesce(n * F.log(F.try_divide(n, n_pos + n_neg)), F.lit(0.0))
            for n in (n_pos, n_neg)
        )

    split_loglik = log_likelihood(n_toxic, n_clean) + log_likelihood(
        total_toxic - n_toxic, total_clean - n_clean
    )
    g_statistic = 2 * (
        split_loglik - log_likelihood(F.lit(total_toxic), F.lit(total_clean))
    )
    odds_ratio = (
        (n_toxic + 0.5)
        / (total_toxic - n_toxic + 0.5)
        * (total_clean - n_clean + 0.5)
        / (n_clean + 0.5)
    )
    shrinkage_factor = 1 - HALF_EVIDENCE / (g_statistic - MIN_EVIDENCE + HALF_EVIDENCE)
    selected = (
        sample.mapInArrow(
            extract_batch_features, "toxic boolean, features array<bigint>"
        )
        .select("toxic", F.explode(F.array_distinct("features")).alias("feature"))
        .groupBy("feature")
        .agg(*class_counts)
        .where(
            (n_toxic * total_clean >= MIN_LIFT * n_clean * total_toxic)
            & (g_statistic >= MIN_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .select("feature", (F.log(odds_ratio) * shrinkage_factor).alias("guess"))
        .collect()
    )
    return np.array([row.feature for row in selected], np.int64), np.array(
        [row.guess for row in selected]
    )


def _build_feature_bags(sample: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect each labelled text's sentence count and (sentence, feature) matches, in deterministic order."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(features)
        for rows in (
            batch[chunk] for batch in batches for chunk in runs(batch["text"])
        ):
            words = split_words(rows["text"], keep_punctuation=False)
            sentences = _split_sentences(words)
            sentence_ids, feature_ids = _match_features(words, sentences, vocabulary)
            offsets = np.searchsorted(sentence_ids, sentences.bounds)
            bag_columns = {
                "n_sentences": np.diff(sentences.bounds),
                "sentences": _to_list_array(
                    offsets,
                    sentence_ids - sentences.bounds[offsets_to_group_ids(offsets)],
                ),
                "features": _to_list_array(offsets, feature_ids),
            }
            yield pa.record_batch(
                {"text_hash": rows["text_hash"], "toxic": rows["toxic"]} | bag_columns
            )

    schema = "text_hash bigint, toxic boolean, n_sentences bigint, sentences array<bigint>, features array<bigint>"
    return (
        sample.mapInArrow(encode_batches, schema)
        .where(F.col("n_sentences") > 0)
        .toArrow()
        .sort_by("text_hash")
    )


def _hazard(log_odds: np.ndarray) -> np.ndarray:
    """Return the negative log probability that a sentence is clean. Hazards are additive under the noisy-OR."""
    return np.logaddexp(0, log_odds)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def _fit(
    bags: pa.Table, prior_weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Maximise the noisy-OR likelihood using projected Adam, with a learning rate that decays to zero.

    The L2 penalty is centred on the prior weights. Regularising towards zero would suppress a toxic term that only
    co-occurs with others. Sentences with no features all have the same score, so only their count is needed.
    """
    is_toxic = bags["toxic"].to_numpy()
    n_sentences = bags["n_sentences"].to_numpy()
    sentences = bags["sentences"].combine_chunks()
    features = bags["features"].combine_chunks().flatten().to_numpy()
    match_bag_ids = sentences.value_parent_indices().to_numpy()
    global_sentence_ids = (
        counts_to_offsets(n_sentences)[match_bag_ids] + sentences.flatten().to_numpy()
    )
    _, first_match, instance_ids = np.unique(
        global_sentence_ids, return_index=True, return_inverse=True
    )
    bag_ids = match_bag_ids[first_match]
    n_unmatched = n_sentences - np.bincount(bag_ids, minlength=len(bags))

    initial_params = np.append(prior_weights, INITIAL_BIAS)
    params = initial_params.copy()
    moment1 = np.zeros_like(initial_params)
    moment2 = np.zeros_like(initial_params)
    for step in range(1, TRAINING_STEPS + 1):
        weights, bias = params[:-1], params[-1]
        hazards = _hazard(bias + np.bincount(instance_ids, weights[features]))
        bag_hazards = np.bincount(bag_ids, hazards, len(bags)) + n_unmatched * _hazard(
            bias
        )
        grad_bag_hazards = np.where(
            is_toxic, 1 - 1 / _hazard_to_probability(bag_hazards), 1
        )
        grad_log_odds = grad_bag_hazards[bag_ids] * _hazard_to_probability(hazards)
        grad_weights = np.bincount(
            features, grad_log_odds[instance_ids], len(prior_weights)
        )
        grad_bias = (
            grad_log_odds.sum()
            + grad_bag_hazards @ n_unmatched * _hazard_to_probability(_hazard(bias))
        )
        gradient = np.append(grad_weights, grad_bias) + penalty * (
            params - initial_params
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        params -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        params[:-1] = params[:-1].clip(min=0)
    return params[:-1], float(params[-1])


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% holdout split reserved for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_features: int = 2_000,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Train a model from ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1). Only text features are used.

    Up to ``max_documents`` labelled ids are sampled by hash, and only the positions of up to ``max_features``
    features are collected to the driver. Texts are deduplicated. Null labels, null ids and texts with no words are
    ignored, and conflicting labels resolve to toxic. With no labels, the model flags no sentences.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(valid_utf8_text(), "toxic")
    )
    by_text = labelled.groupBy(F.xxhash64("text").alias("text_hash"))
    sample = materialize(
        by_text.agg(F.first("text").alias("text"), F.bool_or("toxic").alias("toxic")),
        "sample",
    )

    register_pickle_by_value()
    features, prior_weights = _select_features(sample, max_features)
    weights, bias = _fit(_build_feature_bags(sample, features), prior_weights, penalty)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def _noisy_or(hazards: np.ndarray, text_ids: np.ndarray, n_texts: int) -> np.ndarray:
    """Aggregate sentence hazards into one score per text, capping the leak term."""
    is_toxic = _hazard_to_probability(hazards) >= TOXIC_SENTENCE_THRESHOLD
    toxic_hazard, leak_hazard = (
        np.bincount(text_ids[mask], hazards[mask], n_texts)
        for mask in (is_toxic, ~is_toxic)
    )
    return _hazard_to_probability(
        toxic_hazard + np.minimum(leak_hazard, -np.log1p(-TOXIC_SENTENCE_THRESHOLD))
    )


def _score_texts(
    texts: pa.Array,
    model: ToxicityModel,
    vocabulary: pd.Index,
    min_sentence_score: float,
) -> pa.Array:
    words = split_words(texts, keep_punctuation=False)
    sentences = _split_sentences(words)
    sentence_ids, feature_ids = _match_features(words, sentences, vocabulary)
    hazards = _hazard(
        model.bias
        + np.bincount(sentence_ids, model.weights[feature_ids], len(sentences.starts))
    )
    text_ids = offsets_to_group_ids(sentences.bounds)
    scores = _noisy_or(hazards, text_ids, len(texts))

    flagged = np.flatnonzero(_hazard_to_probability(hazards) >= min_sentence_score)
    continuation_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 2)
    byte_offsets = (
        words.text_starts[text_ids[flagged]],
        sentences.starts[flagged],
        sentences.ends[flagged],
    )
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in byte_offsets
    )
    span_fields = [
        starts - text_starts,
        ends - text_starts,
        _hazard_to_probability(hazards[flagged]),
    ]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "end", "score"])
    spans_by_text = _to_list_array(np.searchsorted(flagged, sentences.bounds), spans)
    return pa.StructArray.from_arrays([scores, spans_by_text], ["score", "sentences"])


def toxicity_column(
    model: ToxicityModel, min_sentence_score: float = TOXIC_SENTENCE_THRESHOLD
) -> Column:
    """Return a struct with the toxicity ``score`` and flagged ``sentences`` of the ``text`` column."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pd.Index(model.features)
        for texts in batches:
            yield from (
                _score_texts(texts[chunk], model, vocabulary, min_sentence_score)
                for chunk in runs(texts)
            )

    register_pickle_by_value()
    # Mark the UDF non-deterministic so the optimizer does not evaluate it once for a filter and again for the output.
    return F.arrow_udf(score_batches, TOXICITY_SCHEMA).asNondeterministic()(
        valid_utf8_text()
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    min_sentence_score: float = TOXIC_SENTENCE_THRESHOLD,
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the flagged ``sentences`` to each document.

    Sentences scoring at least ``min_sentence_score`` are flagged, with zero-based ``start`` and exclusive ``end``
    offsets in code points. Null texts and texts with no words score 0. Every sentence is scored, but length alone
    never pushes a text above ``TOXIC_SENTENCE_THRESHOLD``. Identical texts get the same score regardless of id.
    Existing ``score`` and ``sentences`` columns are overwritten; others pass through. Empty input gives empty output.
    """
    temp_col = unique_column_name(documents, "_assessment")
    scored = documents.withColumn(temp_col, toxicity_column(model, min_sentence_score))
    return scored.withColumns(
        {"score": F.col(temp_col).score, "sentences": F.col(temp_col).sentences}
    ).drop(temp_col)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving the schema unchanged."""
    return documents.where(toxicity_column(model).score < threshold)
