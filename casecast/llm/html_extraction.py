"""Extract the main text of web pages as their maximum-scoring subsequence (Pasternack and Roth, 2009).

A word's score is the probability that it is content, which is positive. A tag's score is the log probability that the
content spans it, which is negative. Both are estimated from feature counts on labelled pages.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.llm.html_tokens import (
    INLINE_TAGS,
    LANDMARKS,
    Token,
    iter_text_blocks,
    render,
    tokenize,
)
from casecast.session import register_pickle_by_value

# The key of a weight: the token's name, whether it is in boilerplate, and its zone relative to the page's landmark.
Feature = tuple[str, bool, str]
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"


def _top_landmark(tokens: Sequence[Token]) -> int:
    return max((token.landmark for token in tokens if token.n_words), default=0)


def _extract_features(tokens: Sequence[Token], top_rank: int) -> list[Feature]:
    zones = [
        (INSIDE if rank >= top_rank else OUTSIDE) if top_rank else UNMARKED
        for rank in range(len(LANDMARKS) + 1)
    ]
    return [(token.name, token.in_furniture, zones[token.landmark]) for token in tokens]


def weight(feature: Feature, n_content: int = 0, n_total: int = 0) -> float:
    """Score a word or tag feature by how often it occurred in content, smoothed by a prior with a pseudo-count of 1."""
    name, in_boilerplate, zone = feature
    is_word = name.startswith("#")
    if zone == OUTSIDE or in_boilerplate and is_word:
        prior = 0.01
    elif zone == INSIDE or name.lstrip("/") in INLINE_TAGS:
        prior = 0.95
    else:
        prior = 0.1 if name == "#link" else 0.5
    probability = (n_content + prior) / (n_total + 1)
    return probability if is_word else math.log(probability)


def find_best_region(scores: Sequence[float]) -> range:
    """Return the first maximum-sum range (Kadane's algorithm), or an empty range if no score is positive."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, i + 1)
            best_sum = running_sum
    return best_region


def extract_page_text(page: str, weights: Mapping[Feature, float]) -> str:
    """Return the text of a page's highest-scoring region."""
    tokens = tokenize(page)
    scores = [
        (weights.get(feature) or weight(feature)) * (token.n_words if token.text else 1)
        for token, feature in zip(
            tokens, _extract_features(tokens, _top_landmark(tokens))
        )
    ]
    return render(tokens, find_best_region(scores))


def _extract_landmark_text(page: str) -> str | None:
    tokens = tokenize(page)
    top_rank = _top_landmark(tokens)
    indices = [i for i, token in enumerate(tokens) if token.landmark >= top_rank]
    return (
        render(tokens, indices)
        if top_rank and len(indices) == indices[-1] - indices[0] + 1
        else None
    )


def _count_features(page: str, text: str) -> Iterator[tuple[Feature, bool, int]]:
    """Yield ``(feature, in_content, count)`` for each token of a labelled page.

    A page with a landmark is counted again as if it had none, to train the weights for pages without landmarks.
    """
    tokens = tokenize(page)
    lines = set(text.split("\n"))
    matching_blocks = [
        block
        for line, block in iter_text_blocks(tokens, range(len(tokens)))
        if line in lines
    ]
    non_boilerplate_blocks = [
        block
        for block in matching_blocks
        if not all(tokens[i].in_furniture for i in block)
    ]
    content_indices = {
        i for block in non_boilerplate_blocks or matching_blocks for i in block
    }
    if not content_indices:
        return
    region = range(min(content_indices), max(content_indices) + 1)
    for top_rank in {_top_landmark(tokens), 0}:
        for i, (token, feature) in enumerate(
            zip(tokens, _extract_features(tokens, top_rank))
        ):
            yield (
                (feature, i in content_indices, token.n_words)
                if token.text
                else (feature, i in region, 1)
            )


def _html() -> Column:
    return F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html")


def label_by_markup(pages: DataFrame, max_pages: int = 4_000) -> DataFrame:
    """Automatically label pages that have a single ``article`` or ``main`` element, returning ``html`` and ``text``.

    At most ``max_pages`` values of ``page_id`` are sampled, by hash.
    """

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.assign(text=batch["html"].map(_extract_landmark_text)).dropna()
            for batch in batches
        )

    sample_hash = F.xxhash64("page_id").alias("draw")
    hash_cutoff = (
        pages.select(sample_hash)
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    register_pickle_by_value()
    return (
        pages.where(sample_hash <= F.lit(hash_cutoff))
        .select(_html())
        .mapInPandas(label_batches, "html string, text string")
    )


def fit_weights(labelled: DataFrame, max_features: int = 5_000) -> dict[Feature, float]:
    """Fit weights for the most frequent features from pages with ``html`` and its main ``text``, one block per line.

    Pages where no block matches a line of ``text`` are skipped. Features without a weight fall back to their prior.
    """

    def count_batch_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals = Counter()
            for page, text in zip(batch["html"], batch["text"]):
                for feature, in_content, count in _count_features(page, text):
                    totals[*feature, in_content] += count
            rows = [(*key, count) for key, count in totals.items()]
            yield pd.DataFrame(
                rows, columns=["name", "in_furniture", "zone", "in_content", "times"]
            )

    register_pickle_by_value()
    feature_cols = ["name", "in_furniture", "zone"]
    counts = (
        labelled.select(_html(), "text")
        .dropna()
        .mapInPandas(
            count_batch_features,
            "name string, in_furniture boolean, zone string, in_content boolean, times bigint",
        )
        .groupBy(*feature_cols)
        .agg(
            F.sum(F.col("times") * F.col("in_content").cast("int")).alias("n_content"),
            F.sum("times").alias("n_all"),
        )
        .orderBy(F.desc("n_all"), *feature_cols)
        .limit(max_features)
    )
    return {
        row[:3]: weight(row[:3], row.n_content, row.n_all) for row in counts.collect()
    }


def extract_main_text(pages: DataFrame, weights: Mapping[Feature, float]) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``: one block per line in page order, whitespace collapsed.

    Boilerplate inside the highest-scoring region, such as an ad between two paragraphs, is excluded. A ``br`` ends a
    block. If regions tie, the first is used.

    Null pages and pages without content yield an empty string. Malformed markup is parsed on a best-effort basis, and
    long pages are not truncated. Rows are processed independently, including duplicates. Other columns pass through,
    except that an existing ``text`` column is replaced. Empty input produces empty output.
    """

    def extract(batch: pd.Series) -> pd.Series:
        return batch.map(lambda page: extract_page_text(page, weights))

    register_pickle_by_value()
    # Mark the UDF non-deterministic so the optimizer does not evaluate it once for a filter and again for the result.
    return pages.withColumn(
        "text", F.pandas_udf(extract, "string").asNondeterministic()(_html())
    )
