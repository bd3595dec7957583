"""Detect benchmark items in documents with a size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near zero, even if the document contains the item. As in
LSH Ensemble (Zhu et al., 2016), set sizes are therefore bounded first: items are partitioned by size, and for each
partition a document is split into windows of a matching size. Containment at or above the threshold then implies a
known probability that the item shares a MinHash value with some window, wherever its shingles occur in the document.
The signature length is derived from that probability. Candidates are verified against the whole document.

Items shorter than one shingle must match exactly. They are partitioned by word count and looked up directly among a
document's shingles of that width.

The benchmark is indexed in blocks of bounded size, and each index is broadcast. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.llm.columns import annotate, document_key, integer_divide
from casecast.llm.shingles import Shingles, distinct, minhash, shingle
from casecast.llm.words import (
    Words,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    valid_utf8_text,
    runs,
    split_words,
)
from casecast.operators.ordering import running_totals
from casecast.session import register_pickle_by_value
from casecast.sources.files import materialize

# A partition's window size, as a multiple of the shingle count of its smallest item.
WINDOW_RATIO = 3

# Estimated index overhead per item, in addition to its text.
ITEM_BYTES = 512


@dataclass(frozen=True)
class SearchSettings:
    """Containment search settings.

    A document matches an item if it contains at least a ``threshold`` fraction of the item's distinct shingles of
    ``width`` words. ``tolerance`` is the false negative probability at the threshold. The corpus is scanned once per
    ``block_bytes`` of benchmark data, and each task holds the index of one such block in memory.
    """

    width: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    block_bytes: int = 1 << 25

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1 and self.width > 0):
            raise ValueError(
                "the threshold and the tolerance must lie between 0 and 1, and the width be positive"
            )

    def words(self, texts: pa.Array) -> Words:
        """Split texts into words, ignoring case and punctuation."""
        return split_words(texts, keep_punctuation=False)

    def keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute LSH keys for shingle ranges: MinHash values tagged with their signature row, in row-major order."""
        collision_prob = self.threshold / (1 + WINDOW_RATIO)
        n_hashes = math.ceil(math.log(self.tolerance) / math.log1p(-collision_prob))
        return (
            minhash(hashes, starts, n_hashes)
            + (np.arange(n_hashes, dtype=np.int64)[:, None] << 32)
        ).ravel()


def _build_inverted_index(
    keys: np.ndarray, items: np.ndarray, **metadata: int
) -> SimpleNamespace:
    """Map each key to its posting list of items (``holders``). ``keys`` is a flattened matrix, one column per item."""
    unique_keys, n_postings = np.unique(keys, return_counts=True)
    return SimpleNamespace(
        keys=pd.Index(unique_keys),
        first_holder=counts_to_offsets(n_postings),
        n_holders=n_postings,
        holders=items[np.argsort(keys) % len(items)],
        **metadata,
    )


def _index_partition(
    shingle_sets: Shingles, items: np.ndarray, settings: SearchSettings
) -> SimpleNamespace:
    """Index one size partition by its items' MinHash values, and record its ``window`` size."""
    sizes = shingle_sets.counts[items]
    keys = settings.keys(
        shingle_sets.hashes[concat_ranges(shingle_sets.bounds[items], sizes)],
        counts_to_offsets(sizes)[:-1],
    )
    return _build_inverted_index(keys, items, window=WINDOW_RATIO * int(sizes.min()))


def _index_short_items(words: Words, width: int) -> SimpleNamespace:
    """Index the items with exactly ``width`` words, treating each as a single shingle."""
    items = np.flatnonzero(np.diff(words.bounds) == width)
    shingles = shingle(words, width)
    return _build_inverted_index(
        shingles.hashes[shingles.bounds[items]], items, width=width
    )


def _build_index(items: pa.Table, settings: SearchSettings) -> SimpleNamespace:
    """Build the search index: shingle sets, one partition per power-of-two size class, and one per ``short`` length.

    The index uses no custom classes, because executors must unpickle the broadcast without this package installed.
    """
    words = settings.words(items["text"].combine_chunks())
    shingle_sets = distinct(shingle(words, settings.width))
    n_words = np.diff(words.bounds)
    _, size_class = np.frexp(np.where(n_words < settings.width, 0, shingle_sets.counts))
    class_ids = np.unique(size_class[size_class > 0])
    return SimpleNamespace(
        ids=items["item_id"].combine_chunks(),
        hashes=shingle_sets.hashes,
        bounds=shingle_sets.bounds,
        sizes=shingle_sets.counts,
        partitions=[
            _index_partition(
                shingle_sets, np.flatnonzero(size_class == class_id), settings
            )
            for class_id in class_ids
        ],
        short=[
            _index_short_items(words, width)
            for width in range(1, settings.width)
            if width in n_words
        ],
    )


def _find_candidate_pairs(
    shingles: Shingles, index: SimpleNamespace, settings: SearchSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, item) index pairs that share a MinHash value in any window, ordered by text."""
    pairs = [np.empty(0, np.int64)]
    for partition in index.partitions:
        n_windows = -(-shingles.counts // partition.window)
        starts = concat_ranges(shingles.bounds[:-1], n_windows, partition.window)
        key_indices = partition.keys.get_indexer(settings.keys(shingles.hashes, starts))
        hits = np.flatnonzero(key_indices >= 0)
        hit_rows = np.repeat(np.arange(len(n_windows)), n_windows)[
            hits % max(len(starts), 1)
        ]
        n_postings = partition.n_holders[key_indices[hits]]
        items = partition.holders[
            concat_ranges(partition.first_holder[key_indices[hits]], n_postings)
        ]
        pairs.append(np.repeat(hit_rows, n_postings) * len(index.ids) + items)
    return np.divmod(np.unique(np.concatenate(pairs)), len(index.ids))


def _compute_containments(
    shingles: Shingles, index: SimpleNamespace, rows: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Compute the exact containment of each candidate pair: the fraction of the item's shingles found in the text."""
    containments = np.empty(len(rows))
    for row, start, count in zip(
        *np.unique(rows, return_index=True, return_counts=True)
    ):
        candidates = items[start : start + count]
        item_hashes = index.hashes[
            concat_ranges(index.bounds[candidates], index.sizes[candidates])
        ]
        in_text = np.isin(
            item_hashes,
            shingles.hashes[shingles.bounds[row] : shingles.bounds[row + 1]],
            kind="sort",
        )
        containments[start : start + count] = (
            np.add.reduceat(in_text, counts_to_offsets(index.sizes[candidates])[:-1])
            / index.sizes[candidates]
        )
    return containments


def _match_short_items(
    words: Words, partition: SimpleNamespace
) -> tuple[np.ndarray, ...]:
    """Return the row index, item index and containment (always 1) of each exact match in a short-item partition."""
    shingles = shingle(words, partition.width)
    key_indices = partition.keys.get_indexer(shingles.hashes)
    hits = (offsets_to_group_ids(shingles.bounds) * len(partition.keys) + key_indices)[
        key_indices >= 0
    ]
    rows, keys = np.divmod(np.unique(hits), len(partition.keys))
    items = partition.holders[
        concat_ranges(partition.first_holder[keys], partition.n_holders[keys])
    ]
    return np.repeat(rows, partition.n_holders[keys]), items, np.ones(len(items))


def _match_items(
    texts: pa.Array, index: SimpleNamespace, settings: SearchSettings
) -> tuple[np.ndarray, ...]:
    """Return the row index, item index and containment of each (text, item) pair that meets the threshold."""
    words = settings.words(texts)
    shingles = shingle(words, settings.width)
    rows, items = _find_candidate_pairs(shingles, index, settings)
    containments = _compute_containments(shingles, index, rows, items)
    matches = tuple(
        values[containments >= settings.threshold]
        for values in (rows, items, containments)
    )
    return tuple(
        map(
            np.concatenate,
            zip(
                matches,
                *(_match_short_items(words, partition) for partition in index.short),
            ),
        )
    )


def _split_benchmark(benchmark: DataFrame, settings: SearchSettings) -> list[DataFrame]:
    """Deduplicate items and split them into blocks of about ``block_bytes``. Empty input yields one empty block."""
    items = benchmark.select("item_id", valid_utf8_text()).distinct()
    with_totals = running_totals(
        items, ["item_id", "text"], {"load": F.octet_length("text") + ITEM_BYTES}
    )
    with_blocks = materialize(
        with_totals.withColumn(
            "block", integer_divide(F.col("load"), settings.block_bytes)
        ),
        "items",
    )
    block_ids = sorted(
        row.block for row in with_blocks.select("block").distinct().collect()
    ) or [0]
    return [with_blocks.where(F.col("block") == block_id) for block_id in block_ids]


def _broadcast_index(items: DataFrame, settings: SearchSettings) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        _build_index(items.toArrow(), settings)
    )


def _search(
    documents: DataFrame, items: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Search all documents for one block of items."""
    broadcast_index = _broadcast_index(items, settings)

    def search_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        index = broadcast_index.value
        rows, item_indices, containments = _match_items(batch["text"], index, settings)
        pairs = {
            "document": batch["document"].take(rows),
            "item_id": index.ids.take(item_indices),
            "containment": containments,
        }
        return pa.record_batch(pairs)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            search_chunk(batch[chunk])
            for batch in batches
            for chunk in runs(batch["text"])
        )

    keyed_docs = documents.select(document_key(), valid_utf8_text())
    types = dict(keyed_docs.dtypes + items.dtypes)
    register_pickle_by_value()
    leaks = keyed_docs.mapInArrow(
        search_batches,
        f"document {types['document']}, item_id {types['item_id']}, containment double",
    )
    try:
        return materialize(leaks, "leaks")
    finally:
        broadcast_index.unpersist()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return one row per (``document``, ``item_id``) pair whose exact ``containment`` meets the threshold."""
    block_leaks = (
        _search(documents, items, settings)
        for items in _split_benchmark(benchmark, settings)
    )
    return (
        reduce(DataFrame.union, block_leaks)
        .groupBy("document", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def flag_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched ``item_ids`` and their maximum ``containment`` (0 if none match).

    ``benchmark`` has the columns ``item_id`` and ``text``. An item shorter than one shingle matches wherever its words
    appear consecutively. Texts that are null or have no words never match, on either side. Long texts are searched in
    full. Duplicate rows get the same result, duplicate items are listed once, and null is treated as a regular id.
    Other columns pass through, except that existing columns with an output column's name are replaced. An empty
    benchmark flags no documents.
    """
    aggregations = [
        F.sort_array(F.collect_list(F.struct("item_id"))).item_id.alias("ids"),
        F.max("containment").alias("most"),
    ]

    def derive_flags(leak: Column) -> dict[str, Column]:
        return {
            "contaminated": leak.isNotNull(),
            "item_ids": F.coalesce(leak.ids, F.array()),
            "containment": F.coalesce(leak.most, F.lit(0.0)),
        }

    return annotate(
        documents,
        find_leaks(documents, benchmark, settings)
        .groupBy("document")
        .agg(*aggregations),
        derive_flags,
    )


def _is_clean(items: DataFrame, settings: SearchSettings) -> Column:
    """Build a predicate that is true when the ``text`` column matches no item in the given block."""
    broadcast_index = _broadcast_index(items, settings)

    def has_no_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch[chunk] for batch in batches for chunk in runs(batch)):
            rows, _, _ = _match_items(texts, broadcast_index.value, settings)
            yield pa.array(np.bincount(rows, minlength=len(texts)) == 0)

    register_pickle_by_value()
    return F.arrow_udf(has_no_matches, "boolean")(valid_utf8_text())


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Filter out the rows that ``flag_leaks`` would mark as contaminated, without adding columns.

    The filter runs map-side, so no text is shuffled however many rows are dropped. The remaining rows are materialized
    between benchmark blocks so that a task never holds more than one index in memory.
    """
    *earlier_blocks, last_block = _split_benchmark(benchmark, settings)
    for items in earlier_blocks:
        documents = materialize(documents.where(_is_clean(items, settings)), "clean")
    return documents.where(_is_clean(last_block, settings))
