"""Jaccard similarity self-join of documents on word shingles, with Bayesian candidate pruning.

1. Compute a sketch for every text. Collapse exact duplicates into one row and record their count.
2. Bucket texts by MinHash band (LSH). Texts that share a bucket are candidates.
3. Group candidates into blocks of bounded size; two blocks that share a bucket form a tile. Every pair belongs to
   one tile, however many bands it matches in, and a large group of near-duplicates is spread over many tiles.
4. Within each tile, compare sketches incrementally and prune pairs that are unlikely to reach the threshold.
5. Fetch the text only for the remaining pairs, and verify them against their full shingle sets.

Pairs are never shuffled: each tile outputs only a link count and a representative for each text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from casecast.llm.columns import document_key, select_distinct_documents
from casecast.llm.components import connected_components
from casecast.llm.jaccard_tiles import (
    min_agreements,
    local_roots,
    find_candidate_pairs,
    jaccard_similarities,
)
from casecast.llm.shingles import Shingles, distinct, minhash, shingle
from casecast.llm.words import STRIDE, valid_utf8_text, runs, mix64, split_words
from casecast.operators.skew import find_hot_keys, join_lookup
from casecast.session import register_pickle_by_value, shuffle_partitions
from casecast.sources.files import materialize

SIGNATURE_LENGTH = 160

# Blocks may be up to this many times smaller than their size limit, so that a large group has a tile for every task.
FINEST_SPLIT = 4


@dataclass(frozen=True)
class JoinSettings:
    """Join parameters. Texts are linked if their ``width``-word shingles have a similarity of at least ``threshold``.

    ``tolerance`` is the allowed probability that banding, or any one pruning step, misses a pair at the threshold.
    A block holds about ``block_texts`` texts or ``block_shingles`` shingles, whichever limit is reached first.
    """

    width: int = 5
    threshold: float = 0.8
    tolerance: float = 5e-6
    block_texts: int = 512
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1 and self.width > 0):
            raise ValueError(
                "the threshold and the tolerance must lie between 0 and 1, and the width be positive"
            )

    def band_rows(self) -> int:
        """Return the largest number of rows per LSH band that meets the tolerance, which minimizes candidates."""
        for rows in range(SIGNATURE_LENGTH, 0, -1):
            if (1 - self.threshold**rows) ** (
                SIGNATURE_LENGTH // rows
            ) <= self.tolerance:
                return rows
        raise ValueError(
            f"{SIGNATURE_LENGTH} MinHash values cannot meet the tolerance at so low a threshold"
        )

    def shingles(self, texts: pa.Array) -> Shingles:
        """Return the word shingles of the texts, lowercased and tokenized on whitespace."""
        return shingle(split_words(texts, keep_punctuation=True), self.width)


def _compute_sketches(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's 128-bit shingle ``fingerprint``, shingle count, ``sketch`` and LSH ``buckets``.

    All columns except ``document`` are null for a text without words.
    """
    keyed_df = documents.select(document_key(), valid_utf8_text())
    rows_per_band = settings.band_rows()
    n_bands = SIGNATURE_LENGTH // rows_per_band

    def sketch_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles = settings.shingles(chunk["text"])
        has_words = shingles.counts > 0
        starts = shingles.bounds[:-1][has_words]
        signatures = minhash(shingles.hashes, starts, SIGNATURE_LENGTH)
        buckets = np.arange(n_bands, dtype=np.uint64)[:, None] * STRIDE
        for row in range(rows_per_band):
            buckets = mix64(buckets + signatures[row * n_bands : (row + 1) * n_bands])
        sums = [
            np.add.reduceat(hashes, starts)
            for hashes in (shingles.hashes, mix64(shingles.hashes))
        ]
        columns = {
            "fingerprint": pa.array(
                [pair.tobytes() for pair in np.transpose(sums)], pa.binary()
            ),
            "n_shingles": pa.array(shingles.counts[has_words]),
            "sketch": pa.array(
                [values.tobytes() for values in (signatures.T >> 1).astype(np.uint8)],
                pa.binary(),
            ),
            "buckets": pa.array(
                list(buckets.T.astype(np.int64, order="C")), pa.list_(pa.int64())
            ),
        }
        indices = pa.array(np.cumsum(has_words) - 1, mask=~has_words)
        return pa.record_batch(
            {"document": chunk["document"]}
            | {name: columns[name].take(indices) for name in columns}
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sketch_chunk(batch[row_slice])
            for batch in batches
            for row_slice in runs(batch["text"])
        )

    result_schema = (
        "fingerprint binary, n_shingles bigint, sketch binary, buckets array<bigint>"
    )
    return keyed_df.mapInArrow(
        sketch_batches, f"document {dict(keyed_df.dtypes)['document']}, {result_schema}"
    )


def _bucket_members(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the texts in each bucket of two or more, with their block ``load`` and the bucket's ``leader``."""
    load = F.greatest(
        F.col("n_shingles"),
        F.lit(math.ceil(settings.block_shingles / settings.block_texts)),
    )
    entries = texts.select(
        "document", load.alias("load"), F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min(F.xxhash64("document")).alias("leader")
    )
    shared = materialize(buckets.filter(F.col("size") > 1), "buckets")
    return join_lookup(
        entries,
        shared.drop("size"),
        ["bucket"],
        hot=find_hot_keys(shared, ["bucket"], F.col("size")),
    )


def _assign_blocks(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each text a ``block``. Texts are grouped by leader, and each group is split according to its load."""
    doc_leaders = members.groupBy("document").agg(
        F.min("leader").alias("leader"), F.max("load").alias("load")
    )
    min_parts = F.sum("load") / settings.block_shingles
    parts_for_parallelism = math.sqrt(2 * shuffle_partitions(members.sparkSession))
    n_parts = F.greatest(
        min_parts, F.least(min_parts * FINEST_SPLIT, F.lit(parts_for_parallelism))
    )
    part_counts = doc_leaders.groupBy("leader").agg(F.ceil(n_parts).alias("n_parts"))
    block = F.struct("leader", F.pmod(F.hash("document"), "n_parts").alias("part"))
    return join_lookup(doc_leaders, part_counts, ["leader"]).select(
        "document", block.alias("block")
    )


def _assign_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each text to every ``tile`` pairing its block with itself or with a block that shares one of its buckets.

    ``side`` indicates which of the tile's two blocks the text belongs to.
    """
    bucket_blocks = (
        members.join(blocks, "document")
        .groupBy("bucket")
        .agg(F.collect_set("block").alias("others"))
    )
    neighbours = (
        join_lookup(
            members.select("document", "bucket"),
            bucket_blocks.filter(F.size("others") > 1),
            ["bucket"],
        )
        .groupBy("document")
        .agg(F.flatten(F.collect_list("others")).alias("others"))
    )
    paired_blocks = F.array_union(
        F.array("block"), F.coalesce("others", F.array("block"))
    )
    tile = F.struct(
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
    return (
        blocks.join(neighbours, "document", "left")
        .select("document", "block", F.explode(paired_blocks).alias("other"))
        .select(
            tile.alias("tile"),
            "document",
            (F.col("block") > F.col("other")).cast("byte").alias("side"),
        )
    )


def group_by_tile(tile_rows: DataFrame) -> GroupedData:
    """Group rows by tile, partitioning a large group's tiles round-robin to avoid the skew of hash partitioning."""
    n_tasks = shuffle_partitions(tile_rows.sparkSession)
    low, high = F.col("tile.low"), F.col("tile.high")
    index_in_group = F.shiftright(high.part * (high.part + 1), 1) + low.part
    task = F.pmod(F.hash(low.leader, high.leader) + index_in_group, n_tasks).cast("int")
    return (
        tile_rows.withColumn("task", task)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
    )


def _compare_tiles(
    tile_rows: DataFrame, documents: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one row per tile and linked text, with its link count and component root within that tile."""
    min_matches = min_agreements(
        SIGNATURE_LENGTH, settings.threshold, settings.tolerance
    )

    def get_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sketches = np.frombuffer(
            b"".join(tile["sketch"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        return find_candidate_pairs(tile["side"].to_numpy(), sketches, min_matches)

    def prune(tile: pa.Table) -> pa.Table:
        return tile.drop_columns("task").take(np.union1d(*get_candidate_pairs(tile)))

    def verify(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("document")
        left, right = get_candidate_pairs(tile)
        shingle_sets = distinct(settings.shingles(tile["text"].combine_chunks()))
        is_link = jaccard_similarities(shingle_sets, left, right) >= settings.threshold
        left, right = left[is_link], right[is_link]
        n_copies = tile["n_copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        np.add.at(
            n_links,
            np.concatenate([left, right]),
            n_copies[np.concatenate([right, left])],
        )
        roots = tile["document"].take(local_roots(len(tile), left, right))
        return pa.table(
            {"document": tile["document"], "root": roots, "n_links": n_links}
        ).filter(n_links > 0)

    key_type = dict(tile_rows.dtypes)["document"]
    texts = documents.select(document_key(), valid_utf8_text()).dropDuplicates(
        ["document"]
    )
    candidates = (
        group_by_tile(tile_rows)
        .applyInArrow(prune, tile_rows.schema)
        .join(texts, "document")
    )
    return group_by_tile(candidates).applyInArrow(
        verify, f"document {key_type}, root {key_type}, n_links bigint"
    )


def _cluster_documents(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's ``document``, ``root`` (the smallest document in its cluster), ``n_links`` and ``n_copies``."""
    register_pickle_by_value()
    sketches = materialize(_compute_sketches(documents, settings), "sketches")
    non_empty = sketches.filter(F.col("fingerprint").isNotNull())
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "sketch", "buckets")
    )
    dedup_aggs = [F.min("document").alias("document"), F.count("*").alias("n_copies")]
    texts = materialize(
        non_empty.groupBy("fingerprint").agg(*dedup_aggs, *sketch_aggs), "texts"
    )

    members = materialize(_bucket_members(texts, settings), "members")
    tiles = _assign_tiles(
        members, materialize(_assign_blocks(members, settings), "blocks")
    )
    tile_rows = tiles.join(texts.select("document", "n_copies", "sketch"), "document")
    links = materialize(_compare_tiles(tile_rows, documents, settings), "links")

    roots = connected_components(links.select("document", "root")).withColumnRenamed(
        "node", "document"
    )
    results = (
        texts.join(
            links.groupBy("document").agg(F.sum("n_links").alias("n_links")),
            "document",
            "left",
        )
        .join(roots, "document", "left")
        .select(
            "fingerprint",
            F.coalesce("root", "document").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
            "n_copies",
        )
    )
    clustered = join_lookup(
        non_empty.select("fingerprint", "document"), results, ["fingerprint"]
    ).drop("fingerprint")
    return clustered.union(
        sketches.filter(F.col("fingerprint").isNull()).select(
            "document", "document", F.lit(0), F.lit(1)
        )
    )


def jaccard_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    ``n_links`` counts the other rows whose similarity to the row meets the threshold. ``n_copies`` counts the rows
    with identical shingles, including the row itself. ``class_id`` is the smallest ``doc_id`` in the row's connected
    component of the link graph. Every link is verified. For a group of distinct near-duplicates, total work grows
    quadratically with the group size, as does the number of links, but individual tasks do not grow with it.

    A text shorter than the shingle width is a single shingle. Null texts and texts without words have no links. Long
    texts are not truncated. Duplicate rows count as copies of each other, and null is the smallest id. Other columns
    are ignored. Empty input produces empty output.
    """
    clusters = _cluster_documents(documents, settings)
    return clusters.select(
        "document.doc_id", F.col("root.doc_id").alias("class_id"), "n_links", "n_copies"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each ``jaccard_join`` cluster, preserving all columns."""
    return select_distinct_documents(
        documents,
        _cluster_documents(documents, settings).filter(
            F.col("document") == F.col("root")
        ),
    )
