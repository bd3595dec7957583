"""Shard documents with a k-d tree, so that shards are balanced by bytes and each covers a narrow metadata range.

The tree is built level by level from a narrow table of points. Exact medians are found without sorting the rows: each
pass aggregates a histogram per node and narrows the search to the bucket containing the median. The finished tree is
a column expression, so assigning shards to documents needs no join.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from casecast.llm.columns import bind, unique_column_name, text_or_empty
from casecast.session import shuffle_partitions
from casecast.sources.files import materialize

# A row's key on an axis packs three fields of this many bits: coordinate, text hash and id hash.
# The hashes break metadata ties, so any number of tied rows can be split by text and, if necessary, by id.
FIELD_BITS = 21
FIELD_SIZE = 1 << FIELD_BITS
HISTOGRAM_BITS = 12

# Capped because the driver holds the tree and collects one row per node in each pass.
MAX_SHARDS = 1 << 20
PARTS_PER_PARTITION = 8


class Axis(NamedTuple):
    """A metadata column. Numeric columns are min-max scaled by ``extent``; others are categorical and have none."""

    name: str
    extent: tuple[float, float] | None

    def coordinate(self) -> Column:
        """Return a row's coordinate on this axis as a key field. Null and NaN sort before all numbers."""
        if self.extent is None:
            return F.pmod(F.xxhash64(self.name), FIELD_SIZE)
        low, high = self.extent
        value = F.col(self.name).cast("double")
        scaled = F.greatest(
            F.lit(0.0), F.least(F.lit(1.0), (value - low) / (high - low or 1.0))
        )
        return F.when(
            ~F.isnan(value) & value.isNotNull(), 1 + F.floor(scaled * (FIELD_SIZE - 2))
        ).otherwise(0)


class Split(NamedTuple):
    """A node split. Rows whose key on ``axis`` is at most ``key`` go to the left child."""

    axis: int
    key: int


class MedianSearch(NamedTuple):
    """State of a weighted median search: ``goal`` bytes in the key range ``low`` to ``high`` should go left."""

    axis: int
    low: int
    high: int
    goal: float

    def shift(self) -> int:
        """Return how many low bits to drop when bucketing. Duplicate texts share a bucket until only they remain."""
        unresolved_bits = (self.low ^ self.high).bit_length()
        return max(
            unresolved_bits - HISTOGRAM_BITS,
            FIELD_BITS if unresolved_bits > FIELD_BITS else 0,
        )


def _lookup(entries: Mapping[int, Mapping], schema: str, index: Column) -> Column:
    """Return the entry at ``index``, or null. Entries form one JSON literal that Spark constant-folds into an array."""
    entries_json = json.dumps(
        [entries.get(position) for position in range(max(entries, default=0) + 1)]
    )
    return F.get(F.from_json(F.lit(entries_json), f"array<struct<{schema}>>"), index)


def size_in_bytes() -> Column:
    """Return a document's size: the UTF-8 byte length of its text plus one terminator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def _shuffle_key() -> Column:
    return F.xxhash64("doc_id", "text")


@dataclass
class KdTree:
    """A k-d tree whose nodes cover shard ranges ``[first, stop)``. Splits are keyed by the right child's first shard."""

    axes: Sequence[Axis]
    n_shards: int = 1
    cuts: dict[int, Split] = field(default_factory=dict)

    def keys(self) -> Column:
        """Return an array of a document's keys, one per axis."""
        text_hash, id_hash = (
            F.pmod(F.xxhash64(column), FIELD_SIZE)
            for column in (text_or_empty(), "doc_id")
        )
        return bind(
            text_hash * FIELD_SIZE + id_hash,
            lambda tiebreak: F.array(
                *(
                    F.shiftleft(axis.coordinate(), 2 * FIELD_BITS) + tiebreak
                    for axis in self.axes
                )
            ),
        )

    def node(self, keys: Column, depth: int) -> Column:
        """Return the node that a row with these keys reaches after descending ``depth`` levels from the root."""
        splits = {middle: split._asdict() for middle, split in self.cuts.items()}

        def make_node(first: Column, stop: Column) -> Column:
            return F.struct(first.alias("first"), stop.alias("stop"))

        def descend(node: Column, _: Column) -> Column:
            middle = F.shiftright(node.first + node.stop, 1)
            split = _lookup(splits, "axis int, key bigint", middle)
            goes_right = (middle == node.first) | (keys[split.axis] > split.key)
            return F.when(goes_right, make_node(middle, node.stop)).otherwise(
                make_node(node.first, middle)
            )

        return F.aggregate(
            F.array_repeat(F.lit(0), depth),
            make_node(F.lit(0), F.lit(self.n_shards)),
            descend,
        )

    @property
    def depth(self) -> int:
        """The number of split levels in the tree."""
        return (self.n_shards - 1).bit_length()

    def shard(self, keys: Column) -> Column:
        """Return the shard (leaf) index for a row with these keys."""
        return bind(keys, lambda bound_keys: self.node(bound_keys, self.depth).first)


def _build_axes(documents: DataFrame, dimensions: Sequence[str]) -> list[Axis]:
    numeric_cols = [
        name
        for name in dimensions
        if isinstance(documents.schema[name].dataType, NumericType)
    ]
    finite = [
        F.when(F.abs(F.col(name).cast("double")) < math.inf, F.col(name).cast("double"))
        for name in numeric_cols
    ]
    extents = documents.agg(
        F.count("*"), *(F.array(F.min(value), F.max(value)) for value in finite)
    ).first()[1:]
    extent_by_name = {
        name: (low or 0.0, high or 0.0)
        for name, (low, high) in zip(numeric_cols, extents)
    }
    return [Axis(name, extent_by_name.get(name)) for name in dimensions]


def _measure_nodes(nodes: DataFrame, axes: Sequence[Axis]) -> list:
    """Collect each node's target left-child size in bytes and its key range and width on every axis."""

    def compute_range(index: int, axis: Axis) -> Column:
        key = F.col("keys")[index]
        coordinate = F.shiftright(key, 2 * FIELD_BITS)
        width = (
            F.max(coordinate) - F.min(coordinate)
            if axis.extent
            else F.approx_count_distinct(coordinate) - 1
        )
        return F.struct(
            F.min(key).alias("low"), F.max(key).alias("high"), width.alias("width")
        )

    left_fraction = (F.col("middle") - F.col("node.first")) / (
        F.col("node.stop") - F.col("node.first")
    )
    axis_ranges = F.array(
        *(compute_range(index, axis) for index, axis in enumerate(axes))
    ).alias("reaches")
    return (
        nodes.groupBy("middle", "node")
        .agg((F.sum("size") * left_fraction).alias("goal"), axis_ranges)
        .collect()
    )


def _median_buckets(nodes: DataFrame, searches: Mapping[int, MedianSearch]) -> list:
    """Collect the histogram bucket containing each search's weighted median and the cumulative bytes ``before`` it."""
    entries = {
        middle: search._asdict() | {"shift": search.shift()}
        for middle, search in searches.items()
    }
    search = _lookup(
        entries,
        "axis int, low bigint, high bigint, goal double, shift int",
        F.col("middle"),
    )
    key = F.col("keys")[search.axis]
    bucket_aggs = [
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        F.sum("size").alias("size"),
    ]

    def advance(bucket: Column, next_bucket: Column) -> Column:
        running_total = F.zeroifnull(bucket.before) + bucket["size"]
        return F.when(
            running_total < search.goal, next_bucket.withField("before", running_total)
        ).otherwise(bucket)

    histogram = F.col("histogram")
    return (
        nodes.filter(key.between(search.low, search.high))
        .groupBy(
            "middle", F.call_function("shiftright", key, search.shift).alias("number")
        )
        .agg(
            F.struct(*bucket_aggs, F.lit(None).cast("long").alias("before")).alias(
                "bucket"
            )
        )
        .groupBy("middle")
        .agg(F.sort_array(F.collect_list("bucket")).alias("histogram"))
        .select(
            "middle",
            F.aggregate(
                F.slice(histogram, 2, F.size(histogram)), histogram[0], advance
            ).alias("median"),
        )
        .select("middle", "median.*")
        .fillna({"before": 0})
        .collect()
    )


def _weighted_medians(
    nodes: DataFrame, searches: dict[int, MedianSearch], slack: float
) -> dict[int, Split]:
    """Resolve each search to a split, keeping duplicate texts together unless the error would exceed ``slack`` bytes."""
    splits = {}
    while searches:
        next_searches = {}
        for bucket in _median_buckets(nodes, searches):
            axis = searches[bucket.middle].axis
            shortfall = searches[bucket.middle].goal - bucket.before
            excess = bucket.size - shortfall
            is_single_text = bucket.low >> FIELD_BITS == bucket.high >> FIELD_BITS
            if (
                bucket.low == bucket.high
                or is_single_text
                and min(shortfall, excess) <= slack
            ):
                splits[bucket.middle] = Split(
                    axis, bucket.high if excess <= shortfall else bucket.low - 1
                )
            else:
                next_searches[bucket.middle] = MedianSearch(
                    axis, bucket.low, bucket.high, shortfall
                )
        searches = next_searches
    return splits


def _build_tree(tree: KdTree, points: DataFrame, slack: float) -> None:
    """Build the tree in place, splitting each node on its widest axis relative to the root."""
    root_widths = None
    for depth in range(tree.depth):
        nodes = (
            points.select(
                "keys",
                "size",
                F.explode(F.array(tree.node(F.col("keys"), depth))).alias("node"),
            )
            .filter(F.col("node.stop") - F.col("node.first") > 1)
            .withColumn(
                "middle", F.shiftright(F.col("node.first") + F.col("node.stop"), 1)
            )
        )
        searches = {}
        for node in _measure_nodes(nodes, tree.axes):
            root_widths = root_widths or [
                max(axis_range.width, 1) for axis_range in node.reaches
            ]
            width_ratios = [
                axis_range.width / root_width
                for axis_range, root_width in zip(node.reaches, root_widths)
            ]
            axis = width_ratios.index(max(width_ratios))
            searches[node.middle] = MedianSearch(
                axis, node.reaches[axis].low, node.reaches[axis].high, node.goal
            )
        tree.cuts.update(_weighted_medians(nodes, searches, slack))


def _assign_slots(documents: DataFrame, points: DataFrame, tree: KdTree) -> DataFrame:
    """Number each shard's rows by sub-partition, so that parallelism stays high with only a few large shards."""
    parts_per_shard = (
        PARTS_PER_PARTITION
        * shuffle_partitions(documents.sparkSession)
        // tree.n_shards
    )

    def build_part_key(keys: Column, shuffle_key: Column) -> Column:
        part_id = F.shiftright(shuffle_key, 64 - max(parts_per_shard.bit_length(), 1))
        return F.struct(tree.shard(keys).alias("shard"), part_id.alias("number"))

    part_col = unique_column_name(documents, "_part")
    offset_col = unique_column_name(documents, "_first_slot")
    counts = points.groupBy(
        build_part_key(F.col("keys"), F.col("shuffle_key")).alias(part_col)
    ).count()
    running_total = F.sum("count").over(
        Window.partitionBy(F.col(part_col).shard).orderBy(part_col)
    )
    # Small enough to broadcast: at most two rows per shard or sixteen per shuffle partition, whichever is more.
    offsets = F.broadcast(
        counts.select(part_col, (running_total - F.col("count")).alias(offset_col))
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(part_col).orderBy(_shuffle_key(), "doc_id")
        )
        - 1
    )
    return (
        documents.withColumn(
            part_col, F.explode(F.array(build_part_key(tree.keys(), _shuffle_key())))
        )
        .join(offsets, part_col)
        .withColumns(
            {"shard": F.col(part_col).shard, "slot": F.col(offset_col) + row_index}
        )
        .drop(part_col, offset_col)
    )


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), both consecutive from 0 if there are enough rows.

    Nodes are split at the byte-weighted median of their widest dimension until they hold about ``target_bytes``.
    If ``n_shards`` is set, the target is the total size divided by ``n_shards`` instead. A node with an odd number of
    shards is split in proportion to its children's shard counts. A split deviates from its target by at most the size
    of the largest document or ``tolerance`` times the shard size, whichever is greater. Within that bound, duplicate
    texts with the same metadata stay in one shard. Slot order is pseudorandom and depends only on the rows.

    Null text is sized as an empty string. Null metadata is a distinct value, and metadata ties are broken by hash.
    Rows with the same id (including null), text and metadata get adjacent slots in one shard. Documents are never
    split, so one larger than a shard leaves other shards undersized or empty. Existing ``shard`` and ``slot`` columns
    are overwritten; other columns pass through. Empty input gives empty output.
    """
    if not dimensions:
        raise ValueError("at least one dimension is needed")
    tree = KdTree(_build_axes(documents, dimensions))
    point_columns = [
        tree.keys().alias("keys"),
        size_in_bytes().alias("size"),
        _shuffle_key().alias("shuffle_key"),
    ]
    points = materialize(documents.select(*point_columns), "points")
    total_bytes, max_doc_bytes = (
        size or 1 for size in points.agg(F.sum("size"), F.max("size")).first()
    )
    tree.n_shards = (
        math.ceil(total_bytes / target_bytes) if n_shards is None else n_shards
    )
    if not 1 <= tree.n_shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards, not {tree.n_shards}")
    _build_tree(
        tree, points, slack=max(max_doc_bytes, tolerance * total_bytes / tree.n_shards)
    )
    return _assign_slots(documents, points, tree)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path as Parquet, partitioned by shard and sorted by slot."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")
