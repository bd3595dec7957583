"""Ranks, running totals and exact quantiles that never sort a whole table or group in one task.

Rows are range-partitioned into blocks by the sort order. Each block is processed independently and then
offset by the prefix sum of the preceding blocks. A group has at most one block per partition.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecast.operators.skew import join_lookup
from casecast.session import shuffle_partitions
from casecast.sources.files import materialize

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def _assign_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add the range partition ID as ``_block``, materializing it because the boundaries are randomly sampled."""
    return materialize(
        df.repartitionByRange(*order).withColumn("_block", F.spark_partition_id()),
        "blocks",
    )


def _repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Partition directly by block ID, since hashing so few IDs would cause skewed and empty partitions."""
    return blocks.repartitionById(shuffle_partitions(blocks.sparkSession), "_block")


def _with_block_offsets(
    df: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    within: Sequence[str],
) -> DataFrame:
    """Add ``_block`` and, for each measure, the block's exclusive and inclusive prefix sums and the group total."""
    blocks = _assign_range_blocks(df, [*within, *order])
    group_window = Window.partitionBy(*within)
    block_sums = blocks.groupBy(*within, "_block").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offset_columns = []
    for name in measures:
        offset = F.sum(name).over(
            group_window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        )
        offset = F.coalesce(offset, F.lit(0))
        offset_columns += [
            offset.alias(f"_{name}_before"),
            (offset + F.col(name)).alias(f"_{name}_through"),
            F.sum(name).over(group_window).alias(f"{name}_total"),
        ]
    block_offsets = block_sums.select(*within, "_block", *offset_columns)
    # Safe to broadcast when ungrouped: there is at most one row per shuffle partition.
    return blocks.join(
        block_offsets if within else F.broadcast(block_offsets), [*within, "_block"]
    )


def _running_sum(
    name: str, measure: Column, order: Sequence[Column | str], within: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*within, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (F.col(f"_{name}_before") + F.sum(measure).over(running_window)).alias(name)


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running sum as ``<name>`` and its group total as ``<name>_total``.

    Summing the constant 1 gives row numbers. ``order`` should have no ties, since tied rows share a
    block. The measures and the grouping columns in ``within`` must be non-null.
    """
    running_sums = [
        _running_sum(name, measure, order, within) for name, measure in measures.items()
    ]
    totals = [f"{name}_total" for name in measures]
    return _repartition_by_block(
        _with_block_offsets(df, order, measures, within)
    ).select(*df.columns, *running_sums, *totals)


def running_max(
    df: DataFrame, order: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running maximum of ``value_col`` as ``output_col``. ``order`` should have no ties."""
    blocks = _assign_range_blocks(df, order)
    # This window and the broadcast hold one row per block, so at most one per shuffle partition.
    preceding_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_maxima = blocks.groupBy("_block").agg(
        F.max(F.max(value_col)).over(preceding_window).alias("_before")
    )
    block_running_max = F.max(value_col).over(
        Window.partitionBy("_block").orderBy(*order)
    )
    joined = _repartition_by_block(blocks.join(F.broadcast(prefix_maxima), "_block"))
    return joined.select(
        *df.columns, F.greatest("_before", block_running_max).alias(output_col)
    )


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the descending rank as ``output_col``: 1 plus the number of greater values, or null for a null value."""
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(value_col).count()
    cumulative_counts = running_totals(
        counts, [F.desc(value_col)], {"reached": F.col("count")}
    )
    ranks = cumulative_counts.select(
        value_col, (F.col("reached") - F.col("count") + 1).alias(output_col)
    )
    return join_lookup(df, ranks, [value_col], "left").select(*df.columns, output_col)


def exact_quantile(
    df: DataFrame,
    value_col: str,
    quantile: float,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's exact quantile by linear interpolation at ascending position ``quantile * (n - 1)``.

    Matches Spark's ``percentile`` without collecting all of a group's distinct values in one task.
    Only the one or two blocks that contain the position are sorted.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*within, value_col).count()
    position = (F.col("n_total") - 1) * quantile
    lower_rank = F.floor(position)
    upper_rank = F.ceil(position)
    candidates = (
        _with_block_offsets(counts, [value_col], {"n": F.col("count")}, within)
        .filter((F.col("_n_before") <= upper_rank) & (F.col("_n_through") > lower_rank))
        .select(
            *within,
            value_col,
            "n_total",
            _running_sum("n", F.col("count"), [value_col], within),
        )
    )
    low, high = (
        F.min(F.when(F.col("n") > rank, F.col(value_col)))
        for rank in (lower_rank, upper_rank)
    )
    return candidates.groupBy(*within).agg(
        (low + F.max(position - lower_rank) * (high - low)).alias(output_col)
    )


def _pivot_stats(value: Column, pivot: float) -> Column:
    """Build an aggregate for the pivot's rank range ``[first, stop)`` and the nearest values below and above it."""
    return F.struct(
        F.count_if(value < pivot).alias("first"),
        F.count_if(value <= pivot).alias("stop"),
        F.max(F.when(value < pivot, value)).alias("before"),
        F.min(F.when(value > pivot, value)).alias("after"),
    )


def overall_quantile(
    df: DataFrame, value_col: str, quantile: float, accuracy: int = SKETCH_ACCURACY
) -> float | None:
    """Return the ``exact_quantile`` of a column of finite values without shuffling them, or None if there are none.

    A quantile sketch selects pivots around the target position, and a counting pass finds their exact ranks.
    The search narrows to the two nearest pivots until one lies at the position, so the sketch's accuracy affects
    only the number of passes, not the result.
    """
    column, low, high, local_quantile = F.col(value_col), -math.inf, math.inf, quantile
    n_through_low, n_before_high = 0, math.inf
    while True:
        pivot_quantiles = [
            min(max(local_quantile + sign * 2 / accuracy, 0.0), 1.0)
            for sign in (-1, 0, 1)
        ]
        candidates = df.filter((column > low) & (column < high))
        pivots = candidates.agg(
            F.percentile_approx(column, pivot_quantiles, accuracy)
        ).first()[0]
        if pivots is None:
            return None
        n_values, *pivot_stats = df.agg(
            F.count(column), *(_pivot_stats(column, pivot) for pivot in pivots)
        ).first()
        position = (n_values - 1) * quantile
        ranks = lower_rank, upper_rank = math.floor(position), math.ceil(position)
        for pivot, (first, stop, before, after) in zip(pivots, pivot_stats):
            if stop <= lower_rank:
                low, n_through_low = pivot, stop
            elif first > upper_rank:
                high, n_before_high = pivot, first
                break
            else:
                lower_value, upper_value = (
                    before if rank < first else pivot if rank < stop else after
                    for rank in ranks
                )
                return lower_value + (position - lower_rank) * (
                    upper_value - lower_value
                )
        local_quantile = (position + 0.5 - n_through_low) / (
            min(n_before_high, n_values) - n_through_low
        )


def top_n_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered by ``rank_no``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "*")
    )
