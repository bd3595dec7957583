"""Salted joins for skewed data.

Each row of a hot key gets a salt, matching rows on the other side are replicated across all salts, and the
salt is added to the join key. Adaptive query execution (AQE) cannot do this for us: its skew handling skips
joins whose other side is an aggregate on the same key, which is the usual case here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.session import shuffle_partitions

SALTS_PER_PARTITION = 4
BUCKETS_PER_SALT = 64
NUM_MAP_SHARDS = 256


def _total_salts(df: DataFrame) -> int:
    return SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)


def _hash_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash keys into buckets to reduce cardinality for counting. Keys that collide with a hot key are salted too."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS_PER_SALT * _total_salts(df)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return the hash ``_bucket`` of each hot key and the number of salts it needs as ``_slices``.

    Each salt covers a fixed fraction of all rows, so there are always fewer hot buckets than total salts.
    If ``weight`` is given, bucket sizes are sums of weights instead of row counts.
    """
    size = F.count("*") if weight is None else F.sum(weight)
    bucket_sizes = df.groupBy(_hash_bucket(df, keys).alias("_bucket")).agg(
        size.alias("size")
    )
    share = F.col("size") / bucket_sizes.agg(F.sum("size")).scalar()
    return bucket_sizes.select(
        "_bucket", F.ceil(share * _total_salts(df)).alias("_slices")
    ).filter(F.col("_slices") > 1)


def _salt_count(bucket: Column, hot: DataFrame) -> Column:
    """Look up a bucket's salt count. Spark map lookups are linear scans, so hot keys are sharded across small maps."""

    def build_shard(shard_id: Column) -> Column:
        return F.map_from_entries(
            F.filter(
                "entries", lambda entry: entry["_bucket"] % NUM_MAP_SHARDS == shard_id
            )
        )

    entries = hot.agg(F.collect_list(F.struct("_bucket", "_slices")).alias("entries"))
    shards = entries.select(
        F.transform(F.sequence(F.lit(0), F.lit(NUM_MAP_SHARDS - 1)), build_shard)
    ).scalar()
    return F.coalesce(
        F.try_element_at(shards[(bucket % NUM_MAP_SHARDS).cast("int")], bucket),
        F.lit(1),
    )


def _check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Require matching join key types: equal values of different types hash differently, so salts would not match."""
    mismatched_keys = [
        key for key in keys if dict(left.dtypes)[key] != dict(right.dtypes)[key]
    ]
    if mismatched_keys:
        raise TypeError(
            f"the keys {mismatched_keys} must have the same type on both sides"
        )


def _add_salt(df: DataFrame, n_salts: Column, salt_col: str) -> DataFrame:
    """Assign each row one of its key's salts.

    Adding the partition id spreads even exact duplicates, while keeping the salt deterministic across task retries.
    """
    salt = F.pmod(F.hash(*df.columns).cast("long") + F.spark_partition_id(), n_salts)
    return df.select(*df.columns, salt.alias(salt_col))


def _replicate_across_salts(df: DataFrame, n_salts: Column, salt_col: str) -> DataFrame:
    """Replicate each row once for each of its key's salts."""
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return df.select(*df.columns, all_salts.alias(salt_col))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table of any size with few rows per key, salting hot keys.

    Pass the result of ``find_hot_keys`` as ``hot`` to avoid an extra scan of the join keys in ``df``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a {how} join would return the copies of unmatched lookup rows"
        )
    _check_key_types(df, lookup, keys)
    n_salts = _salt_count(
        _hash_bucket(df, keys), find_hot_keys(df, keys) if hot is None else hot
    )
    joined = _add_salt(df, n_salts, "_slice").join(
        _replicate_across_salts(lookup, n_salts, "_slice"), [*keys, "_slice"], how
    )
    return joined.drop("_slice")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two possibly skewed tables. Keys that are hot on both sides are salted in two dimensions."""
    _check_key_types(left, right, keys)
    n_left_salts, n_right_salts = (
        _salt_count(_hash_bucket(left, keys), find_hot_keys(side, keys))
        for side in (left, right)
    )
    left = _replicate_across_salts(
        _add_salt(left, n_left_salts, "_row"), n_right_salts, "_column"
    )
    right = _replicate_across_salts(
        _add_salt(right, n_right_salts, "_column"), n_left_salts, "_row"
    )
    return left.join(right, [*keys, "_row", "_column"]).drop("_row", "_column")
