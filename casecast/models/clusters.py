"""K-means clustering of series by trajectory shape, independent of scale.

Spark ML's k-means samples its initial centroids per partition, so its clusters depend on the input partitioning.
This k-means|| implementation (Bahmani et al., 2012) samples by hashing the series keys instead. Each round considers
every series, weighted by its distance from the existing candidates, so rare shapes are also found.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.schemas import LAST_REPORTED_YEAR, SERIES_KEYS
from casecast.session import register_pickle_by_value
from casecast.sources.files import materialize

HASH_RANGE = 2**53
OVERSAMPLING = 8
SEEDING_ATTEMPTS = 16

# Shapes within this squared distance are treated as equal, to allow for rounding error.
SHAPE_TOLERANCE = 1e-9

# Clustering has converged when at most this fraction of the series would be reassigned.
CONVERGENCE_THRESHOLD = 0.02


def standardise_series(points: DataFrame, first_yr: int, last_yr: int) -> DataFrame:
    """Return z-scored counts as a ``shape`` array for each non-constant series that covers the full year range."""
    series = (
        points.filter(F.col("yr").between(first_yr, last_yr))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("yr", "cases"))).cases.alias("counts"),
            F.avg("cases").alias("mean"),
            F.stddev_pop("cases").alias("deviation"),
        )
        .filter(
            (F.size("counts") == last_yr - first_yr + 1)
            & (F.array_min("counts") < F.array_max("counts"))
        )
    )
    shape = F.transform(
        "counts", lambda cases: (cases - F.col("mean")) / F.col("deviation")
    )
    return series.select(*SERIES_KEYS, shape.alias("shape"))


def _squared_distances(shapes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((shapes - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct with the index (``number``) of the nearest centroid and the squared distance (``gap``) to it.

    Centroids are rounded so that floating-point summation order does not affect the result.
    """
    rounded = centroids.round(9)

    def find_nearest(shapes: pa.Array) -> pa.Array:
        sq_dists = _squared_distances(
            shapes.flatten().to_numpy().reshape(len(shapes), -1), rounded
        )
        return pa.StructArray.from_arrays(
            [sq_dists.argmin(axis=1).astype(np.int32), sq_dists.min(axis=1)],
            ["number", "gap"],
        )

    register_pickle_by_value()
    return F.arrow_udf(find_nearest, "struct<number: int, gap: double>")("shape")


def _sample_distant_shapes(
    series: DataFrame, centroids: np.ndarray, n: int, luck: Column
) -> np.ndarray:
    """Return the distinct shapes of the top ``n`` series by ``luck`` times squared distance to the nearest centroid."""
    sq_dist = _nearest_centroid(centroids).gap if len(centroids) else F.lit(1.0)
    eligible = series.withColumn("gap", F.explode(F.array(sq_dist))).filter(
        F.col("gap") > SHAPE_TOLERANCE
    )
    sampled = (
        eligible.orderBy((luck * F.col("gap")).desc(), *SERIES_KEYS).limit(n).collect()
    )
    return np.unique(
        np.reshape([row.shape for row in sampled], (-1, centroids.shape[1])).round(7),
        axis=0,
    )


def _collect_cluster_stats(
    series: DataFrame, previous_cluster: Column, centroids: np.ndarray
) -> list:
    """Collect each non-empty cluster's mean shape, size and number of series reassigned from ``previous_cluster``."""
    mean = F.array(
        *(F.avg(F.col("shape")[index]) for index in range(centroids.shape[1]))
    )
    clusters = series.select(
        "shape",
        previous_cluster.alias("old"),
        _nearest_centroid(centroids).number.alias("number"),
    ).groupBy("number")
    n_reassigned = F.count_if(F.col("old") != F.col("number"))
    return sorted(
        clusters.agg(
            mean.alias("mean"),
            F.count("*").alias("members"),
            n_reassigned.alias("joined"),
        ).collect()
    )


def _weighted_kmeans(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs; fewer than ``k`` if candidates are too few."""
    rng = np.random.default_rng(seed)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return weights * _squared_distances(candidates, centroids).min(axis=1)

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(candidates, 1, p=weights / weights.sum())
        while len(centroids) < k and (costs := compute_costs(centroids)).any():
            centroids = np.vstack(
                [centroids, rng.choice(candidates, p=costs / costs.sum())]
            )
        while True:
            labels = _squared_distances(candidates, centroids).argmin(axis=1)
            updated = np.array(
                [
                    np.average(candidates, 0, weights * (labels == label))
                    for label in np.unique(labels)
                ]
            )
            if compute_costs(updated).sum() >= compute_costs(centroids).sum():
                return centroids
            centroids = updated

    return min(
        (run_kmeans() for _ in range(SEEDING_ATTEMPTS)),
        key=lambda centroids: compute_costs(centroids).sum(),
    )


def _init_centroids(series: DataFrame, k: int, n_years: int, seed: int) -> np.ndarray:
    """Sample candidates in ``k`` rounds, weight them by cluster size, and reduce them to at most ``k`` centroids."""
    candidates = np.empty((0, n_years))
    for step in range(k):
        uniform = (
            F.pmod(
                F.xxhash64(F.lit(seed), F.lit(step), *SERIES_KEYS),
                F.lit(HASH_RANGE - 1),
            )
            + 1
        ) / HASH_RANGE
        sampled = _sample_distant_shapes(
            series, candidates, OVERSAMPLING * k, luck=-1 / F.log(uniform)
        )
        if not len(sampled):
            break
        candidates = np.vstack([candidates, sampled])
    if not len(candidates):
        return candidates
    stats = _collect_cluster_stats(series, F.lit(-1), candidates)
    means = np.array([row.mean for row in stats]).round(7)
    weights = np.array([row.members for row in stats])
    return _weighted_kmeans(means, weights, k, seed)


def cluster_trajectories(
    points: DataFrame,
    k: int = 6,
    n_years: int = 20,
    last_yr: int = LAST_REPORTED_YEAR,
    seed: int = 42,
) -> DataFrame:
    """Return the ``cluster_no`` and ``distance`` to the cluster centroid for each complete, non-constant series.

    Each iteration reduces the within-cluster sum of squares, which guarantees convergence. An empty cluster is
    reinitialised from the series farthest from all centroids.
    """
    series = materialize(
        standardise_series(points, last_yr - n_years + 1, last_yr), "shapes"
    )
    centroids = _init_centroids(series, k, n_years, seed)
    cluster_id = F.lit(-1)
    if not len(centroids):
        return series.select(
            *SERIES_KEYS, F.lit(0).alias("cluster_no"), F.lit(0.0).alias("distance")
        )

    while True:
        stats = _collect_cluster_stats(series, cluster_id, centroids)
        means = np.array([row.mean for row in stats])
        if len(means) < len(centroids):
            farthest = _sample_distant_shapes(
                series, means, len(centroids) - len(means), luck=F.lit(1)
            )
            centroids = np.vstack([means, farthest])
            cluster_id = F.lit(-1)
        elif sum(row.joined for row in stats) > CONVERGENCE_THRESHOLD * sum(
            row.members for row in stats
        ):
            centroids, cluster_id = means, _nearest_centroid(centroids).number
        else:
            break

    assigned_centroid = F.array(*map(F.lit, centroids))[F.col("cluster_no")]
    squared_diffs = F.zip_with(
        "shape", assigned_centroid, lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return series.withColumn("cluster_no", cluster_id).select(
        *SERIES_KEYS, "cluster_no", distance.alias("distance")
    )
