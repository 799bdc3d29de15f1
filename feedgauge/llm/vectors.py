"""Shared helpers for the embedding operators: vector validation, deduplication, sampling and k-means clustering."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import to_matrix
from feedgauge.llm.tables import hash_sample


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is not null and has no null, infinite or NaN components."""
    all_finite = F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return F.ifnull(all_finite, F.lit(False))


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the maximum row for each non-null ``id``, comparing the other columns in order."""
    value_struct = F.struct(*(name for name in df.columns if name != "id"))
    return (
        df.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(value_struct).alias("row"))
        .select("id", "row.*")
    )


def sample_matrix(df: DataFrame, dim: int, max_rows: int, seed: int) -> np.ndarray:
    """Sample up to `max_rows` rows by a hash of ``id`` and collect their ``vector`` column as a matrix."""
    sampled = hash_sample(df, max_rows, ["id"], seed).select("vector")
    return to_matrix(sampled.toArrow()["vector"].combine_chunks(), dim)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each centroid."""
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1),
        0,
    )


def k_means(points: np.ndarray, k: int, seed: int, iterations: int = 8) -> np.ndarray:
    """Fit up to `k` centroids to a sample, using k-means++ seeding so a cluster of duplicates does not attract many."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    rng = np.random.default_rng(seed)
    centroid_indices = [0]
    min_sq_distances = squared_distances(points, points[:1])[:, 0]
    while len(centroid_indices) < k and min_sq_distances.sum() > 1e-9:
        centroid_indices.append(
            rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances,
            squared_distances(points, points[centroid_indices[-1:]])[:, 0],
        )
    centroids = points[centroid_indices]
    for _ in range(iterations):
        chunks = np.array_split(points, len(points) // 2048 + 1)
        assignments = np.concatenate(
            [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids
