"""Cluster similar books with k-means on their L2-normalized TF-IDF vectors.

On sparse text, Euclidean k-means initialized from single books tends to collapse into one huge cluster, because
the broadest centroid is nearest to almost every book. The first iterations therefore assign books by cosine
similarity, and Euclidean iterations only refine the result.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from shelfmark.operators.tfidf import TfidfModel
from shelfmark.operators.vectors import (
    book_weights,
    project,
    unit_vectors,
    weighted_sums,
)
from shelfmark.plans.scratch import materialize

PASSES_BY_ANGLE = 3
MOST_PASSES = 200


def _init_centroids(
    vectors: DataFrame, k: int, n_features: int, seed: int
) -> np.ndarray:
    """Sample up to ``k`` distinct vectors by hash, so the initial centroids do not depend on partitioning."""
    sample_key = xxhash64(
        lit(seed), "term_ids", col("weights").cast("array<float>")
    ).alias("draw")
    sampled = (
        vectors.groupBy(sample_key)
        .agg(F.min("name").alias("name"))
        .orderBy("draw")
        .take(k)
    )
    rows = vectors.filter(col("name").isin([row.name for row in sampled])).take(k)
    centroids = np.zeros((len(rows), n_features))
    for centroid, row in zip(centroids, sorted(rows)):
        centroid[row.term_ids] = row.weights
    return centroids


def _half_squared_norms(centroids: np.ndarray) -> np.ndarray:
    """Return half of each centroid's squared norm. The nearest centroid maximizes the dot product minus this."""
    half_sq_norms = np.einsum("ij,ij->i", centroids, centroids)[:, None] / 2
    return np.where(half_sq_norms > 0, half_sq_norms, np.inf)


def _lloyd_iteration(
    vectors: DataFrame, centroids: np.ndarray, earlier: np.ndarray | None
) -> tuple[np.ndarray, float]:
    """Return the updated cluster means and the fraction of books reassigned since the ``earlier`` centroids."""
    k = len(centroids)
    directions = centroids if earlier is None else np.vstack([centroids, earlier])
    offsets = _half_squared_norms(directions)

    def compute_memberships(dot_products: np.ndarray) -> np.ndarray:
        scores = dot_products - offsets
        cluster = scores[:k].argmax(axis=0)
        prev_cluster = scores[-k:].argmax(axis=0)
        return np.vstack([cluster == np.arange(k)[:, None], cluster != prev_cluster])

    sums, counts = weighted_sums(vectors, directions, compute_memberships)
    return sums[:k] / np.maximum(counts[:k, None], 1), counts[k] / counts[:k].sum()


def _assign_clusters(
    vectors: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Return ``name, values``, where ``values`` is the nearest centroid's index and distance to its cluster mean."""
    k = len(centroids)
    directions = np.vstack([centroids, means])
    offsets = _half_squared_norms(directions)

    def assign_nearest(dot_products: np.ndarray) -> np.ndarray:
        scores = dot_products - offsets
        cluster = scores[:k].argmax(axis=0)
        squared_distance = 1 - 2 * scores[k + cluster, np.arange(len(cluster))]
        return np.vstack([cluster, np.sqrt(np.maximum(squared_distance, 0))])

    return project(vectors, directions, assign_nearest)


def book_clusters(
    model: TfidfModel,
    books: DataFrame,
    k: int = 20,
    misplaced_share: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Return each ``file_name`` with its ``cluster`` and ``distance`` to the cluster mean (both null for zero vectors).

    Iterates until the fraction of books closer to another cluster's mean is at most ``misplaced_share``.
    """
    vectors = materialize(unit_vectors(book_weights(model, books)))
    means = _init_centroids(vectors, k, model.n_terms, seed)
    if len(means) == 0:
        return books.select(
            "file_name",
            lit(None).cast("int").alias("cluster"),
            lit(None).cast("double").alias("distance"),
        )

    for _ in range(PASSES_BY_ANGLE):
        centroids = means / np.sqrt(2 * _half_squared_norms(means))
        means, _ = _lloyd_iteration(vectors, centroids, earlier=None)
    for _ in range(MOST_PASSES):
        next_means, reassigned_fraction = _lloyd_iteration(
            vectors, means, earlier=centroids
        )
        if reassigned_fraction <= misplaced_share:
            break
        centroids, means = means, next_means
    else:
        raise RuntimeError(f"The clusters have not settled after {MOST_PASSES} passes")

    assignments = _assign_clusters(vectors, centroids, means).withColumnRenamed(
        "name", "file_name"
    )
    return books.join(assignments, "file_name", "left").select(
        "file_name",
        col("values")[0].cast("int").alias("cluster"),
        col("values")[1].alias("distance"),
    )
