"""An exact nearest-neighbour index over the rows of a model replicated to every task, such as term embeddings.

Unit vectors are clustered into narrow cones, each with a centroid and an angular radius. These give an upper bound
on a query's similarity to any member, so a search prunes cones that cannot beat its current k-th best match.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from shelfmark.functions.columns import SCORE_SCALE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONE_SIZE = 128
CENTRING_PASSES = 3
ROWS_PER_BATCH = 2048


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _nearest_axes(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        vectors.astype(np.float32), math.ceil(len(vectors) / ROWS_PER_BATCH)
    )
    return np.concatenate(
        [(batch @ centroids.T.astype(np.float32)).argmax(axis=1) for batch in batches]
    )


@dataclass(frozen=True)
class Cones:
    """Index of unit ``vectors``, with each cone's ``members``, centroid (``axes``) and angular radius (``widths``)."""

    vectors: np.ndarray
    members: list[np.ndarray]
    axes: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, cone_size: int = CONE_SIZE) -> "Cones":
        """Build the index by clustering one or more unit vectors with a few iterations of spherical k-means."""
        centroids = vectors[
            np.random.default_rng(0).permutation(len(vectors))[::cone_size]
        ]
        for _ in range(CENTRING_PASSES):
            labels = _nearest_axes(vectors, centroids)
            order = np.argsort(labels, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
            members = [
                part
                for group in groups
                for part in np.array_split(
                    group, math.ceil(len(group) / ROWS_PER_BATCH)
                )
            ]
            # Counting the first member twice keeps opposite vectors from cancelling out.
            centroids = np.array(
                [vectors[ids].sum(axis=0) + vectors[ids[0]] for ids in members]
            )
            centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        radii = _angles(
            np.array(
                [
                    (vectors[ids] @ centroid).min()
                    for ids, centroid in zip(members, centroids)
                ]
            )
        )
        return cls(vectors, members, centroids, radii)

    def nearest(self, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """Return the indices of each query's ``k`` nearest other vectors, and the total number of cosines computed.

        Neighbours are ranked by cosine to six decimals, then by index, and padded with -1 if too few are positive.
        """
        queries = self.vectors[query_ids]
        n = len(self.vectors)
        centroid_angles = _angles(self.axes @ queries.T)
        upper_bounds = np.cos(np.maximum(centroid_angles - self.widths[:, None], 0))
        is_nearest_cone = (
            centroid_angles.argmin(axis=0) == np.arange(len(self.axes))[:, None]
        )
        # Encode each match as one integer sort key: rounded cosine first, then descending index.
        top_k = np.full((len(query_ids), k), n - 1)
        thresholds = np.full(len(query_ids), 0.5 / SCORE_SCALE)
        n_scored = 0
        for probe_mask in (is_nearest_cone, ~is_nearest_cone):
            for cone, members in enumerate(self.members):
                active = np.flatnonzero(
                    probe_mask[cone]
                    & (upper_bounds[cone] + 1 / SCORE_SCALE >= thresholds)
                )
                cosines = queries[active] @ self.vectors[members].T
                n_scored += cosines.size
                improves = cosines.max(axis=1) >= thresholds[active]
                active = active[improves]
                rounded = np.floor(cosines[improves] * SCORE_SCALE + 0.5).astype(
                    np.int64
                )
                sort_keys = (rounded * n + (n - 1 - members)) * (
                    members != query_ids[active, None]
                )
                top_k[active] = np.sort(np.hstack([top_k[active], sort_keys]))[:, -k:]
                thresholds[active] = (
                    np.maximum(top_k[active, 0] // n, 1) - 0.5
                ) / SCORE_SCALE
        return np.where(top_k >= n, n - 1 - top_k % n, -1)[:, ::-1], n_scored
