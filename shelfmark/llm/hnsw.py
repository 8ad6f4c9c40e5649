"""Hierarchical navigable small world (HNSW) index over one shard of unit vectors (Malkov and Yashunin, 2018).

Inserts and searches are batched, with each step vectorized across all queries in the batch. Vectors arrive in
random order, so each layer is simply a prefix of the one below it.

A near-duplicate of an earlier vector is mapped to that vector (its *leader*) and gets no edges of its own. Otherwise
a large cluster of near-duplicates would saturate nearby beams and neighbour lists, trapping searches that reach it.
"""

import math
from dataclasses import dataclass

import numpy as np

from shelfmark.llm.batches import positions_in_runs

DEGREE = 32
LAYER_RATIO = 16
BUILD_BEAM_WIDTH = 32
BATCH_SIZE = 512
NEAR_DUPLICATE_COSINE = 0.95
NO_NODE = -1
# Allows for float32 rounding error in cosine similarities.
TOLERANCE = 1e-3


def layer_sizes(n_vectors: int) -> list[int]:
    """Return the size of each layer, from the top (one vector) to the bottom (all vectors)."""
    sizes = [n_vectors]
    while sizes[0] > 1:
        sizes.insert(0, math.ceil(sizes[0] / LAYER_RATIO))
    return sizes


def _top_n(scores: np.ndarray, n: int, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return the top ``n`` scores per row in descending order, and the corresponding entries of ``arrays``."""
    columns = np.argsort(-scores, axis=1)[:, :n]
    return [np.take_along_axis(array, columns, axis=1) for array in (scores, *arrays)]


@dataclass
class Graph:
    """An HNSW graph.

    ``layers`` holds the adjacency lists, top layer first. ``leader`` maps each near-duplicate to the vector that
    represents it, and every other vector to itself.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]
    leader: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Index one or more unit vectors."""
        graph = cls(
            vectors.astype(np.float32),
            [np.full((1, DEGREE), NO_NODE)],
            np.arange(len(vectors)),
        )
        for size in layer_sizes(len(vectors))[1:]:
            n_indexed = len(graph.layers[-1])
            graph.layers.append(
                np.pad(
                    graph.layers[-1],
                    ((0, size - n_indexed), (0, 0)),
                    constant_values=NO_NODE,
                )
            )
            for start in range(n_indexed, size, BATCH_SIZE):
                graph._insert(np.arange(start, min(start + BATCH_SIZE, size)))
        return graph

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the cosine similarities and indices of each query's ``beam`` approximate nearest neighbours."""
        entry_ids = np.zeros(len(queries), np.intp)
        for layer in self.layers[1:-1]:
            entry_ids = self._search(layer, queries, entry_ids, 1)[1][:, 0]
        return self._search(self.layers[-1], queries, entry_ids, beam)

    def candidates(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> np.ndarray:
        """Return an ``(n_queries, n_vectors)`` mask of candidate pairs whose similarity may reach ``min_cosine``."""
        threshold = (
            math.cos(
                min(math.acos(min_cosine) + math.acos(NEAR_DUPLICATE_COSINE), math.pi)
            )
            - TOLERANCE
        )
        cosines, nearest_ids = self.nearest(queries.astype(np.float32), beam)
        rows, columns = np.nonzero(cosines >= threshold)
        is_candidate = np.zeros((len(queries), len(self.vectors)), bool)
        is_candidate[rows, nearest_ids[rows, columns]] = True
        return is_candidate.take(self.leader, axis=1)

    def _cosines(self, queries: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(node_ids, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(node_ids == NO_NODE, -np.inf, cosines)

    def _search(
        self, layer: np.ndarray, queries: np.ndarray, entry_ids: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search in one layer until every node in each query's beam has been expanded."""
        nearest_ids = np.pad(
            entry_ids[:, None], ((0, 0), (0, beam - 1)), constant_values=NO_NODE
        )
        cosines = np.pad(
            self._cosines(queries, entry_ids[:, None]),
            ((0, 0), (0, beam - 1)),
            constant_values=-np.inf,
        )
        in_frontier = nearest_ids != NO_NODE
        is_visited = np.zeros((len(queries), len(layer) + 1), bool)
        is_visited[:, NO_NODE] = is_visited[np.arange(len(queries)), entry_ids] = True
        while len(active := np.flatnonzero(in_frontier.any(axis=1))):
            best = in_frontier[active].argmax(axis=1)
            in_frontier[active, best] = False
            neighbours = layer[nearest_ids[active, best]]
            unvisited = np.where(
                is_visited[active[:, None], neighbours], NO_NODE, neighbours
            )
            is_visited[active[:, None], neighbours] = True
            cosines[active], nearest_ids[active], in_frontier[active] = _top_n(
                np.hstack([cosines[active], self._cosines(queries[active], unvisited)]),
                beam,
                np.hstack([nearest_ids[active], unvisited]),
                np.hstack([in_frontier[active], unvisited != NO_NODE]),
            )
        return cosines, nearest_ids

    def _insert(self, batch: np.ndarray) -> None:
        """Insert a batch into the bottom layer, selecting neighbours from search results and the batch itself."""
        cosines, nearest_ids = self.nearest(self.vectors[batch], BUILD_BEAM_WIDTH)
        is_leader = cosines[:, 0] < NEAR_DUPLICATE_COSINE
        self.leader[batch[~is_leader]] = nearest_ids[~is_leader, 0]
        pairwise_cosines = self.vectors[batch] @ self.vectors[batch].T
        is_duplicate_of = np.tril(pairwise_cosines >= NEAR_DUPLICATE_COSINE, -1)
        for i in np.flatnonzero(is_leader & is_duplicate_of.any(axis=1)):
            if len(matching_leaders := batch[is_duplicate_of[i] & is_leader]):
                is_leader[i], self.leader[batch[i]] = False, matching_leaders[0]
        if not is_leader.any():
            return

        peers = np.where(is_leader & ~np.eye(len(batch), dtype=bool), batch, NO_NODE)
        _, peers = _top_n(
            np.where(peers == NO_NODE, -np.inf, pairwise_cosines), DEGREE // 2, peers
        )
        leaders = batch[is_leader]
        neighbours = self._diverse(
            leaders, np.hstack([nearest_ids, peers])[is_leader], DEGREE // 2
        )
        self.layers[-1][leaders, : DEGREE // 2] = neighbours
        self._link_back(np.repeat(leaders, DEGREE // 2), neighbours.ravel())

    def _link_back(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add reverse edges, then prune any neighbour list that exceeds ``DEGREE``."""
        layer = self.layers[-1]
        is_missing = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.argsort(targets[is_missing], kind="stable")
        node_ids, counts = np.unique(targets[is_missing], return_counts=True)
        new_edges = np.full((len(node_ids), counts.max(initial=1)), NO_NODE)
        new_edges[
            np.repeat(np.arange(len(node_ids)), counts), positions_in_runs(counts)
        ] = sources[is_missing][order]
        edges = -np.sort(-np.hstack([layer[node_ids], new_edges]))
        layer[node_ids] = edges[:, :DEGREE]
        rows_to_prune = np.flatnonzero(edges[:, DEGREE] != NO_NODE)
        for chunk in np.array_split(
            rows_to_prune, edges[rows_to_prune].size // (BATCH_SIZE * DEGREE) + 1
        ):
            layer[node_ids[chunk]] = self._diverse(
                node_ids[chunk], edges[chunk], DEGREE
            )

    def _diverse(
        self, node_ids: np.ndarray, candidates: np.ndarray, n: int
    ) -> np.ndarray:
        """Select each node's ``n`` nearest candidates, preferring those closer to it than to any already selected."""
        cosines, candidates = _top_n(
            self._cosines(self.vectors[node_ids], candidates), 2 * n, candidates
        )
        vectors = self.vectors[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_occluded = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_occluded[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~is_occluded[:, [i]]
        return _top_n(cosines - 4 * is_occluded, n, candidates)[1]
