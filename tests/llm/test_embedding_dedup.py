"""Tests for embedding near-duplicate detection against a brute-force reference, and for HNSW recall."""

import numpy as np
import pytest

from shelfmark.llm.embedding_dedup import (
    SearchConfig,
    tune_beam_width,
    find_near_duplicates,
)
from shelfmark.llm.hnsw import NO_NODE, Graph
from tests.brute_force import normalize_rows
from tests.helpers import assert_same_rows
from tests.llm import plain
from tests.llm.rows import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_links_and_components_match_brute_force_across_shards(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.standard_normal((200, 16))
    cluster = random_vectors[0] + 0.12 * rng.standard_normal((100, 16))
    chain = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(15) * 0.19],
        ((0, 0), (0, 14)),
    )
    vectors = np.vstack(
        [
            random_vectors,
            cluster,
            chain,
            np.repeat(cluster[:1], 150, axis=0),
            3 * random_vectors[5:8],
        ]
    )
    rows = [(1000 - i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    rows += [(1, rows[0][1], 2), (2, rows[1][1], 2), (2, rows[1][1], 2)]

    invalid = [
        None,
        [],
        [0.0] * 16,
        [None] + [1.0] * 15,
        [float("nan")] * 16,
        [float("-inf")] * 16,
    ] * 2
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(invalid)] + [
        (i, rows[0][1], None) for i in (30, 31)
    ]
    edge_cases = [
        (40, [1e300, 1e300], 1),
        (41, [1e-300, 1e-300], 1),
        (None, [1.0, -1.0], 1),
    ]
    expected = plain.cosine_groups(rows) + [(i, 0, i, True) for i, _, _ in singletons]
    expected += [(40, 1, 40, True), (41, 1, 40, False), (None, 0, None, True)]

    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows + singletons + edge_cases, SCHEMA)
    )
    actual = find_near_duplicates(embeddings_df, shard_size=80).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert (
        min(row.audited_recall for row in actual if row.audited_recall is not None)
        >= 0.99
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(spark.createDataFrame([], SCHEMA).limit(0)).collect() == []
    )


@pytest.fixture(scope="module")
def shard():
    """Return random unit vectors and their HNSW graph. A third of them are near-duplicates of one vector."""
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 48))
    vectors[::3] = vectors[0] + 0.05 * rng.standard_normal((1000, 48))
    return normalize_rows(vectors), Graph.build(normalize_rows(vectors))


def test_hnsw_search_has_high_recall_with_few_candidates(shard):
    vectors, graph = shard
    queries = normalize_rows(
        vectors[1::3] + 0.02 * np.random.default_rng(2).standard_normal((1000, 48))
    )
    is_match = queries @ vectors.T >= 0.98
    is_candidate = graph.candidates(queries, 0.98, beam=32)
    assert len(graph.layers) > 2
    assert (is_match & is_candidate).sum() >= 0.99 * is_match.sum() > 900
    assert is_candidate.sum() < 2 * is_match.sum()


def test_tuning_widens_beam_for_sparse_graph_and_falls_back_for_edgeless_graph(shard):
    vectors, graph = shard

    def tune_pruned_graph(max_degree: int) -> tuple[int | None, float]:
        layers = [
            np.where(np.arange(layer.shape[1]) < max_degree, layer, NO_NODE)
            for layer in graph.layers
        ]
        return tune_beam_width(
            Graph(graph.vectors, layers, graph.leader),
            vectors,
            vectors,
            SearchConfig(first_beam=1),
        )

    (baseline_beam, recall), (sparse_beam, _) = tune_pruned_graph(
        32
    ), tune_pruned_graph(12)
    assert baseline_beam < sparse_beam and recall >= 0.99
    assert tune_pruned_graph(0) == (None, 1.0)
