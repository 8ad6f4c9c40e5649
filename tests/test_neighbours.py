"""Tests for all-pairs nearest-neighbour search, using blocks small enough to exercise every step."""

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.functions import packing
from tests import brute_force
from tests.helpers import table

SMALL_BLOCK = 900


def make_edge_case_matrix() -> np.ndarray:
    """Build a matrix of random sparse rows and edge cases.

    Includes duplicates, near-duplicates, a long chain of overlapping rows, rows with unique terms and an all-zero row.
    """
    rng = np.random.default_rng(3)
    matrix = np.zeros((170, 400))
    for row in matrix[:80]:
        np.add.at(
            row, np.minimum(rng.zipf(1.2, rng.integers(1, 25)), 299), rng.integers(1, 4)
        )
    matrix[80:110] = matrix[0]
    matrix[110:130] = matrix[1] * rng.uniform(0.9, 1.1, (20, 400))
    for i in range(25):
        matrix[130 + i, 300 + i : 305 + i] = 1
    for i in range(14):
        matrix[155 + i, [350 + i % 2, 360 + i]] = 1, 0.1 + 3 * (i % 2)
    return matrix[rng.permutation(len(matrix))]


MATRIX = make_edge_case_matrix()
NAMES = [f"{'aﬁ𠮷'[i % 3]}{i}" for i in range(len(MATRIX))]
COSINES = brute_force.normalize_rows(MATRIX) @ brute_force.normalize_rows(MATRIX).T


def expected_neighbours(cosines: np.ndarray, k: int) -> list[tuple]:
    expected = []
    for name, scores in zip(NAMES, cosines.tolist()):
        ranked = sorted(
            (-round(score, 6), other, score)
            for other, score in zip(NAMES, scores)
            if other != name
        )
        expected += [
            (name, i + 1, other, score)
            for i, (key, other, score) in enumerate(ranked[:k])
            if key < 0
        ]
    return expected


def test_packing_round_trips_vectors_with_arbitrary_counts():
    term_weights = np.random.default_rng(0).uniform(0.1, 9, 3_000_000)
    counts = [
        {0: 1, 127: 3, 255: 1, 16_639: 2, 2_999_999: 5},
        {1: 2, 5: 3},
        {127: 4},
        {3: 1, 4: 10**9},
        {2: -1, 9: 1},
    ]
    weights = [
        [0.37 * n * term_weights[term] for term, n in row.items()] for row in counts
    ]
    vectors = pa.table(
        {
            "vector": range(5),
            "term_ids": [list(row) for row in counts],
            "weights": weights,
        }
    )

    packed = packing.pack_entries(vectors, term_weights)
    assert packed["weights"].is_null().to_pylist() == [True, False, True, False, False]
    unpacked = packing.unpack_entries(packed, term_weights).sort_by("vector")
    assert unpacked["term_ids"] == vectors["term_ids"]
    assert unpacked["weights"].to_pylist() == [
        pytest.approx(row, rel=1e-15) for row in weights
    ]


def count_row_block_pairs(blocks) -> int:
    return blocks.count() * (blocks.select("block").distinct().count() - 1)
