"""Test the author network algorithms, which avoid materializing edges, against explicit edge-based results."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfmark.operators import network, network_graph
from shelfmark.operators.author_profiles import author_profiles
from shelfmark.operators.communities import author_communities
from tests import brute_force
from tests.helpers import assert_same_rows, make_books_df, rows_of, table
from tests.odd_archive import make_book_text

SCHEMA = "author string, release_year int"


def make_edge_case_records() -> list[tuple[str, int]]:
    """Build (author, year) records covering a range of graph structures.

    Includes a dense cluster, a prolific author, a chain spanning centuries, two connected components in one decade,
    and isolated authors.
    """
    rng = random.Random(5)
    dense_cluster = {
        (f"crowd {rng.randrange(45)}", rng.randrange(1940, 2025)) for _ in range(90)
    }
    prolific = {("", year) for year in range(1990, 2020)}
    chain = {
        (f"link {i}", 1945 - 100 * (i + end) + 2 * end)
        for i in range(6)
        for end in (0, 1)
    }
    disconnected = {
        ("p", 1000),
        ("q", 1000),
        ("r", 1009),
        ("s", 1009),
        ("first", 1),
        ("last", 9998),
        ("last", 9999),
    }
    return sorted(dense_cluster | prolific | chain | disconnected)


RECORDS = make_edge_case_records()
AUTHORS, EDGES = brute_force.edge_counts(RECORDS, 5)
DISTANCES = brute_force.shortest_path_lengths(EDGES > 0)
IS_LINKED = EDGES.any(axis=1)
LINKED_AUTHORS = np.array(AUTHORS)[IS_LINKED].tolist()
LINKED_EDGES = EDGES[IS_LINKED][:, IS_LINKED]


@pytest.fixture(scope="module")
def records(spark):
    return table(spark, RECORDS, SCHEMA)


def test_small_network_matches_hand_computed_results(spark):
    releases = [
        ("A", 2000),
        ("A", 2000),
        ("A", 2003),
        ("B", 2005),
        ("C", 2006),
        ("D", 2020),
    ]
    books = make_books_df(
        spark,
        {
            str(i): make_book_text("", name, f"May 1, {year}")
            for i, (name, year) in enumerate(releases)
        },
    )
    records = network.author_years(books)
    assert rows_of(network.network_size(records)) == [(5, 8)]
    assert_same_rows(
        network.author_degrees(records), [("A", 3, 3), ("B", 3, 3), ("C", 2, 2)]
    )
    assert_same_rows(
        network.forward_degrees(records), [("A", 0, 3), ("B", 2, 1), ("C", 2, 0)]
    )


@pytest.mark.parametrize("window", [0, 5, 12])
def test_degrees_match_brute_force_edge_counts(records, window):
    authors, edges = brute_force.edge_counts(RECORDS, window)
    expected = [
        (author, int(n), int(n)) for author, n in zip(authors, edges.sum(axis=1)) if n
    ]
    assert_same_rows(network.author_degrees(records, window), expected)
    assert_same_rows(
        network.edge_degrees(network.influence_edges(records, window)), expected
    )


def test_large_network_has_bounded_partition_sizes(spark):
    n_years, authors_per_year = 200, 200
    records = spark.range(n_years * authors_per_year).select(
        col("id").cast("string").alias("author"),
        (1800 + col("id") % n_years).cast("int").alias("release_year"),
    )
    partition_sizes = [
        n
        for _, n in network.influence_edges(records)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    n_year_pairs = sum(
        abs(year_a - year_b) <= 5
        for year_a in range(n_years)
        for year_b in range(n_years)
    )
    assert (
        sum(partition_sizes)
        == n_year_pairs * authors_per_year**2 - n_years * authors_per_year
    )
    assert max(partition_sizes) < 10_000_000


@pytest.mark.parametrize(
    "rows",
    [[], [*RECORDS, *RECORDS[:9], (None, 2000), ("undated", None)]],
    ids=["none", "odd"],
)
def test_edges_match_brute_force_across_many_partitions(spark, monkeypatch, rows):
    monkeypatch.setattr(network, "EDGES_PER_TASK", 100)
    valid_rows = [row for row in rows if None not in row]
    expected = [
        (a, b, i, j)
        for a, i in valid_rows
        for b, j in valid_rows
        if a != b and abs(i - j) <= 5
    ]
    assert_same_rows(network.influence_edges(table(spark, rows, SCHEMA)), expected)


def test_rejects_negative_window(records):
    with pytest.raises(ValueError, match="window"):
        network.author_degrees(records, -1)


@pytest.mark.parametrize("window", [0, 2, 5])
def test_author_profiles_count_distinct_neighbours(spark, window):
    books = {
        str(i): make_book_text("", f"{name},", f"May 1, {year:04d}")
        for i, (name, year) in enumerate(RECORDS)
    }
    authors, edges = brute_force.edge_counts(RECORDS, window)
    profiles = author_profiles(make_books_df(spark, books), window)
    assert dict(profiles.select("author", "n_neighbours").collect()) == dict(
        zip(authors, (edges > 0).sum(axis=1))
    )


def test_pagerank_matches_exact_solution(records):
    n = len(LINKED_AUTHORS)
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * LINKED_EDGES / LINKED_EDGES.sum(axis=0), np.full(n, 0.15 / n)
    )
    scores = dict(network_graph.author_pagerank(records).collect())
    assert scores == pytest.approx(dict(zip(LINKED_AUTHORS, expected)), rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_connected_components_span_long_paths(records):
    expected = [
        (author, AUTHORS[row.argmax()], int(row.sum()))
        for author, row in zip(AUTHORS, np.isfinite(DISTANCES))
    ]
    assert_same_rows(network_graph.author_components(records), expected)


def test_hops_are_shortest_paths_from_highest_degree_author(records):
    source = EDGES.sum(axis=1).argmax()
    hops = [
        int(length) if np.isfinite(length) else None for length in DISTANCES[source]
    ]
    assert max(filter(None, hops)) > 6
    assert_same_rows(
        network_graph.author_hops(records),
        [(a, AUTHORS[source], n) for a, n in zip(AUTHORS, hops)],
    )


def test_community_modularity_exceeds_decade_baseline_and_no_merge_improves_it(records):
    community_by_author = dict(author_communities(records).collect())
    assert sorted(community_by_author) == LINKED_AUTHORS
    for author, representative in community_by_author.items():
        assert community_by_author[representative] == representative <= author
        assert np.isfinite(
            DISTANCES[AUTHORS.index(author), AUTHORS.index(representative)]
        )

    labels = [community_by_author[author] for author in LINKED_AUTHORS]
    modularity = brute_force.modularity(LINKED_EDGES, labels)
    decades = [
        min(year for name, year in RECORDS if name == author) // 10
        for author in LINKED_AUTHORS
    ]
    assert modularity > brute_force.modularity(LINKED_EDGES, decades)
    for target_label, source_label in combinations(set(labels), 2):
        merged_labels = [
            target_label if label == source_label else label for label in labels
        ]
        assert brute_force.modularity(LINKED_EDGES, merged_labels) <= modularity + 1e-12


@pytest.mark.parametrize("rows", [[], [("A", 2000), ("A", 2001), ("B", 1900)]])
def test_handles_network_without_edges(spark, rows):
    records = table(spark, rows, SCHEMA)
    assert rows_of(network.network_size(records)) == [(len(rows), 0)]
    assert network_graph.author_pagerank(records).isEmpty()
    assert author_communities(records).isEmpty()
    assert_same_rows(
        network_graph.author_components(records),
        [("A", "A", 1), ("B", "B", 1)] if rows else [],
    )
    assert_same_rows(
        network_graph.author_hops(records),
        [("A", "A", 0), ("B", "A", None)] if rows else [],
    )
