"""Tests for the ML models, using the archive and a synthetic corpus with known subjects."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfmark.functions.cones import Cones
from shelfmark.operators import attribution, clusters, latent
from shelfmark.operators.clusters import book_clusters
from shelfmark.operators.tfidf import TfidfModel
from shelfmark.queries import authors, similarity, terms
from shelfmark.queries.inputs import fit_corpus_model
from tests import brute_force
from tests.helpers import assert_same_rows, make_books_df, table
from tests.odd_archive import make_book_text

SUBJECTS = ("sea", "farm", "sky")


@pytest.fixture(scope="module")
def planted(spark, stop_words):
    """Return a fitted TF-IDF model and its synthetic corpus.

    Books are named ``<subject>-<n>`` and contain words ``<subject>_<n>``. Two short sea books have no words in common.
    """
    rng = random.Random(7)
    texts = {
        f"{subject}-{i}": " ".join(f"{subject}_{rng.randrange(30)}" for _ in range(60))
        for subject in SUBJECTS
        for i in range(30)
    }
    edge_cases = {
        "sea-x": "sea_1 sea_2",
        "sea-y": "sea_3 sea_4",
        "empty": None,
        "stopped": "the a",
    }
    books = make_books_df(spark, texts | edge_cases)
    return TfidfModel.fit(books, stop_words), books


@pytest.mark.parametrize("archive", ["odd_dir", "data_dir"])
def test_books_are_assigned_to_nearest_centroid(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    names, matrix = brute_force.normalized_tfidf(archive_dir)
    assignments = {
        row.file_name: row
        for row in similarity.book_clusters(spark, archive_dir).collect()
    }
    assert assignments.keys() == set(names)
    for name, vector in zip(names, matrix):
        assert (
            (assignments[name].cluster is None)
            == (assignments[name].distance is None)
            == (not vector.any())
        )

    rows = [
        assignments[name] for name in names if assignments[name].cluster is not None
    ]
    vectors = matrix[matrix.any(axis=1)]
    cluster_ids, labels = np.unique([row.cluster for row in rows], return_inverse=True)
    centroids = [vectors[labels == i].mean(axis=0) for i in range(len(cluster_ids))]
    distances = np.array(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
    )
    assert [row.distance for row in rows] == pytest.approx(
        distances[labels, np.arange(len(rows))], abs=2e-3
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.97
    assert len(cluster_ids) >= min(len(np.unique(vectors.round(9), axis=0)), 18)
    assert np.bincount(labels).max() < len(rows) / 2


def test_clustering_raises_if_not_converged(planted, monkeypatch):
    monkeypatch.setattr(clusters, "MOST_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        book_clusters(*planted, misplaced_share=-1)


def test_latent_similarity_matches_same_subject_without_shared_terms(planted):
    nearest = latent.latent_similar_books(
        *planted, target="sea-x", k=31, dimensions=3
    ).collect()
    assert {row.other_file for row in nearest} == {
        "sea-y",
        *(f"sea-{i}" for i in range(30)),
    }
    assert min(row.latent_cosine for row in nearest) > 0.95


def test_related_terms_share_a_subject(planted):
    related = latent.related_terms(*planted, passage_length=25, dimensions=4).collect()
    assert Counter(row.term for row in related) == {
        f"{subject}_{i}": 5 for subject in SUBJECTS for i in range(30)
    }
    for row in related:
        assert row.term != row.related_term
        assert row.term.split("_")[0] == row.related_term.split("_")[0]


def test_related_terms_match_exact_nearest_neighbours(spark, data_dir):
    cosines_by_term = defaultdict(list)
    for term, _, _, cosine in sorted(
        zip(*terms.related_terms(spark, data_dir).toArrow().to_pydict().values())
    ):
        cosines_by_term[term].append(cosine)
    model, books = fit_corpus_model(spark, data_dir)
    assert cosines_by_term.keys() == {
        row.term for row in model.terms.filter("idf > 0").collect()
    }

    names, embeddings = latent.term_embeddings(model, books)
    for name, cosines in zip(names[::40].to_pylist(), embeddings[::40] @ embeddings.T):
        assert cosines_by_term[name] == pytest.approx(
            np.sort(cosines)[-2:-7:-1], abs=1e-3
        )


def test_cone_search_matches_brute_force_and_prunes_most_pairs():
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((30, 8)), 20, axis=0
    ) + 0.2 * rng.standard_normal((600, 8))
    vectors = brute_force.normalize_rows(
        rng.permutation(np.vstack([vectors, vectors[[0] * 20]]))
    )
    rounded_scores = np.floor(vectors @ vectors.T * 1e6 + 0.5)
    np.fill_diagonal(rounded_scores, 0)

    neighbours, n_scored = Cones.of(vectors, cone_size=10).nearest(
        np.arange(len(vectors)), 5
    )
    assert np.array_equal(neighbours, np.argsort(-rounded_scores, kind="stable")[:, :5])
    assert n_scored < 0.2 * rounded_scores.size


def test_topic_shares_sum_to_one_and_every_topic_has_ranked_terms(spark, odd_dir):
    books_with_terms = {
        row.file_name for row in terms.term_frequencies(spark, odd_dir).collect()
    }
    totals = terms.book_topics(spark, odd_dir).groupBy("file_name").sum("share")
    assert dict(totals.collect()) == pytest.approx(dict.fromkeys(books_with_terms, 1))
    ranks = terms.topic_terms(spark, odd_dir).select("topic", "rank")
    assert_same_rows(
        ranks, [(topic, rank) for topic in range(20) for rank in range(1, 11)]
    )


@pytest.mark.usefixtures("many_partitions")
def test_attribution_holds_out_every_fifth_book_and_meets_accuracy_threshold(
    spark, data_dir
):
    books_by_author = defaultdict(list)
    for name, author in sorted(authors.extract_author(spark, data_dir).collect()):
        books_by_author[author or None].append(name)
    expected = [(name, False, None) for name in books_by_author.pop(None)]
    expected += [
        (name, True, author)
        for author, names in books_by_author.items()
        for name in names[4::5]
    ]

    result = authors.author_attribution(spark, data_dir)
    assert_same_rows(result.drop("predicted_author"), expected)
    assert all(
        len(books_by_author[row.predicted_author]) >= 5 for row in result.collect()
    )
    assert attribution.held_out_accuracy(result).first().accuracy > 0.85


def test_marker_weights_keep_author_with_under_one_percent_of_doc_freq(spark):
    rows = (
        [("Ann", "anchor")] * 4 + [("Bob", "anchor")] * 500 + [("Bob", "barley")] * 2000
    )
    markers = attribution.fit_marker_weights(
        table(spark, rows, "author string, text string")
    )
    assert ("anchor", "Ann", 1.0) in markers.collect()


def test_predict_authors_scores_all_authors_but_ranks_only_best_per_block(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    counts = rng.poisson(0.4, (30, 50))
    weights = rng.random((40, 50)) * (rng.random((40, 50)) < 0.3)
    weights[20:] = weights[:20]
    books = make_books_df(
        spark,
        {
            str(i): " ".join(f"w{j} " * n for j, n in enumerate(row))
            for i, row in enumerate(counts)
        },
    )
    marker_rows = [
        (f"w{term}", f"author {i:02}", weights[i, term])
        for i, term in zip(*weights.nonzero())
    ]
    markers = table(spark, marker_rows, "term string, author string, weight double")
    candidate_counts = []
    original_top_k = attribution.top_k_per_group

    def top_k_spy(df, *args):
        candidate_counts.append(df.count())
        return original_top_k(df, *args)

    monkeypatch.setattr(attribution, "top_k_per_group", top_k_spy)
    monkeypatch.setattr(attribution, "STORED_BLOCK_SIZE", 1_000)
    predictions = attribution.predict_authors(
        books.union(make_books_df(spark, {"unmarked": "other", "empty": None})), markers
    )

    scores = ((1 + np.log(np.maximum(counts, 1))) * (counts > 0) @ weights.T).round(6)
    assert_same_rows(
        predictions,
        [(str(i), f"author {best:02}") for i, best in enumerate(scores.argmax(axis=1))],
    )
    assert len(counts) < sum(candidate_counts) <= 4 * len(counts)


def test_attribution_has_no_leakage_from_headers_or_held_out_text(spark):
    texts = {f"a{i}": make_book_text("anchor", "Ann") for i in range(6)} | {
        f"b{i}": make_book_text("barley", "Bob") for i in range(5)
    }
    texts |= {
        "a4": make_book_text("barley", "Ann"),
        "b4": make_book_text("secret", "Bob"),
        "unsigned": "barley",
        "blank": None,
    }
    books = make_books_df(spark, texts)
    assert_same_rows(
        attribution.attribute_authors(books),
        [("a4", True, "Ann", "Bob"), ("b4", True, "Bob", "Ann")]
        + [("unsigned", False, None, "Bob"), ("blank", False, None, "Ann")],
    )
    without_known_authors = books.filter(col("file_name").isin("a1", "unsigned"))
    assert_same_rows(
        attribution.attribute_authors(without_known_authors),
        [("unsigned", False, None, None)],
    )
