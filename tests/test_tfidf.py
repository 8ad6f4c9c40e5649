"""Tests for text cleaning, TF-IDF weighting and similarity to a target book."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover

from shelfmark.operators import keywords, similarity, tfidf
from shelfmark.operators.tfidf import TfidfModel, tokenize
from shelfmark.plans import joins
from shelfmark.queries.inputs import fit_corpus_model
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_books_df,
    get_executed_plan,
    rows_of,
    table,
)

FRUIT_BOOKS = {
    "10.txt": "apple apple banana common",
    "a.txt": "Apple, apple; BANANA! common",
    "b.txt": "banana cherry common",
    "c.txt": "the common",
    "d.txt": "durian common",
}
FRUIT_SCORES = {"a.txt": 1.0, "b.txt": 0.097197, "c.txt": 0.0, "d.txt": 0.0}

MARKER_FRAGMENTS = ["*", "***", "*** START OF", "***\r\nend of", "start of"]
MARKER_FRAGMENTS += [" ", "\u00a0", "We're", "é", "e\u0301", "_2", "½", "İ"]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKER_FRAGMENTS), max_size=12).map("".join),
        min_size=40,
        max_size=40,
    )
)
def test_tokenize_matches_python_reference(spark, texts):
    tokens_df = tokenize(make_books_df(spark, {text: text for text in texts}))
    assert dict(tokens_df.collect()) == {
        text: brute_force.body_tokens(text) for text in texts
    }


@pytest.mark.parametrize("most_inline", [1, 100])
def test_remove_stop_words_preserves_order_and_duplicates(
    spark, stop_words, monkeypatch, most_inline
):
    monkeypatch.setattr(tfidf, "MOST_INLINE_STOP_WORDS", most_inline)
    books_df = make_books_df(spark, {"a": "We're the z, a b z", "b": "the", "c": None})
    filtered_df = tfidf.remove_stop_words(tokenize(books_df), stop_words)
    assert dict(filtered_df.collect()) == {"a": ["re", "z", "b", "z"], "b": [], "c": []}


def test_tfidf_weights_match_mllib(spark, data_dir):
    model, books_df = fit_corpus_model(spark, data_dir)
    stages = [
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        CountVectorizer(inputCol="terms", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weights"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(tokenize(books_df))
    vocabulary = pipeline_model.stages[1].vocabulary
    expected = [
        (file_name, vocabulary[i], float(weight))
        for file_name, vector in pipeline_model.transform(tokenize(books_df))
        .select("file_name", "weights")
        .collect()
        for i, weight in zip(vector.indices, vector.values)
    ]
    assert_same_rows(
        model.weigh(tokenize(books_df)).select("file_name", "term", "weight"), expected
    )


@pytest.mark.parametrize("size", [1, 3, 4, 5, 9])
def test_vocabulary_keeps_most_frequent_terms_and_breaks_ties_by_code_point(
    spark, stop_words, size
):
    books_df = make_books_df(
        spark, {"a": "z z z the the the the 𠮷 ﬁ b rare", "b": "𠮷 ﬁ b", "c": None}
    )
    model = TfidfModel.fit(books_df, stop_words, size)
    expected = ["z", "b", "ﬁ", "𠮷", "rare"][:size]
    assert rows_of(model.numbered().terms.select("term_id", "term")) == list(
        enumerate(expected)
    )
    assert {row.term for row in model.weigh(tokenize(books_df)).collect()} == set(
        expected
    )
    assert (model.n_books, model.n_terms) == (3, len(expected))


def test_vocabulary_coverage_counts_dropped_tokens_per_size(spark, stop_words):
    books_df = make_books_df(
        spark, {"a": "x x x the", "b": "x y y", "c": "y z", "d": "the"}
    )
    assert_same_rows(
        keywords.vocabulary_coverage(books_df, stop_words, [1, 2]),
        [(1, 1, 4, 4, 1), (2, 2, 7, 1, 2)],
    )


def test_saved_model_weights_new_books_without_refitting(spark, stop_words, tmp_path):
    model_dir = str(tmp_path / "model")
    model = TfidfModel.fit(make_books_df(spark, FRUIT_BOOKS), stop_words)
    with pytest.raises(AnalysisException):
        TfidfModel.load(spark, model_dir)
    model.save(model_dir)
    with pytest.raises(FileExistsError):
        model.save(model_dir)

    weights_df = TfidfModel.load(spark, model_dir).weigh(
        tokenize(make_books_df(spark, {"new": "apple apple common unheard"}))
    )
    assert_same_rows(
        weights_df.select("term", "weight"),
        [("apple", 2 * math.log(2)), ("common", 0.0)],
    )


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_scores_match_with_and_without_broadcast_join(
    spark, stop_words, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    books_df = make_books_df(spark, FRUIT_BOOKS)
    scores_df = similarity.book_similarity(
        TfidfModel.fit(books_df, stop_words), books_df
    ).drop("target_file")
    assert dict(scores_df.collect()) == pytest.approx(FRUIT_SCORES, abs=1e-6)
    assert ("BroadcastExchange" in get_executed_plan(scores_df)) == (
        broadcast_limit > 0
    )


def test_missing_target_raises_and_empty_target_scores_zero(spark, stop_words):
    books_df = make_books_df(spark, FRUIT_BOOKS | {"empty.txt": None})
    model = TfidfModel.fit(books_df, stop_words)
    with pytest.raises(similarity.MissingBookError, match="10.TXT"):
        similarity.book_similarity(model, books_df, "10.TXT")

    nearest_df = similarity.top_similar_books(model, books_df, "empty.txt", k=2)
    assert rows_of(nearest_df) == [
        ("empty.txt", "10.txt", 0.0, 1),
        ("empty.txt", "a.txt", 0.0, 2),
    ]
    assert similarity.explain_similar_books(model, books_df, "empty.txt").isEmpty()


def test_target_in_single_book_corpus_is_not_reported_as_missing(spark, stop_words):
    books_df = make_books_df(spark, {"a": "apple"})
    requests_df = table(
        spark, [(1, "a"), (2, "b")], "request_id bigint, target_file string"
    )
    result_df = similarity.top_similar_per_request(
        TfidfModel.fit(books_df, stop_words), books_df, requests_df
    )
    assert rows_of(result_df) == [(2, "b", 0, None, None)]


@pytest.mark.usefixtures("many_partitions")
def test_candidates_are_paginated_in_file_name_order(spark):
    file_names = [f"{i}.txt" for i in range(40)]
    page_df = similarity.candidate_page(
        make_books_df(spark, dict.fromkeys(file_names)), page=2, page_size=7
    )
    assert_same_rows(page_df, zip(sorted(set(file_names) - {"10.txt"})[14:21]))
