"""Tests for language identification: error-correcting output codes, decoding and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import language_id
from shelfmark.llm.language_id import LanguageModel, build_codewords
from tests.helpers import assert_same_rows
from tests.llm.rows import SYLLABLES, documents, generate_text

LANGUAGES = list(SYLLABLES)
ROWS = [
    (i, generate_text(i, 6 + i % 50, LANGUAGES[i % 4]), LANGUAGES[i % 4])
    for i in range(400)
]
ROWS_WITHOUT_LETTERS = [
    (500, None),
    (501, ""),
    (502, " 42 !? ½ 🎵"),
    (502, " 42 !? ½ 🎵"),
]


@pytest.fixture(scope="module")
def model(spark):
    dirty_rows = [
        (900, generate_text(1), None),
        (901, None, "aa"),
        (None, generate_text(2), "zz"),
        ROWS[0],
    ]
    return language_id.train_language_model(documents(spark, ROWS[:200] + dirty_rows))


def test_identifies_language_of_held_out_and_edge_case_texts(spark, model):
    rows = ROWS[200:] + [
        (None, generate_text(1, lang="bb").upper(), "bb"),
        (600, f"{generate_text(1)} {generate_text(2, 50_000, 'cc')}", "cc"),
    ]
    predictions = language_id.identify_languages(
        documents(spark, [row[:2] for row in rows] + ROWS_WITHOUT_LETTERS), model
    ).collect()
    expected = [(doc_id, lang, False) for doc_id, _, lang in rows] + [
        (doc_id, "und", True) for doc_id, _ in ROWS_WITHOUT_LETTERS
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred, row.ambiguous) for row in predictions], expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.25 < row.score <= 1
        for row in predictions
    )


def test_only_unidentified_rows_are_dropped(spark, model):
    docs_df = documents(spark, ROWS[200:220] * 2 + ROWS_WITHOUT_LETTERS)
    identified_df = language_id.filter_identified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert_same_rows(identified_df.select("doc_id", "text", "lang"), ROWS[200:220] * 2)


@pytest.mark.parametrize("n_languages", [4, 5, 30])
def test_decoding_corrects_classifier_errors(n_languages):
    codewords = build_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    n_errors = (distances.min() - 1) // 2
    assert n_errors >= 1

    margins = 3.0 * codewords.T
    margins[:n_errors] *= -1
    uniform_weight_model = LanguageModel(
        [], codewords, np.full(codewords.shape, 1 / codewords.shape[1]), np.empty(0)
    )
    assert uniform_weight_model.decode(margins).argmax(axis=0).tolist() == list(
        range(n_languages)
    )


def test_text_without_clear_codeword_match_is_ambiguous(model):
    [prediction] = model.classify(pa.array(["日本語"])).to_pylist()
    assert prediction["ambiguous"] and prediction["lang_pred"] in LANGUAGES


def test_single_language_model_predicts_its_only_label():
    model = language_id.train(pa.table({"text": ["one"], "label": ["aa"]}))
    assert model.classify(pa.array(["other"])).to_pylist() == [
        {"lang_pred": "aa", "score": 1, "ambiguous": False}
    ]


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = language_id.train_language_model(documents(spark, []))
    assert model.classify(pa.array(["text"])).field("lang_pred").to_pylist() == ["und"]
    assert language_id.identify_languages(documents(spark, []), model).collect() == []
