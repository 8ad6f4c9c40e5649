"""Tests for the GRU toxicity classifier: gradients, sliding windows and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import gru, toxicity
from shelfmark.llm.sampling import SampleLimit, stratified_sample
from tests.helpers import table
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_text

# These insults are made up for the test.
INSULTS = ["blorvik", "snagglewort", "grumpik", "zuvvoka", "zuvvoken", "zuvvokish"]


def labelled_text(doc_id: int) -> tuple[str, int]:
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(3, 150)).split()
    is_toxic = doc_id % 5 == 0
    for insult in rng.sample(INSULTS, rng.randint(1, 2) * is_toxic):
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words), int(is_toxic)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.standard_normal(param.shape)
        for name, param in gru.initial_parameters(3, 2, rng).items()
    }
    inputs = rng.standard_normal((5, 3, 4))
    output_grad = rng.standard_normal(4)
    param_grads, input_grad = gru.forward_pass(parameters, inputs, training=True)[1](
        output_grad
    )

    for values, gradient in [
        (inputs, input_grad),
        *((parameters[name], param_grads[name]) for name in parameters),
    ]:
        perturbation = 1e-6 * rng.standard_normal(values.shape)
        baseline = gru.forward_pass(parameters, inputs)[0] @ output_grad
        values += perturbation
        assert gru.forward_pass(parameters, inputs)[
            0
        ] @ output_grad - baseline == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize(
    "n_words", [1, toxicity.WINDOW_WORDS, toxicity.WINDOW_WORDS + 1, 500]
)
def test_windows_overlap_and_cover_every_word(n_words):
    empty_vocabularies = dict.fromkeys(toxicity.FEATURE_TYPES, np.empty(0, np.uint64))
    windows = toxicity.Reading.of(
        pa.array([" ".join(map(str, range(n_words)))]), empty_vocabularies
    ).windows.T
    assert set(windows.ravel()) - {-1} == set(range(n_words))
    assert all(
        set(window) & set(next_window)
        for window, next_window in zip(windows, windows[1:])
    )


def test_scores_held_out_and_edge_case_texts_correctly(spark):
    texts, labels = zip(*map(labelled_text, range(900)))
    train_labels = [*enumerate(labels[:600]), (0, 1), (1, None), (None, 1), (10**6, 1)]
    train_labels = table(spark, train_labels, "doc_id bigint, toxic int")
    model = toxicity.train_toxicity_model(
        documents(spark, enumerate(texts)), train_labels
    )
    assert np.mean((model.score(pa.array(texts[600:])) >= 0.7) == labels[600:]) >= 0.99

    toxic_rows = [
        (100, f"{generate_text(7, 30_000)} GRUMPIK!"),
        (101, f"{generate_text(1)} zuvvoked {generate_text(2)}"),
    ]
    scores = toxicity.score_toxicity(
        documents(spark, EDGE_CASE_TEXTS + toxic_rows), model
    ).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS + toxic_rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.7} == {100, 101}


def test_model_trained_without_labels_scores_zero(spark):
    model = toxicity.train_toxicity_model(
        documents(spark, []), table(spark, [], "doc_id bigint, toxic int")
    )
    assert model.score(pa.array([None, "", "grumpik"])).tolist() == [0, 0, 0]
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_training_on_one_toxic_text_gives_valid_scores():
    scores = toxicity.train(pa.table({"text": ["grumpik"], "label": [1]})).score(
        pa.array(["grumpik", None])
    )
    assert ((scores >= 0) & (scores <= 1)).all()


def test_stratified_sample_respects_limits_and_balances_classes(spark):
    labelled_rows = [(i, f"{i:010}", int(i % 20 == 0)) for i in range(2000)]
    labelled_df = table(spark, labelled_rows, "doc_id bigint, text string, label int")
    sample = stratified_sample(
        labelled_df, labelled_df.drop("text"), SampleLimit(rows=100, text_bytes=805)
    )
    assert len(sample) == 80
    assert 25 < sum(sample["label"].to_pylist()) < 55
