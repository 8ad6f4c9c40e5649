"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 bits, and each bit has a logistic classifier over hashed character n-grams
and words. Loss-weighted decoding assigns a text to the codeword with the lowest total loss, weighting each
classifier by its reliability for that language (Escalera, Pujol and Radeva, 2010). Codewords are well separated,
so some classifier errors are tolerated. A text whose top two codewords score about the same is flagged as ambiguous.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import cycle, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from shelfmark.llm.batches import text_slices
from shelfmark.llm.sampling import SampleLimit, stratified_sample
from shelfmark.llm.words import Words

UNDETERMINED = "und"
NGRAM_ORDERS = range(2, 5)
BUCKET_BITS = 17
# Size limit for the labelled sample used to train the classifiers.
TRAINING_SAMPLE = SampleLimit(rows=2_000)
TEXTS_PER_STEP = 16
MIN_STEPS = 50
LEARNING_RATE = 0.3
# A text is ambiguous unless its best codeword is more than this many times as likely as the second best.
MIN_ODDS = 1.1
MAX_EXHAUSTIVE_CODE_LANGUAGES = 5


def build_codewords(n_languages: int) -> np.ndarray:
    """Build the ``(n_languages, n_classifiers)`` code matrix.

    Uses an exhaustive code for a few languages, and otherwise the best separated of a set of random codes.
    """
    if n_languages <= MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = [
            signs
            for signs in product((1, -1), repeat=n_languages)
            if -1 in signs and signs[0] == 1
        ]
        return np.array(splits, np.int8).reshape(len(splits), n_languages).T
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], n_languages)[:, None], math.ceil(10 * math.log2(n_languages))
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    ).astype(np.int8)


def _buckets(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


class Features:
    """Hashed n-gram and word counts per text, normalized by the square root of the text's total count."""

    def __init__(self, texts: pa.Array):
        self._words = words = Words(texts)
        self._wholes = _buckets(words.word_keys())
        self._ngrams = list(map(_buckets, words.ngram_keys(NGRAM_ORDERS)))
        self._scale = 1 / np.sqrt(
            self._sum_by_text(words.lengths * len(NGRAM_ORDERS) + 1)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``(n_classifiers, n_texts)`` margins from ``(n_classifiers, n_buckets)`` weights."""
        margins = np.empty((len(weights), len(self._scale)))
        for bit, row in enumerate(weights):
            by_character = reduce(np.add, map(row.take, self._ngrams))
            by_word = np.add.reduceat(
                by_character, self._words.word_offsets[:-1]
            ) + row.take(self._wholes)
            margins[bit] = self._sum_by_text(by_word)
        return margins * self._scale

    def weighted_sum(self, text_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the texts' feature vectors, weighted by ``text_weights``."""
        words = self._words
        by_word = np.bincount(
            words.sequence,
            np.repeat(text_weights * self._scale, np.diff(words.text_offsets)),
        )
        by_character = np.repeat(by_word, words.lengths)
        ngram_sums = sum(
            np.bincount(buckets, by_character, 2**BUCKET_BITS)
            for buckets in self._ngrams
        )
        return ngram_sums + np.bincount(self._wholes, by_word, 2**BUCKET_BITS)

    def _sum_by_text(self, by_word: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            by_word.take(self._words.sequence), self._words.text_offsets[:-1]
        )


def _fit_classifiers(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Fit the logistic classifiers with AdaGrad and return their ``(n_classifiers, n_buckets)`` weights.

    ``labels`` holds +1/-1 values with shape ``(n_classifiers, n_texts)``.
    """
    weights = np.zeros((len(labels), 2**BUCKET_BITS), np.float32)
    squared_gradient_sums = np.full_like(weights, 1e-3)
    minibatches = [
        slice(start, start + TEXTS_PER_STEP)
        for start in range(0, len(texts), TEXTS_PER_STEP)
    ]
    for minibatch in islice(cycle(minibatches), max(len(minibatches), MIN_STEPS)):
        features = Features(texts[minibatch])
        residuals = (labels[:, minibatch] - np.tanh(features.margins(weights) / 2)) / 2
        for bit, residual in enumerate(residuals):
            gradient = features.weighted_sum(residual).astype(np.float32)
            squared_gradient_sums[bit] += gradient**2
            weights[bit] += (
                LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums[bit])
            )
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``code`` and ``reliability`` have shape ``(n_languages, n_classifiers)``, and ``weights`` has shape
    ``(n_classifiers, n_buckets)``.
    """

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return ``(n_languages, n_texts)`` scores, the softmax of the codewords' negated weighted losses."""
        losses = sum(
            (self.reliability * (self.code == sign)) @ np.logaddexp(0, -sign * margins)
            for sign in (1, -1)
        )
        likelihoods = np.exp(losses.min(axis=0) - losses)
        return likelihoods / likelihoods.sum(axis=0)

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred, score, ambiguous`` for a batch of texts."""
        scores = np.zeros((len(self.languages) + 2, len(texts)))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            scores[2:] = self.decode(Features(texts).margins(self.weights)) * has_letter
        runner_up, best = np.sort(scores, axis=0)[-2:]
        predictions = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=0)
        )
        is_ambiguous = best <= MIN_ODDS * runner_up
        return pa.StructArray.from_arrays(
            [predictions, best, is_ambiguous], ["lang_pred", "score", "ambiguous"]
        )


def train(sample: pa.Table) -> LanguageModel:
    """Train on ``text, label`` rows, which must already be shuffled."""
    texts = sample["text"].combine_chunks()
    languages, classes = np.unique(sample["label"].to_pylist(), return_inverse=True)
    code = build_codewords(len(languages))
    weights = _fit_classifiers(texts, code[classes].T)
    n_correct = np.ones(code.shape)
    for chunk in text_slices(texts):
        np.add.at(
            n_correct,
            classes[chunk],
            Features(texts[chunk]).margins(weights).T * code[classes[chunk]] > 0,
        )
    return LanguageModel(
        languages.tolist(),
        code,
        n_correct / n_correct.sum(axis=1, keepdims=True),
        weights,
    )


def train_language_model(
    docs: DataFrame, sample_limit: SampleLimit = TRAINING_SAMPLE
) -> LanguageModel:
    """Train on a stratified sample of the rows where ``doc_id``, ``text`` and ``lang`` are all present."""
    labelled = docs.select("doc_id", "text", col("lang").cast("string").alias("label"))
    return train(stratified_sample(labelled, labelled.drop("text"), sample_limit))


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return the prediction for each full ``text``. The broadcast model has a fixed bucket count per classifier."""
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    def classify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return pa.concat_arrays(
            [local_model.classify(texts[chunk]) for chunk in text_slices(texts)]
        )

    return arrow_udf(classify, "lang_pred string, score double, ambiguous boolean")(
        "text"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, ambiguous`` for every ``doc_id, text`` row, without a shuffle.

    Null texts and texts without letters are labelled ``und`` and ambiguous, with score 0, as is every text if the
    model has no languages. Ties are broken by language name, in ascending order.
    """
    return docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, preserving all columns."""
    return docs.filter(~_predict_language(docs.sparkSession, model)["ambiguous"])
