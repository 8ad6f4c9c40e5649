"""Toxicity scores from a bidirectional recurrent network over words and their characters.

A word enters the network as its own embedding beside the mean embedding of its character n-grams, so inflected
and unseen words are recognised too. A text is read in overlapping windows, all of them, and scores as its worst.

Labels mark whole documents, of which only a few words may be toxic. So training alternates between finding each
document's worst window and fitting the network to those. To give that search a start, the first coordinate of
every embedding is fixed: it is the evidence, from the sample's counts, that its input is a sign of toxicity.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shelfmark.llm import gru
from shelfmark.llm.batches import offsets_of, places_in_runs, text_slices
from shelfmark.llm.sampling import SampleBound, labelled_sample
from shelfmark.llm.words import Words, scramble

WINDOW_WORDS = 24
STRIDE_WORDS = 18
WINDOWS_AT_ONCE = 512
ORDERS = range(4, 6)
# The inputs of each kind that have an embedding of their own. Row 0 stands for all others and stays zero.
KINDS = ("words", "ngrams")
VOCABULARY_SIZE = 8192
EMBEDDING_WIDTH = 6
HIDDEN_WIDTH = 8

# The bound on the labelled texts that the network is trained on.
TRAINING_SAMPLE = SampleBound(rows=5_000)
SEARCHES = 2
STEPS_PER_SEARCH = 150
# The clean and the toxic windows in one step.
WINDOWS_PER_STEP = (96, 32)
NETWORK_RATE = 0.02
EMBEDDING_RATE = 0.3
# The share of toxic documents among those that hold a sign of toxicity.
SIGN_PRECISION = 0.98
# The length of the shingles by which near-copies within the sample are noticed.
COPY_SHINGLE_WORDS = 8


@dataclass(frozen=True)
class Reading:
    """Some texts in terms of a vocabulary.

    ``windows`` is steps by windows and holds the numbers of distinct words, or -1 after a short text's end.
    ``words`` and ``ngrams`` hold those words' rows in the embeddings, the latter as orders by characters.
    """

    windows: np.ndarray
    window_offsets: np.ndarray
    words: np.ndarray
    ngrams: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: dict[str, np.ndarray]) -> "Reading":
        words = Words(texts)
        starts = words.text_offsets[:-1]
        lengths = np.diff(words.text_offsets)
        slack = np.maximum(lengths - WINDOW_WORDS, 0)
        n_windows = 1 + (slack + STRIDE_WORDS - 1) // STRIDE_WORDS
        text = np.repeat(np.arange(len(texts)), n_windows)
        places = (
            np.minimum(places_in_runs(n_windows) * STRIDE_WORDS, slack[text])
            + np.arange(WINDOW_WORDS)[:, None]
        )
        windows = np.where(
            places < lengths[text],
            words.sequence.take(starts[text] + places, mode="clip"),
            -1,
        )

        def rows(kind: str, keys: np.ndarray) -> np.ndarray:
            return (
                pc.index_in(pa.array(keys), pa.array(vocabulary[kind]))
                .fill_null(-1)
                .cast("int16")
                .to_numpy()
                + 1
            )

        ngrams = np.array([rows("ngrams", keys) for keys in words.ngram_keys(ORDERS)])
        return cls(
            windows,
            offsets_of(n_windows),
            rows("words", words.word_keys()),
            ngrams,
            words.word_offsets,
        )

    def only(self, chosen: np.ndarray) -> "Reading":
        """Some of the windows, each as a text of its own, with just the words that they use."""
        windows = self.windows[:, chosen]
        used, renumbered = np.unique(np.maximum(windows, 0), return_inverse=True)
        lengths = self.word_offsets[used + 1] - self.word_offsets[used]
        ngrams = self.ngrams[
            :, np.repeat(self.word_offsets[used], lengths) + places_in_runs(lengths)
        ]
        windows = np.where(windows < 0, -1, renumbered.reshape(windows.shape))
        return Reading(
            windows,
            np.arange(len(chosen) + 1),
            self.words[used],
            ngrams,
            offsets_of(lengths),
        )

    def worst_windows(self, scores: np.ndarray) -> np.ndarray:
        """For each text, the number of its window of highest score."""
        return np.array(
            [
                start + scores[start:end].argmax()
                for start, end in pairwise(self.window_offsets)
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """For each kind of input its ``vocabulary`` of hashes and its ``embeddings``, features by rows."""

    vocabulary: dict[str, np.ndarray]
    embeddings: dict[str, np.ndarray]
    network: gru.Parameters

    def word_vectors(self, reading: Reading) -> np.ndarray:
        """Features by distinct words, and a last column of zeros for padding."""
        ngrams = reading.ngrams.astype(np.intp)
        starts = reading.word_offsets[:-1]
        sums = [
            np.add.reduceat(row.take(ngrams).sum(axis=0), starts)
            for row in self.embeddings["ngrams"]
        ]
        spelt = sums / np.diff(reading.word_offsets).astype(np.float32)
        return np.pad(
            np.vstack([self.embeddings["words"].take(reading.words, axis=1), spelt]),
            ((0, 0), (0, 1)),
        )

    def window_logits(self, reading: Reading) -> np.ndarray:
        """The network's output for every window."""
        vectors = np.ascontiguousarray(self.word_vectors(reading).T)
        blocks = np.array_split(
            reading.windows, reading.windows.shape[1] // WINDOWS_AT_ONCE + 1, axis=1
        )
        return np.concatenate(
            [
                gru.run(self.network, vectors.take(block, axis=0).mT)[0]
                for block in blocks
            ]
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """The score of each of a slice of texts."""
        reading = Reading.of(texts, self.vocabulary)
        worst = np.maximum.reduceat(
            self.window_logits(reading), reading.window_offsets[:-1]
        )
        return gru.sigmoid(worst.astype(np.float64))


def _without_near_copies(sample: pa.Table) -> pa.Table:
    """Drop texts that share a MinHash with an earlier one, lest one document's own words pass for signs."""
    texts = sample["text"].combine_chunks()
    signatures = []
    for some in text_slices(texts):
        words = Words(texts[some])
        keys = words.word_keys().take(words.sequence)
        remaining = np.repeat(
            words.text_offsets[1:], np.diff(words.text_offsets)
        ) - np.arange(len(keys))
        shingles = keys
        for shift in range(1, COPY_SHINGLE_WORDS):
            shingles = np.where(
                remaining > shift, scramble(shingles) + np.roll(keys, -shift), shingles
            )
        is_cut_short = remaining < COPY_SHINGLE_WORDS
        is_cut_short[words.text_offsets[:-1]] = False
        hashes = np.where(
            is_cut_short,
            np.iinfo(np.uint64).max,
            [scramble(shingles), scramble(~shingles)],
        )
        signatures.append(np.minimum.reduceat(hashes, words.text_offsets[:-1], axis=1))
    by_label = np.hstack(signatures) ^ sample["label"].to_numpy().astype(np.uint64)
    return sample.take(
        np.intersect1d(*(np.unique(row, return_index=True)[1] for row in by_label))
    )


def _tally(parts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(parts)
        .group_by("key", use_threads=False)
        .aggregate([("clean", "sum"), ("toxic", "sum")])
    )
    return sums.select(["key", "clean_sum", "toxic_sum"]).rename_columns(
        parts[0].column_names
    )


def _count_uses(groups: list[tuple[int, pa.Array]]) -> dict[str, pa.Table]:
    """For each kind of input, every ``key`` with its uses in ``clean`` and ``toxic`` texts, a word once per text."""
    parts = {kind: [] for kind in KINDS}
    for label, texts in groups:
        words = Words(texts)
        n_texts = np.zeros(len(words.lengths), np.int64)
        for start, end in pairwise(words.text_offsets):
            n_texts[words.sequence[start:end]] += 1
        spelt = (
            ("ngrams", keys, np.repeat(n_texts, words.lengths))
            for keys in words.ngram_keys(ORDERS)
        )
        for kind, keys, uses in [("words", words.word_keys(), n_texts), *spelt]:
            parts[kind].append(
                _tally(
                    [
                        pa.table(
                            {
                                "key": keys,
                                "clean": uses * (1 - label),
                                "toxic": uses * label,
                            }
                        )
                    ]
                )
            )
    return {kind: _tally(tables) for kind, tables in parts.items()}


def _evidence(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How surely each input is a sign of toxicity: without one clean use, without one toxic use, and in all.

    Training windows are shown the first two, so that their own label does not leak into their input and the
    network learns how far the evidence can be trusted in a new text.
    """
    usual = min(
        (toxic.sum() + 1) / (clean.sum() + toxic.sum() + 2), SIGN_PRECISION - 0.1
    )
    # Any of the inputs that are equally frequent could look like a sign by chance.
    rivals = np.log1p(np.bincount(clean + toxic))[clean + toxic]
    per_clean = np.log((1 - SIGN_PRECISION) / (1 - usual))
    per_toxic = np.log(SIGN_PRECISION / usual)
    log_odds = (
        clean * per_clean
        + toxic * per_toxic
        - rivals
        - np.array([[per_clean], [per_toxic], [0]])
    )
    return np.log1p(np.logaddexp(0, log_odds))


def _untrained(
    groups: list[tuple[int, pa.Array]], random: np.random.Generator
) -> tuple[ToxicityModel, dict]:
    """A model that knows the likely signs and then the commonest inputs, and their :func:`_evidence` by kind."""
    vocabulary, embeddings, evidence = {}, {}, {}
    for kind, uses in _count_uses(groups).items():
        keys, clean, toxic = (column.to_numpy() for column in uses.columns)
        of_all = _evidence(clean, toxic)
        kept = np.lexsort(
            (
                keys,
                -clean - toxic,
                of_all[np.where(clean, 0, 2), np.arange(len(keys))] < 0.05,
            )
        )
        kept = kept[:VOCABULARY_SIZE]
        table = np.vstack(
            [
                of_all[2, kept],
                0.01 * random.standard_normal((EMBEDDING_WIDTH - 1, len(kept))),
            ]
        )
        vocabulary[kind], evidence[kind] = keys[kept], of_all[:, kept]
        embeddings[kind] = np.pad(table, ((0, 0), (1, 0))).astype(np.float32)
    network = gru.initial_parameters(2 * EMBEDDING_WIDTH, HIDDEN_WIDTH, random)
    return ToxicityModel(vocabulary, embeddings, network), evidence


def _propagate(model: ToxicityModel, batch: Reading, label: int) -> gru.Parameters:
    """The network's gradient of the cross-entropy of windows with one label. The embeddings descend theirs."""
    # Half of the windows hide the words' own embeddings, which teaches the network to go by spelling.
    shown = np.ones((2 * EMBEDDING_WIDTH, batch.windows.shape[1]), np.float32)
    shown[:EMBEDDING_WIDTH, ::2] = 0
    vectors = model.word_vectors(batch)
    logits, backward = gru.run(
        model.network, vectors.T[batch.windows].mT * shown, training=True
    )
    gradients, by_input = backward(
        (gru.sigmoid(logits) - label) / sum(WINDOWS_PER_STEP)
    )

    columns = batch.windows.ravel() % vectors.shape[1]
    lengths = np.diff(batch.word_offsets)
    by_vector = [
        np.bincount(columns, one.ravel(), vectors.shape[1])[:-1]
        for one in (by_input * shown).swapaxes(0, 1)
    ]
    by_ngram = np.tile(
        np.repeat(by_vector[EMBEDDING_WIDTH:] / lengths, lengths, axis=1), len(ORDERS)
    )
    for kind, rows, errors in zip(
        KINDS, (batch.words, batch.ngrams.ravel()), (by_vector, by_ngram)
    ):
        for feature, error in zip(model.embeddings[kind][1:], errors[1:]):
            feature[1:] -= EMBEDDING_RATE * np.bincount(rows, error, len(feature))[1:]
    return gradients


def train(sample: pa.Table, seed: int = 0) -> ToxicityModel:
    """Train on ``text, label`` rows in random order. Without a toxic example, every score is 0."""
    random = np.random.default_rng(seed)
    if not pc.sum(sample["label"]).as_py():
        blank, _ = _untrained([(0, pa.array([""]))], random)
        blank.network["intercept"][:] = -np.inf
        return blank

    sample = _without_near_copies(sample)
    by_label = [
        sample.filter(pc.equal(sample["label"], label))["text"].combine_chunks()
        for label in (0, 1)
    ]
    groups = [
        (label, texts[some])
        for label, texts in enumerate(by_label)
        for some in text_slices(texts)
    ]
    model, evidence = _untrained(groups, random)
    readings = [Reading.of(texts, model.vocabulary) for _, texts in groups]
    optimizer = gru.Adam(model.network, NETWORK_RATE)

    def with_evidence(nth: int) -> ToxicityModel:
        for kind in KINDS:
            model.embeddings[kind][0, 1:] = evidence[kind][nth]
        return model

    def worst_windows(label: int, reading: Reading) -> np.ndarray:
        if optimizer.n_steps:
            return reading.worst_windows(with_evidence(label).window_logits(reading))
        by_word = (
            with_evidence(label).word_vectors(reading)[::EMBEDDING_WIDTH].sum(axis=0)
        )
        return reading.worst_windows(by_word[reading.windows].max(axis=0))

    def gradients(label: int, worst: list[np.ndarray]) -> gru.Parameters:
        chances = [
            len(texts) * (own == label) / len(by_label[label]) for own, texts in groups
        ]
        group = random.choice(len(groups), p=chances)
        chosen = random.choice(worst[group], WINDOWS_PER_STEP[label])
        if not label:
            # Every window of a clean text is clean, not only its worst.
            chosen[: len(chosen) // 2] = random.integers(
                readings[group].windows.shape[1], size=len(chosen) // 2
            )
        return _propagate(with_evidence(label), readings[group].only(chosen), label)

    for _ in range(SEARCHES):
        worst = [
            worst_windows(label, reading)
            for (label, _), reading in zip(groups, readings)
        ]
        for _ in range(STEPS_PER_SEARCH):
            parts = [
                gradients(label, worst) for label in (0, 1) if len(by_label[label])
            ]
            optimizer.step(
                {name: sum(part[name] for part in parts) for name in model.network}
            )
        optimizer.rate /= 3
    return with_evidence(2)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, bound: SampleBound = TRAINING_SAMPLE
) -> ToxicityModel:
    """Train on a sample of the ``doc_id, text`` rows that ``doc_id, toxic`` marks with 0 or 1."""
    marked = labels.select("doc_id", col("toxic").cast("int").alias("label")).filter(
        col("label").isin(0, 1)
    )
    present = marked.join(docs.select("doc_id"), "doc_id", "left_semi")
    return train(labelled_sample(docs.select("doc_id", "text"), present, bound))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``, from 0 to 1, for every row of ``doc_id, text``, without a shuffle.

    A null or empty text is scored as one window without words. The vocabulary's size bounds the broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: pa.Array) -> pa.Array:
        scorer = ToxicityModel(**shared.value)
        return pa.array(
            np.concatenate([scorer.score(texts[some]) for some in text_slices(texts)])
        )

    return docs.select("doc_id", arrow_udf(score, "double")("text").alias("score"))
