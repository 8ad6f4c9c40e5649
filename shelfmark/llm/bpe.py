"""Byte-pair encoding and decoding of full documents, using tree concatenation for long ones.

A long text is split recursively at its midpoint, so splitting does not rely on whitespace. The leaf chunks are
shuffled, encoded in parallel and merged pairwise up the tree. Each merge re-encodes a window around the boundary,
doubling it until its tokens exactly match those on both sides, and replaces only the tokens in between.
The resulting ids are identical to those the tokenizers library produces for the unsplit text.
"""

import os
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    octet_length,
    posexplode,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from shelfmark.llm.batches import (
    lengths_to_offsets,
    slices_by_size,
    split_batches,
    text_slices,
)
from shelfmark.llm.tables import digest, null_to_empty

LEAF_CHARS = 32_768
# Initial window size in characters per side of a chunk boundary, and the number of tokens that must match per side.
INITIAL_WINDOW_SIZE = 128
MIN_MATCHING_TOKENS = 4
MAX_CACHE_BYTES = 24 * 1024 * 1024


class Codec:
    """Per-worker tokenizer for Arrow arrays without nulls. Does not truncate, pad or add special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        n_ids = max(self.tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            [self.tokenizer.id_to_token(i) for i in range(n_ids)], pa.string()
        )
        # A tokenizer that marks word endings and drops whitespace encodes each word independently of its context.
        end_of_word_suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self._goes_by_words = bool(end_of_word_suffix) and self.encode_afresh(
            [" \t\n\v\f\r"]
        ) == [[]]
        self._forget_words()

    def encode_afresh(self, texts: list[str]) -> list[list[int]]:
        """Encode a small batch of texts directly with the tokenizer, bypassing the word cache."""
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to token ids. If the tokenizer allows it, each distinct word is encoded only once."""
        if not self._goes_by_words:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        word_ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(word_lists.offsets), word_ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        ]
        if self.tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, tokens.drop_null()), " "
            )
        known_ids = pa.ListArray.from_arrays(offsets, flat_ids[is_known]).to_pylist()
        return pa.array(
            self.tokenizer.decode_batch(known_ids, skip_special_tokens=False),
            pa.string(),
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [
            self.encode_afresh(texts[rows].to_pylist())
            for rows in text_slices(texts, LEAF_CHARS)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _forget_words(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > MAX_CACHE_BYTES:
            self._forget_words()
        # Build the hash table on the input words (the smaller side) and probe it with the cached words.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_each(new_words)]
        )
        return self._word_ids.take(cache_indices)


def _get_worker_codec(broadcast: Broadcast) -> Codec:
    """Return the codec for a broadcast definition, built once per worker and cached for the broadcast's lifetime."""
    if "codec" not in broadcast.value:
        # A task has one core, and each additional tokenizers thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        broadcast.value["codec"] = Codec(broadcast.value["definition"])
    return broadcast.value["codec"]


class EncodedChunk(NamedTuple):
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def _find_safe_boundary(text: str, position: int, step: int) -> int:
    """Scan by ``step`` to the nearest position not splitting a combining sequence, which normalisation may reorder."""
    position = min(max(position, 0), len(text))
    while 0 < position < len(text) and unicodedata.category(text[position]).startswith(
        "M"
    ):
        position += step
    return position


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text into chunks of at most ``leaf_chars``, unless that would split a combining sequence."""
    if len(text) <= leaf_chars or (
        middle := _find_safe_boundary(text, len(text) // 2, 1)
    ) == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _merge_chunks(
    left: EncodedChunk, right: EncodedChunk, codec: Codec
) -> EncodedChunk:
    """Merge two adjacent chunks. At worst the window grows to cover both, so the loop always terminates."""
    window_size = INITIAL_WINDOW_SIZE
    while True:
        tail = left.text[
            _find_safe_boundary(left.text, len(left.text) - window_size, -1) :
        ]
        head = right.text[: _find_safe_boundary(right.text, window_size, 1)]
        # Each half of the window shares one end with the window and one with its chunk, which aligns their tokens.
        tail_ids, head_ids, window_ids = codec.encode_afresh([tail, head, tail + head])
        prefix_len = _common_prefix_length(window_ids, tail_ids)
        suffix_len = _common_prefix_length(
            window_ids[prefix_len:][::-1], head_ids[::-1]
        )
        n_drop_left = len(tail_ids) - prefix_len
        n_drop_right = len(head_ids) - suffix_len

        left_matches = (
            _common_prefix_length(left.ids[::-1], tail_ids[::-1])
            >= n_drop_left + MIN_MATCHING_TOKENS
        )
        right_matches = (
            _common_prefix_length(right.ids, head_ids)
            >= n_drop_right + MIN_MATCHING_TOKENS
        )
        if (left_matches or tail == left.text) and (
            right_matches or head == right.text
        ):
            boundary_ids = np.array(
                window_ids[prefix_len : len(window_ids) - suffix_len], np.int32
            )
            ids = np.concatenate(
                [
                    left.ids[: len(left.ids) - n_drop_left],
                    boundary_ids,
                    right.ids[n_drop_right:],
                ]
            )
            return EncodedChunk(left.text + right.text, ids)
        window_size *= 2


def concatenate(chunks: Sequence[EncodedChunk], codec: Codec) -> EncodedChunk:
    """Merge consecutive chunks pairwise in a balanced tree."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    return _merge_chunks(
        concatenate(chunks[:middle], codec), concatenate(chunks[middle:], codec), codec
    )


def _leaf_rows(docs: DataFrame, leaf_chars: int) -> DataFrame:
    """Return ``doc_id, text_key, nth, text, copies`` per leaf, shuffled across the cluster with duplicates counted."""

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            leaves = [
                split_into_leaves(text, leaf_chars)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "leaves", pa.array(leaves, pa.list_(pa.string()))
            )

    keyed = docs.withColumn("text_key", digest(col("text")))
    chunked = keyed.mapInArrow(
        split_documents, f"{keyed.drop('text').schema.toDDL()}, leaves array<string>"
    )
    exploded = chunked.select(
        "doc_id", "text_key", posexplode("leaves").alias("nth", "text")
    )
    return exploded.groupBy(*exploded.columns).agg(count("*").alias("copies"))


class BytePairEncoding:
    """Spark wrapper for the tokenizers library. The tokenizer's JSON file only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
        )

    def encode(
        self, docs: DataFrame, leaf_chars: int = LEAF_CHARS, decode_again: bool = False
    ) -> DataFrame:
        """Encode each ``doc_id, text`` row to ``doc_id, ids``, preserving duplicates. Null text yields an empty array.

        If ``decode_again`` is set, the same pass adds a ``decoded`` column matching the output of :meth:`decode`.
        """
        broadcast = self._shared
        texts = docs.select("doc_id", null_to_empty("text").alias("text"))
        is_long = octet_length("text") > leaf_chars
        schema = (
            f"{texts.select('doc_id').schema.toDDL()}, ids array<int>"
            + ", decoded string" * decode_again
        )

        def build_columns(
            codec: Codec, doc_ids: pa.Array, ids: pa.Array
        ) -> dict[str, pa.Array]:
            return {"doc_id": doc_ids, "ids": ids} | (
                {"decoded": codec.decode(ids)} if decode_again else {}
            )

        def encode_short_texts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = _get_worker_codec(broadcast)
            for batch in split_batches(batches, "text"):
                yield pa.record_batch(
                    build_columns(codec, batch["doc_id"], codec.encode(batch["text"]))
                )

        def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = _get_worker_codec(broadcast)
            for doc in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                chunks = [
                    EncodedChunk(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
                    for leaf in doc["leaves"][0]
                ]
                ids = pa.array([concatenate(chunks, codec).ids], pa.list_(pa.int32()))
                yield from repeat(
                    pa.record_batch(build_columns(codec, doc["doc_id"], ids)),
                    doc["copies"][0].as_py(),
                )

        encoded_leaves = self._with_ids(_leaf_rows(texts.filter(is_long), leaf_chars))
        sorted_leaves = sort_array(collect_list(struct("nth", "text", "ids"))).alias(
            "leaves"
        )
        grouped = encoded_leaves.groupBy("doc_id", "text_key", "copies").agg(
            sorted_leaves
        )
        return (
            texts.filter(~is_long)
            .mapInArrow(encode_short_texts, schema)
            .union(grouped.mapInArrow(merge_leaves, schema))
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each ``doc_id, ids`` row to ``doc_id, text``, skipping null and out-of-vocabulary ids."""
        broadcast = self._shared

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = _get_worker_codec(broadcast)
            for batch in batches:
                for rows in slices_by_size(
                    4 * pc.list_value_length(batch["ids"]).to_numpy().astype(np.int64)
                ):
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows],
                            "text": codec.decode(batch["ids"][rows]),
                        }
                    )

        id_lists = encoded.select("doc_id", coalesce("ids", array()).alias("ids"))
        return id_lists.mapInArrow(
            decode_batches, f"{id_lists.select('doc_id').schema.toDDL()}, text string"
        )

    def _with_ids(self, df: DataFrame) -> DataFrame:
        broadcast = self._shared

        def encode_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = _get_worker_codec(broadcast)
            for batch in split_batches(batches, "text"):
                yield batch.append_column("ids", codec.encode(batch["text"]))

        return df.mapInArrow(encode_leaves, f"{df.schema.toDDL()}, ids array<int>")
