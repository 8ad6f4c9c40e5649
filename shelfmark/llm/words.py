"""Tokenize a batch of texts and hash its words and character n-grams into classifier features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.llm.batches import lengths_to_offsets

# Translation table that maps non-alphanumeric ASCII bytes to spaces and leaves all other bytes unchanged.
_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Fibonacci hashing constant: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash64(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each uint64 key."""
    keys = keys * _MULTIPLIER
    keys ^= keys >> np.uint64(32)
    keys *= _MULTIPLIER
    return keys


class Words:
    """Lowercased, dictionary-encoded words for a batch of texts. A null or wordless text has one word, ``""``.

    ``sequence`` holds the vocabulary index of each word in order, and ``text_offsets`` marks where each text
    starts in it. Features are computed once per distinct word, padded with a space on each side.
    """

    def __init__(self, texts: pa.Array):
        lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
        _, offsets, data = lowered.buffers()
        data = pa.py_buffer(data.to_pybytes().translate(_SEPARATORS))
        normalized = pa.LargeStringArray.from_buffers(
            len(lowered), offsets, data, offset=lowered.offset
        )
        tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(normalized))
        encoded = tokens.flatten().dictionary_encode()
        self.sequence = encoded.indices.to_numpy().astype(np.intp)
        self.text_offsets = tokens.offsets.to_numpy().astype(np.intp)

        space, separator = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
        padded = pc.binary_join_element_wise(
            space, encoded.dictionary, space, separator
        )
        vocab_text = (
            padded.buffers()[2][: pc.sum(pc.binary_length(padded)).as_py()]
            .to_pybytes()
            .decode()
        )
        self._characters = np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32)
        self.lengths = pc.utf8_length(padded).to_numpy()
        self.word_offsets = lengths_to_offsets(self.lengths)
        self._remaining = np.repeat(
            self.word_offsets[1:].astype(np.uint32), self.lengths
        )
        self._remaining -= np.arange(len(self._characters), dtype=np.uint32)

    def word_keys(self) -> np.ndarray:
        """Return a hash of each distinct word."""
        char_keys = self._remaining.astype(np.uint64)
        char_keys <<= np.uint64(21)
        char_keys |= self._characters
        return np.add.reduceat(hash64(char_keys), self.word_offsets[:-1])

    def ngram_keys(self, orders: range) -> Iterator[np.ndarray]:
        """For each order, yield hashes of the n-grams starting at each character, truncated at word boundaries."""
        keys = np.zeros(len(self._characters), np.uint64)
        for shift in range(orders[-1]):
            shifted_chars = self._characters[shift:]
            keys[: len(shifted_chars)] += shifted_chars * (
                self._remaining[: len(shifted_chars)] > shift
            )
            keys *= _MULTIPLIER
            if shift + 1 in orders:
                yield keys.copy()
