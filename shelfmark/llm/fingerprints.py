"""Document fingerprints as threshold-scaled sketches, in built-in expressions only.

A sketch keeps every shingle hash in the lowest fixed fraction of the hash range (FracMinHash; Irber and others,
2022). Unlike a sketch of fixed size it grows with its document, and all documents keep or drop a shingle alike.
So the share of a note's hashes that occur in a book's estimates how much of the note the book contains, and the
sketch of a collection is the union of its documents' sketches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfmark.functions.columns import let
from shelfmark.llm.lookup import salted_left_join
from shelfmark.llm.tables import WORD, null_to_empty

MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class Sketcher:
    """How sketches are made: one in ``scale`` shingles is kept. Only sketches made alike can be compared."""

    shingle_words: int = 5
    scale: int = 8

    def sketch(self, text: Column | str) -> Column:
        """The kept hashes of a text's lower-cased word shingles, sorted and distinct.

        A text shorter than a shingle is one shingle. If no hash is below the threshold the least is kept, so
        that short texts can still be told apart. Only a null or wordless text has an empty sketch.
        """

        def hash_shingle(words: Column, start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(F.slice(words, start, self.shingle_words)), 1
            )

        def hash_shingles(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
            )
            hashes = transform(starts, lambda start: hash_shingle(words, start))
            return when(size(words) > 0, hashes).otherwise(words)

        words = regexp_extract_all(lower(null_to_empty(text)), lit(WORD), 0)
        return self._keep(
            let(transform(words, lambda word: xxhash64(word)), hash_shingles)
        )

    def merge(self, one: Column | str, other: Column | str) -> Column:
        """The sketch of the shingles of two documents together."""
        return self._keep(concat(one, other))

    def merge_groups(self, sketches: DataFrame, *group: str) -> DataFrame:
        """The union of the ``sketch`` column within each group, as one row per ``hash``, since it has no bound."""
        return self._hashes(sketches, *group).distinct()

    def containment_in(self, sketches: DataFrame, collection: DataFrame) -> DataFrame:
        """``doc_id, containment``: the estimated share of each document that occurs in a merged collection.

        Rows with one id count as one document. A document with no hash below the threshold has no row.
        """
        known = collection.select("hash").distinct().withColumn("is_known", lit(True))
        found = salted_left_join(
            self._hashes(sketches, "doc_id"), known, "hash", spread_by="doc_id"
        )
        return found.groupBy("doc_id").agg(
            (count("is_known") / count("*")).alias("containment")
        )

    def _is_low(self, value: Column) -> Column:
        return value <= MAX_HASH // self.scale

    def _hashes(self, sketches: DataFrame, *columns: str) -> DataFrame:
        # With a plain explode, Catalyst would compute the sketch again to test whether it is empty.
        return sketches.select(*columns, explode_outer("sketch").alias("hash")).filter(
            self._is_low(col("hash"))
        )

    def _keep(self, hashes: Column) -> Column:
        def low_or_least(values: Column) -> Column:
            least = array_compact(array(array_min(values)))
            return array_union(
                F.filter(values, lambda value: self._is_low(value)), least
            )

        return sort_array(let(hashes, low_or_least))


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of one document's shingles that another holds. An empty sketch is only in an empty one."""
    share = try_divide(size(array_intersect(part, whole)), size(part))
    return coalesce(share, (size(whole) == 0).cast("double"))


def jaccard_similarity(one: Column | str, other: Column | str) -> Column:
    """The estimated Jaccard similarity of two documents' shingles; 1 for two empty sketches."""
    share = try_divide(size(array_intersect(one, other)), size(array_union(one, other)))
    return coalesce(share, lit(1.0))


def sketch_to_hex(sketch: Column | str) -> Column:
    """A sketch as its hashes in hexadecimal, joined by commas."""
    return lower(array_join(transform(sketch, lambda value: F.hex(value)), ","))


def sketch_documents(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """``doc_id, sketch`` for every row of ``doc_id, text``, repeated rows included, without a shuffle."""
    return docs.select("doc_id", sketcher.sketch("text").alias("sketch"))
