"""Maintain document frequencies incrementally as the corpus changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode

from shelfmark.functions.cleaning import tokenize_body
from shelfmark.operators import deliveries
from shelfmark.operators.deliveries import VERSION_COLUMNS, VERSION_SCHEMA
from shelfmark.operators.tfidf import drop_stop_terms, idf
from shelfmark.sources.storage import join_path
from shelfmark.sources.stored import StoredTable


def _with_terms(versions: DataFrame) -> DataFrame:
    return versions.select(
        *VERSION_COLUMNS, array_distinct(tokenize_body()).alias("terms")
    )


def _term_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    return deliveries.signed_changes(old, new).select(
        explode("terms").alias("term"), "change"
    )


class StoredFrequencies:
    """Persisted tables of each book's distinct terms and each term's document frequency.

    A batch tokenizes only the delivered texts; a replaced book's previous terms are looked up. Stop words are
    filtered at read time, so the list can change without a full recompute.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        book_schema = f"{VERSION_SCHEMA}, terms array<string>"
        self.books = StoredTable(
            spark, join_path(store_dir, "books"), book_schema, ["file_name"]
        )
        self.terms = StoredTable(
            spark,
            join_path(store_dir, "terms"),
            "term string, doc_freq bigint",
            ["term"],
        )

    def add_corpus(self, books: DataFrame) -> None:
        """Run the initial load from the existing books. Subsequent calls are no-ops."""
        self._merge("corpus", _with_terms(deliveries.books_to_versions(books)))

    def apply(self, batch_id: str, delivery_batch: DataFrame) -> None:
        """Merge a batch's upserts and deletes."""
        versions = _with_terms(deliveries.deliveries_to_versions(delivery_batch))
        self._merge(f"deliveries-{batch_id}", deliveries.latest_versions(versions))

    def read(self, stop_words: DataFrame, since: str) -> DataFrame:
        """Return the current ``term, doc_freq, idf``, with ``doc_freq_before`` from just before batch ``since``."""
        version = self.terms.find(f"deliveries-{since}")
        if version is None:
            raise ValueError(f"Batch {since!r} has not been applied")
        previous_freqs = self.terms.read(before=version).withColumnRenamed(
            "doc_freq", "doc_freq_before"
        )
        joined = previous_freqs.join(self.terms.read(), "term", "right").fillna(0)
        filtered = drop_stop_terms(
            joined.filter(col("doc_freq_before") + col("doc_freq") > 0), stop_words
        )
        return filtered.withColumn(
            "idf", idf("doc_freq", deliveries.drop_deleted(self.books.read()).count())
        )

    def _merge(self, batch_id: str, versions: DataFrame) -> None:
        self.books.merge(batch_id, versions, deliveries.superseding_versions)
        self.terms.follow(self.books, "doc_freq", _term_changes)
