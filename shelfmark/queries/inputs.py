"""Input readers and model-fitting helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.similarity import DEFAULT_TARGET, require_book
from shelfmark.operators.tfidf import TfidfModel
from shelfmark.sources.tables import read_table


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``book_files``, distributed across partitions for full-text processing."""
    return read_table(spark, data_dir, "book_files", spread=True)


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's ``stop_words`` table."""
    return read_table(spark, data_dir, "stop_words")


def fit_corpus_model(
    spark: SparkSession, data_dir: str
) -> tuple[TfidfModel, DataFrame]:
    """Fit a TF-IDF model on the corpus and return ``(model, books)``."""
    books = read_corpus(spark, data_dir)
    return TfidfModel.fit(books, load_stop_words(spark, data_dir)), books


def fit_model_for_target(
    spark: SparkSession, data_dir: str
) -> tuple[TfidfModel, DataFrame]:
    """Fit the corpus model and return ``(model, books)``, failing fast if the target book is missing."""
    require_book(read_table(spark, data_dir, "book_files"), DEFAULT_TARGET)
    return fit_corpus_model(spark, data_dir)
