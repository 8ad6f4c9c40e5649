"""Find the books most similar to a target, and fit a reusable TF-IDF model to apply to new books."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs.report import log, report_table
from shelfmark.operators import similarity
from shelfmark.operators.deliveries import is_put
from shelfmark.operators.tfidf import VOCABULARY_SIZE, TfidfModel, tokenize
from shelfmark.plans.scratch import materialize
from shelfmark.sources.inputs import load_books

BOOK_FILE_GLOB = "*.txt"


def run_similarity(
    spark: SparkSession,
    input_path: str,
    stop_words: DataFrame,
    target: str = similarity.DEFAULT_TARGET,
    k: int = 5,
    page_size: int | None = None,
) -> DataFrame:
    """Return the ``k`` books most similar to the target, and log them along with the total book count.

    If ``page_size`` is set, return the top ``k`` within each page of candidates instead.
    """
    books = load_books(spark, input_path, BOOK_FILE_GLOB, skip_empty=True)
    target = similarity.require_book(books, target)
    model = TfidfModel.fit(books, stop_words)
    log.info("Books loaded: %d", model.n_books)

    if page_size is None:
        similar_books = materialize(
            similarity.top_similar_books(model, books, target, k)
        )
    else:
        similar_books = materialize(
            similarity.top_similar_per_page(model, books, target, page_size, k)
        )
    global_top_k = similar_books.orderBy(*similarity.similarity_sort_order()).limit(k)
    report_table(
        f"Books most like {target}", global_top_k.select("other_file", "cosine_sim")
    )
    return similar_books


def fit_model(
    books: DataFrame,
    stop_words: DataFrame,
    model_dir: str,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> None:
    """Fit the vocabulary and IDF weights and save them to a new directory."""
    model = TfidfModel.fit(books, stop_words, vocabulary_size)
    model.save(model_dir)
    log.info(
        "Saved a model of %d terms, fitted on %d books, to %s",
        model.n_terms,
        model.n_books,
        model_dir,
    )


def compute_book_weights(books: DataFrame, model_dir: str) -> DataFrame:
    """Compute ``file_name, term, weight`` with a saved model. Out-of-vocabulary terms are dropped."""
    model = TfidfModel.load(books.sparkSession, model_dir)
    return model.weigh(tokenize(books)).select("file_name", "term", "weight")


def compute_delivery_weights(deliveries: DataFrame, model_dir: str) -> DataFrame:
    """Compute ``delivery_id, term, weight`` with a saved model for each put, deduplicated by ``delivery_id``."""
    model = TfidfModel.load(deliveries.sparkSession, model_dir)
    puts = deliveries.filter(is_put()).dropDuplicates(["delivery_id"])
    return model.weigh(tokenize(puts, "delivery_id")).select(
        "delivery_id", "term", "weight"
    )
