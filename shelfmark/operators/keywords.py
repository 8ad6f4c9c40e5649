"""TF-IDF keywords per book, term trends per year and vocabulary coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from shelfmark.functions import headers
from shelfmark.functions.cleaning import tokenize_body
from shelfmark.functions.columns import quantize_score, total
from shelfmark.operators.tfidf import (
    TfidfModel,
    drop_stop_terms,
    tokenize,
    with_term_key,
)
from shelfmark.plans.ranking import top_k_per_group

COVERAGE_SIZES = (1_024, 4_096, 16_384, 65_536, 262_144)


def book_keywords(model: TfidfModel, books: DataFrame, k: int = 10) -> DataFrame:
    """Return ``file_name, rank, term, weight`` for the ``k`` highest-weighted terms of each book."""
    weights = model.weigh(tokenize(books))
    top_terms = top_k_per_group(
        weights, ["file_name"], [quantize_score("weight").desc(), "term"], k
    )
    return top_terms.select("file_name", "rank", "term", "weight")


def term_trends_by_year(model: TfidfModel, books: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms by ``total_weight`` per release year, with their book counts in ``n_books``."""
    books_with_year = books.withColumn("release_year", headers.release_year("text"))
    # Multiply once per group for a deterministic result; a floating-point sum of weights depends on row order.
    totals = (
        model.weigh(tokenize(books_with_year, "release_year"))
        .groupBy("release_year", "term")
        .agg(
            (F.sum("tf") * F.max("idf")).alias("total_weight"),
            count("*").alias("n_books"),
        )
    )
    top_terms = top_k_per_group(
        totals, ["release_year"], [quantize_score("total_weight").desc(), "term"], k
    )
    return top_terms.select("release_year", "rank", "term", "total_weight", "n_books")


def vocabulary_coverage(
    books: DataFrame, stop_words: DataFrame, sizes: Sequence[int] = COVERAGE_SIZES
) -> DataFrame:
    """Count in-vocabulary and out-of-vocabulary occurrences and fully covered books for each vocabulary size.

    Smaller vocabularies are prefixes of the largest, so one fit and one additional pass cover all sizes.
    """
    model = TfidfModel.fit(books, stop_words, max(sizes)).numbered()
    occurrences = drop_stop_terms(
        books.select("file_name", explode(tokenize_body()).alias("term")), stop_words
    )
    term_index = coalesce("term_id", lit(max(sizes)))
    per_book = (
        with_term_key(occurrences)
        .join(model.lookup(model.terms), "term_key", "left")
        .groupBy("file_name")
        .agg(
            count("*").alias("length"),
            *(count_if(term_index < size).alias(f"kept_{size}") for size in sizes),
        )
    )

    def build_coverage_stats(size: int) -> Column:
        n_covered = col(f"kept_{size}")
        return struct(
            lit(size).alias("vocab_size"),
            lit(min(size, model.n_terms)).cast("bigint").alias("n_terms"),
            total(n_covered).alias("kept_occurrences"),
            total(col("length") - n_covered).alias("lost_occurrences"),
            count_if(n_covered == col("length")).alias("n_books_whole"),
        )

    return per_book.agg(array(*map(build_coverage_stats, sizes)).alias("sizes")).select(
        inline("sizes")
    )
