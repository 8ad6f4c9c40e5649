"""Approximate aggregations using fixed-size, mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    size,
    spark_partition_id,
    transform,
    xxhash64,
)

from shelfmark.functions import headers
from shelfmark.functions.cleaning import tokenize_body
from shelfmark.functions.columns import total
from shelfmark.functions.words import WordRule, words
from shelfmark.operators.similarity import (
    DEFAULT_TARGET,
    candidate_books,
    require_book,
    score_against_vector,
    with_unit_weights,
)
from shelfmark.operators.tfidf import TfidfModel, idf, remove_stop_words, tokenize
from shelfmark.plans.scratch import materialize

MERGE_TASKS = 256


def approx_distinct_words(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return exact ``n_words`` and approximate distinct words per file, plus an overall row with a null name.

    The per-file HyperLogLog sketches are merged for the overall row. 14 bits give a standard error of 0.8%.
    """
    occurrences = lines.select("file_name", explode_outer(words("line")).alias("word"))
    per_file = occurrences.groupBy("file_name").agg(
        count("word").alias("n_words"),
        hll_sketch_agg("word", precision_bits).alias("sketch"),
    )
    overall = per_file.agg(
        lit(None).cast("string"), total("n_words"), hll_union_agg("sketch")
    )
    return per_file.union(overall).select(
        "file_name", "n_words", hll_sketch_estimate("sketch").alias("approx_distinct")
    )


def approx_frequent_words(
    lines: DataFrame,
    inverse_support: int = 1000,
    rule: WordRule = WordRule.LETTERS_LOWER,
) -> DataFrame:
    """Return ``word, approx_count, total_words`` for words with relative frequency at least ``1 / inverse_support``.

    The count error is at most a fifth of that threshold, and no word below half the threshold is reported.
    """
    # A frequent-items sketch with n counters has an error of at most 3.5 / n of all occurrences.
    n_counters = 20 * inverse_support
    occurrences = lines.select(
        (spark_partition_id() % MERGE_TASKS).alias("lane"),
        words("line", rule).alias("words"),
    ).select("lane", explode_outer("words").alias("word"))
    # Aggregate in two stages so the final task does not receive a sketch from every input split.
    partial_sketches = occurrences.groupBy("lane").agg(
        expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch"),
        count("word").alias("n_words"),
    )
    # Group by a constant so empty input yields no rows; a global combine would fail on it.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        total("n_words").alias("total_words"),
    )
    top_words = inline(
        expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")
    ).alias("word", "approx_count")
    is_frequent = col("approx_count") >= col("total_words") * 0.75 / inverse_support
    return merged.select(top_words, "total_words").filter(
        col("word").isNotNull() & is_frequent
    )


def approx_length_quantiles(
    books: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of book token counts per language, with a rank error of at most ``1 / accuracy``."""
    lengths = books.select(
        headers.language("text").alias("language"),
        size(tokenize_body()).alias("length"),
    )
    quantiles = percentile_approx(
        col("length").cast("bigint"), [p / 100 for p in percentiles], accuracy
    )
    summary = lengths.groupBy("language").agg(
        count("*").alias("n_books"), quantiles.alias("approx_length")
    )
    percentile_rows = inline(
        arrays_zip(lit(list(percentiles)).alias("percent"), "approx_length")
    )
    return summary.select("language", "n_books", percentile_rows).select(
        "language", "percent", "n_books", "approx_length"
    )


def hashed_book_similarity(
    books: DataFrame,
    stop_words: DataFrame,
    target: str = DEFAULT_TARGET,
    n_buckets: int = 2**20,
) -> DataFrame:
    """Return ``target_file, other_file, approx_cosine`` using feature hashing instead of a vocabulary.

    Terms are never shuffled or stored, and the document frequency table has at most ``n_buckets`` rows
    regardless of the number of terms. Hash collisions are the only source of error.
    """
    require_book(books, target)
    buckets = transform("tokens", lambda token: pmod(xxhash64(token), lit(n_buckets)))
    hashed = remove_stop_words(tokenize(books), stop_words).withColumn(
        "tokens", buckets
    )

    n_books = books.count()
    doc_frequencies = (
        hashed.select(explode(array_distinct("tokens")).alias("term"))
        .groupBy("term")
        .count()
    )
    model = TfidfModel.of(
        materialize(doc_frequencies.select("term", idf("count", n_books).alias("idf"))),
        n_books,
    )

    target_weights = with_unit_weights(
        model.weigh(hashed.filter(col("file_name") == target)), "file_name"
    )
    scores = score_against_vector(
        model,
        candidate_books(hashed, target),
        target_weights.select("term", "unit_weight"),
    )
    return scores.select(
        lit(target).alias("target_file"),
        col("file_name").alias("other_file"),
        col("cosine_sim").alias("approx_cosine"),
    )
