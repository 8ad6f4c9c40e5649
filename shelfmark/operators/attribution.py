"""Authorship attribution based on term usage.

An author's *markers* are terms that recur in their books and are much rarer in other authors' books. The
model is a distributed table of markers, so it scales with the number of authors and is never collected.
Stop words are kept because they are a signal of writing style.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    nullif,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfmark.functions import headers
from shelfmark.functions.columns import total
from shelfmark.functions.sparse import best_scores
from shelfmark.operators.similarity import similarity_sort_order
from shelfmark.operators.tfidf import count_terms, norm, tokenize, with_term_key
from shelfmark.operators.vector_blocks import STORED_BLOCK_SIZE, VECTOR_OVERHEAD
from shelfmark.plans.block_pairs import map_block_pairs, store_blocks
from shelfmark.plans.joins import broadcast_if_small, skew_safe_join
from shelfmark.plans.ranking import top_k_per_group, with_position
from shelfmark.plans.scratch import materialize, release

# Minimum ratio of a marker's frequency in its author's books to its frequency in all other books.
LEAST_LIFT = 2


def train_test_split(books: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Assign eligible books to splits and return ``file_name, author, role``.

    Books without an author get the role ``unnamed``. For authors with at least N = ``hold_out_every``
    books, every Nth book in file name order is ``held_out`` and the rest are ``training``.
    """
    authors = materialize(
        books.select(
            "file_name", nullif(headers.author("text"), lit("")).alias("author")
        )
    )
    # Number rows globally and subtract each author's first position to avoid skew from prolific authors.
    numbered = materialize(
        with_position(authors.dropna(subset="author"), ["author", "file_name"])
    )
    eligible_authors = (
        numbered.groupBy("author")
        .agg(F.min("position").alias("first_position"), count("*").alias("n_books"))
        .filter(col("n_books") >= hold_out_every)
    )
    row_number = col("position") - col("first_position") + 1
    role = when(row_number % hold_out_every == 0, "held_out").otherwise("training")
    labelled = skew_safe_join(numbered, eligible_authors, "author").select(
        "file_name", "author", role.alias("role")
    )
    return labelled.unionByName(
        authors.filter(col("author").isNull()).withColumn("role", lit("unnamed"))
    )


def fit_marker_weights(training: DataFrame) -> DataFrame:
    """Fit ``term, author, weight`` markers on books with ``author, text``. Weights are L2-normalized per author.

    A marker's weight is its contribution to the divergence between the author's books and the rest,
    scaled down as other authors' share of its uses grows.
    """
    authors = materialize(
        training.groupBy("author").agg(count("*").alias("author_books"))
    )
    n_books = authors.agg(F.sum("author_books")).first()[0]
    author_terms = materialize(
        tokenize(training, "author")
        .select("author", explode(array_distinct("tokens")).alias("term"))
        .groupBy("author", "term")
        .agg(count("*").alias("uses"))
    )
    terms = materialize(
        author_terms.groupBy("term")
        .agg(F.sum("uses").alias("all_uses"))
        .filter(col("all_uses") > 1)
    )

    # Subtract one use so that a term must recur, and apply add-one smoothing to the other authors' rate.
    author_rate = (col("uses") - 1) / col("author_books")
    background_rate = (col("all_uses") - col("uses") + 1) / (
        lit(n_books) - col("author_books") + 1
    )
    share = col("uses") / col("all_uses")
    markers = materialize(
        author_terms.filter(col("uses") > 1)
        .join(broadcast_if_small(terms), "term")
        .join(broadcast_if_small(authors), "author")
        .filter(author_rate >= LEAST_LIFT * background_rate)
        .select(
            "term",
            "author",
            (author_rate * log(author_rate / background_rate) * share**2).alias(
                "weight"
            ),
        )
    )
    norms = markers.groupBy("author").agg(norm().alias("length"))
    markers_with_norms = skew_safe_join(markers, norms, "author")
    return markers_with_norms.select(
        "term", "author", (col("weight") / col("length")).alias("weight")
    )


def _materialize_vectors(entries: DataFrame) -> DataFrame:
    """Aggregate (name, term key, weight) rows into materialized blocks of ``name, term_keys, weights``."""
    vectors = materialize(
        entries.toDF("name", "term_key", "weight")
        .repartition("name")
        .groupBy("name", "term_key")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("name")
        .agg(collect_list(struct("term_key", "weight")).alias("entries"))
        .select(
            "name",
            col("entries.term_key").alias("term_keys"),
            col("entries.weight").alias("weights"),
        )
    )
    n_blocks = (
        vectors.agg(total(size("term_keys") + VECTOR_OVERHEAD)).first()[0]
        // STORED_BLOCK_SIZE
        + 1
    )
    blocks = store_blocks(
        vectors.withColumn("block", pmod(xxhash64("name"), lit(n_blocks))), n_blocks
    )
    release(vectors)
    return blocks


def predict_authors(books: DataFrame, markers: DataFrame) -> DataFrame:
    """Return ``file_name, predicted_author`` for books whose body contains a term in the materialized ``markers``.

    Nearly every book shares a marker with nearly every author, so each task scores a block of books against
    a block of authors and emits only the top match per book.
    """
    book_terms = count_terms(tokenize(books)).select(
        "file_name", "term_key", 1 + log("tf")
    )
    author_terms = with_term_key(markers).select("author", "term_key", "weight")
    schema = "name string, other_name string, score double"
    scores = map_block_pairs(
        best_scores,
        schema,
        _materialize_vectors(book_terms),
        _materialize_vectors(author_terms),
    )
    top_matches = top_k_per_group(
        scores, ["name"], similarity_sort_order("other_name", "score"), 1
    )
    return top_matches.select(
        col("name").alias("file_name"), col("other_name").alias("predicted_author")
    )


def attribute_authors(books: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Return ``file_name, held_out, author, predicted_author`` for held-out books and books without an author.

    Books with no markers fall back to the author with the most training books.
    """
    splits = materialize(train_test_split(books, hold_out_every))
    training, to_predict = (
        splits.filter((col("role") == "training") == is_training)
        for is_training in (True, False)
    )
    markers = materialize(fit_marker_weights(books.join(training, "file_name")))
    predictions = predict_authors(
        books.join(to_predict, "file_name", "left_semi"), markers
    )

    fallback_author = (
        training.groupBy("author")
        .count()
        .orderBy(desc("count"), "author")
        .select("author")
        .limit(1)
    )
    return to_predict.join(predictions, "file_name", "left").select(
        "file_name",
        (col("role") == "held_out").alias("held_out"),
        "author",
        coalesce("predicted_author", fallback_author.scalar()).alias(
            "predicted_author"
        ),
    )


def held_out_accuracy(attributions: DataFrame) -> DataFrame:
    """Return one row of ``n_held_out, n_correct, accuracy``. Accuracy is null if no books were held out."""
    n_correct = count_if(col("author") == col("predicted_author"))
    return attributions.filter("held_out").agg(
        count("*").alias("n_held_out"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, count("*")).alias("accuracy"),
    )
