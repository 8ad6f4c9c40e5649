"""Cosine similarity between the corpus and a few query vectors: a target book, requested books or phrases.

Each operator scans the corpus once and shuffles only per-book sums, never terms. For all-pairs
similarity, see :mod:`shelfmark.operators.related_books`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from shelfmark.functions.cleaning import tokens
from shelfmark.functions.columns import array_literal, quantize_score
from shelfmark.operators.tfidf import (
    TfidfModel,
    count_terms,
    key_columns,
    norm,
    tokenize,
    with_term_key,
)
from shelfmark.plans.joins import broadcast_if_small
from shelfmark.plans.ranking import top_k, top_k_per_group, with_position
from shelfmark.plans.scratch import materialize

DEFAULT_TARGET = "10.txt"
PAGE_SIZE = 100


class MissingBookError(ValueError):
    """Raised when the corpus has no book with the given name."""


class ValidatedBookName(str):
    """A name that :func:`require_book` has already found in the corpus."""


def require_book(books: DataFrame, name: str) -> ValidatedBookName:
    """Validate that a book has this exact name, or raise with example names. Books without terms are accepted."""
    if (
        not isinstance(name, ValidatedBookName)
        and books.filter(col("file_name") == name).isEmpty()
    ):
        examples = [
            row.file_name
            for row in books.select("file_name").orderBy("file_name").take(10)
        ]
        raise MissingBookError(
            f"Target book {name!r} is not in the corpus, whose first names are {examples}"
        )
    return ValidatedBookName(name)


def similarity_sort_order(
    tiebreaker: str = "other_file", score: str = "cosine_sim"
) -> list[Column]:
    """Return the sort order for similarity rankings: score to six decimals descending, then ``tiebreaker``."""
    return [quantize_score(score).desc(), asc(tiebreaker)]


def cosine(dot: Column, vector_norm: Column) -> Column:
    """Convert a dot product with a unit vector to a cosine similarity in [0, 1]; 0 if either vector is zero."""
    return least(coalesce(try_divide(dot, vector_norm), lit(0.0)), lit(1.0))


def with_unit_weights(weights: DataFrame, key: str) -> DataFrame:
    """Add ``unit_weight`` by L2-normalising each key's vector. Zero-weight rows are dropped."""
    vector_norm = sqrt(
        F.sum(col("weight") * col("weight")).over(Window.partitionBy(key))
    )
    return weights.filter(col("weight") > 0).withColumn(
        "unit_weight", col("weight") / vector_norm
    )


def target_vector(
    model: TfidfModel, books: DataFrame, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the target book's TF-IDF term weights."""
    return model.weigh(
        tokenize(books.filter(col("file_name") == require_book(books, target)))
    )


def unit_target_vector(
    model: TfidfModel, books: DataFrame, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the target book's ``term, unit_weight`` for use with :func:`score_against_vector`."""
    return with_unit_weights(target_vector(model, books, target), "file_name").select(
        "term", "unit_weight"
    )


def join_vector_weights(
    model: TfidfModel, tokenized: DataFrame, unit_vector: DataFrame
) -> DataFrame:
    """Return one row per text and term with its ``weight`` and the vector's ``unit_weight``, each null if unmatched."""
    return (
        count_terms(tokenized, keep_empty=True)
        .join(model.lookup(model.terms), "term_key", "left")
        .join(model.lookup(unit_vector), "term_key", "left")
        .withColumn("weight", col("tf") * col("idf"))
    )


def score_against_vector(
    model: TfidfModel, tokenized: DataFrame, unit_vector: DataFrame
) -> DataFrame:
    """Return each text's key columns and its ``cosine_sim`` to ``unit_vector``."""
    by_text = join_vector_weights(model, tokenized, unit_vector).groupBy(
        *key_columns(tokenized)
    )
    return by_text.agg(
        cosine(F.sum(col("weight") * col("unit_weight")), norm()).alias("cosine_sim")
    )


def candidate_books(books: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Return all books except the target. Duplicates of it under other names are kept."""
    return books.filter(col("file_name") != target)


def candidate_pages(
    books: DataFrame, target: str = DEFAULT_TARGET, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the candidates in name order, returning ``file_name, position, page`` with zero-based pages."""
    if page_size < 1:
        raise ValueError(f"The page size must be positive: {page_size}")
    numbered = with_position(
        candidate_books(books, target).select("file_name"), ["file_name"]
    )
    return numbered.withColumn("page", floor(col("position") / page_size))


def candidate_page(
    books: DataFrame,
    page: int,
    target: str = DEFAULT_TARGET,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the ``file_name`` of each candidate on the given page."""
    return (
        candidate_pages(books, target, page_size)
        .filter(col("page") == page)
        .select("file_name")
    )


def book_similarity(
    model: TfidfModel, books: DataFrame, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return ``target_file, other_file, cosine_sim`` for every book except the target."""
    candidates = tokenize(candidate_books(books, target))
    return score_against_vector(
        model, candidates, unit_target_vector(model, books, target)
    ).select(
        lit(target).alias("target_file"),
        col("file_name").alias("other_file"),
        "cosine_sim",
    )


def top_similar_books(
    model: TfidfModel, books: DataFrame, target: str = DEFAULT_TARGET, k: int = 5
) -> DataFrame:
    """Return the ``k`` books most similar to the target, with their ``rank``."""
    return top_k(book_similarity(model, books, target), similarity_sort_order(), k)


def top_similar_per_page(
    model: TfidfModel,
    books: DataFrame,
    target: str = DEFAULT_TARGET,
    page_size: int = PAGE_SIZE,
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` books most similar to the target within each page of candidates."""
    pages = candidate_pages(books, target, page_size).withColumnRenamed(
        "file_name", "other_file"
    )
    scores = book_similarity(model, books, target).join(pages, "other_file")
    top_matches = top_k_per_group(scores, ["page"], similarity_sort_order(), k)
    return top_matches.select("page", "target_file", "other_file", "cosine_sim", "rank")


def explain_similar_books(
    model: TfidfModel,
    books: DataFrame,
    target: str = DEFAULT_TARGET,
    k: int = 5,
    n_terms: int = 10,
) -> DataFrame:
    """Return the top shared terms by score ``contribution`` for the ``k`` books most similar to the target."""
    related = book_similarity(model, books, target).filter(col("cosine_sim") > 0)
    top_files = [
        row.other_file for row in related.orderBy(*similarity_sort_order()).take(k)
    ]
    vectors = with_unit_weights(
        model.weigh(tokenize(books.filter(col("file_name").isin(top_files)))),
        "file_name",
    )
    target_weights = unit_target_vector(model, books, target).withColumnRenamed(
        "unit_weight", "target_weight"
    )
    shared_terms = (
        vectors.join(model.lookup(target_weights), ["term_key", "term"])
        .withColumn("contribution", col("unit_weight") * col("target_weight"))
        .withColumn(
            "cosine_sim",
            least(
                F.sum("contribution").over(Window.partitionBy("file_name")), lit(1.0)
            ),
        )
    )
    top_terms = top_k_per_group(
        shared_terms,
        ["file_name"],
        similarity_sort_order("term", "contribution"),
        n_terms,
    )
    return top_terms.select(
        col("file_name").alias("other_file"), "cosine_sim", "term", "contribution"
    )


def score_search_queries(
    model: TfidfModel, books: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return ``probe, file_name, cosine_sim`` for every book that shares a weighted term with a query.

    ``queries`` must have a non-null key column, ``probe``, and a ``tokens`` column.
    """
    query_terms = with_unit_weights(model.weigh(queries), "probe").select(
        "term", "idf", "probe", "unit_weight"
    )
    # Add a row with a null ``probe`` for every vocabulary term to compute the book norms in the same pass.
    term_lookup = model.terms.select("term", "idf").unionByName(
        materialize(query_terms), allowMissingColumns=True
    )
    weight = col("tf") * col("idf")
    dot_products = (
        count_terms(tokenize(books))
        .join(broadcast_if_small(with_term_key(term_lookup).drop("term")), "term_key")
        .groupBy("file_name", "probe")
        .agg(F.sum(weight * coalesce("unit_weight", weight)).alias("dot"))
    )
    squared_norm = F.max(when(col("probe").isNull(), col("dot"))).over(
        Window.partitionBy("file_name")
    )
    scores = dot_products.select(
        "probe", "file_name", cosine(col("dot"), sqrt(squared_norm)).alias("cosine_sim")
    )
    return scores.filter(col("probe").isNotNull())


def phrase_search(
    model: TfidfModel, books: DataFrame, phrases: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` books for each ``phrase_id, phrase``. Phrases with no vocabulary terms return no rows."""
    queries = phrases.select(
        col("phrase_id").alias("probe"), tokens("phrase").alias("tokens")
    )
    matches = score_search_queries(model, books, queries).filter(
        quantize_score("cosine_sim") > 0
    )
    top_matches = top_k_per_group(
        matches, ["probe"], similarity_sort_order("file_name"), k
    )
    return top_matches.select(
        col("probe").alias("phrase_id"), "rank", "file_name", "cosine_sim"
    )


def top_similar_per_request(
    model: TfidfModel, books: DataFrame, requests: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` books most similar to each request's ``target_file``, or one row of rank 0 if it is unknown.

    Targets are deduplicated, so each is scored only once.
    """
    target_files = requests.select(col("target_file").alias("probe")).distinct()
    targets = materialize(
        tokenize(
            books.withColumnRenamed("file_name", "probe").join(target_files, "probe"),
            "probe",
        )
    )

    # Books with no shared terms tie at 0 and sort by name, so the first k + 1 names suffice to pad short results.
    padding_files = [
        row.file_name
        for row in books.select("file_name").orderBy("file_name").take(k + 1)
    ]
    padding_rows = targets.select(
        "probe", explode(array_literal(padding_files, "string")), lit(0.0)
    )
    scores = (
        top_k_per_group(
            score_search_queries(model, books, targets),
            ["probe"],
            similarity_sort_order("file_name"),
            k + 1,
        )
        .drop("rank")
        .union(padding_rows)
        .filter(col("probe") != col("file_name"))
        .groupBy(
            col("probe").alias("target_file"), col("file_name").alias("other_file")
        )
        .agg(F.max("cosine_sim").alias("cosine_sim"))
    )
    top_matches = materialize(
        top_k_per_group(scores, ["target_file"], similarity_sort_order(), k)
    )
    matched = requests.join(top_matches, "target_file")
    unmatched = requests.join(
        targets, col("target_file") == col("probe"), "left_anti"
    ).withColumn("rank", lit(0))
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "request_id", "target_file", "rank", "other_file", "cosine_sim"
    )
