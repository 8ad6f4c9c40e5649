"""Latent semantic analysis (LSA): project texts into a low-dimensional space that captures topic similarity.

The basis consists of the leading singular vectors of the TF-IDF matrix, computed by randomised subspace
iteration (Halko, Martinsson and Tropp, 2011) in a small, fixed number of passes over the vectors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    zip_with,
)

from shelfmark.functions.cones import ROWS_PER_BATCH, Cones
from shelfmark.operators.similarity import (
    DEFAULT_TARGET,
    similarity_sort_order,
    require_book,
)
from shelfmark.operators.tfidf import TfidfModel, tokenize
from shelfmark.operators.vectors import (
    book_weights,
    is_shared_term,
    project,
    unit_vectors,
    weighted_sums,
)
from shelfmark.plans.ranking import top_k
from shelfmark.plans.scratch import materialize, release
from shelfmark.sources.tables import empty_table

DIMENSIONS = 64
POWER_ITERATIONS = 3
PASSAGE_LENGTH = 400
TERMS_PER_TASK = 8192
# Relative norms below this threshold are treated as floating-point noise.
ZERO_TOLERANCE = 1e-6


def compute_latent_basis(
    vectors: DataFrame, n_terms: int, dimensions: int = DIMENSIONS, seed: int = 0
) -> np.ndarray:
    """Return an orthonormal basis (dimensions x terms) approximating the vectors; rows beyond their rank are zero."""
    basis = np.random.default_rng(seed).standard_normal(
        (dimensions, n_terms), dtype=np.float32
    )
    for _ in range(POWER_ITERATIONS):
        subspace, _ = weighted_sums(vectors, basis, lambda dots: dots)
        eigenvalues, eigenvectors = np.linalg.eigh(subspace @ subspace.T)
        norms = np.sqrt(
            np.where(
                eigenvalues > ZERO_TOLERANCE**2 * eigenvalues.max(), eigenvalues, np.inf
            )
        )
        basis = (eigenvectors / norms).T @ subspace
    return basis


def _project_and_normalize(vectors: DataFrame, basis: np.ndarray) -> DataFrame:
    """Return ``name, values`` with each vector's L2-normalised projection, or zeros if its norm is negligible."""

    def normalize(dots: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(dots, axis=0)
        return dots / np.where(norms > ZERO_TOLERANCE, norms, np.inf)

    return project(vectors, basis, normalize)


def latent_similar_books(
    model: TfidfModel,
    books: DataFrame,
    target: str = DEFAULT_TARGET,
    k: int = 10,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return ``target_file, other_file, latent_cosine, rank`` for the target's ``k`` nearest books in latent space.

    A book can match without sharing a term with the target if their terms co-occur in other books.
    """
    require_book(books, target)
    vectors = materialize(
        unit_vectors(book_weights(model, books), keep=is_shared_term())
    )
    embeddings = materialize(
        _project_and_normalize(
            vectors, compute_latent_basis(vectors, model.n_terms, dimensions)
        )
    )

    target_embedding = (
        embeddings.filter(col("name") == target).select("values").scalar()
    )
    products = zip_with("values", "target_place", lambda x, y: x * y)
    dot = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    scores = embeddings.withColumn("target_place", target_embedding).filter(
        (col("name") != target) & (dot > ZERO_TOLERANCE)
    )
    similarities = scores.select(
        lit(target).alias("target_file"),
        col("name").alias("other_file"),
        least(dot, lit(1.0)).alias("latent_cosine"),
    )
    return top_k(similarities, similarity_sort_order(score="latent_cosine"), k)


def _split_into_passages(books: DataFrame, length: int) -> DataFrame:
    """Split each book into passages of at most ``length`` tokens, returning ``name, tokens``."""
    tokens = col("tokens")
    starts = sequence(lit(1), greatest(size(tokens), lit(1)), lit(length))
    passage = posexplode(
        transform(starts, lambda start: F.slice(tokens, start, length))
    ).alias("nth", "passage")
    passages = tokenize(books).select("file_name", passage)
    return passages.select(
        concat_ws("#", "file_name", "nth").alias("name"), col("passage").alias("tokens")
    )


def term_embeddings(
    model: TfidfModel,
    books: DataFrame,
    passage_length: int = PASSAGE_LENGTH,
    dimensions: int = DIMENSIONS,
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms in code point order and their unit-length embeddings.

    Terms that occur in similar passages have similar embeddings. The result is bounded by the vocabulary
    size. Only terms with a zero vector, such as those that occur in every book, are dropped.
    """
    indexed_model = model.numbered()
    passages = materialize(
        unit_vectors(indexed_model.weigh(_split_into_passages(books, passage_length)))
    )
    basis = compute_latent_basis(passages, model.n_terms, dimensions)
    release(passages)

    terms = indexed_model.terms.select("term", "term_id").toArrow().sort_by("term")
    embeddings = basis.T[terms["term_id"].to_numpy()]
    norms = np.linalg.norm(embeddings, axis=1)
    return (
        terms["term"].combine_chunks().filter(norms > 0),
        embeddings[norms > 0] / norms[norms > 0, None],
    )


def nearest_terms(
    spark: SparkSession, terms: pa.Array, embeddings: np.ndarray, k: int = 5
) -> DataFrame:
    """Return ``term, rank, related_term, cosine_sim`` for each term's exact ``k`` nearest neighbours.

    Only positive similarities are included. Ties are broken by name.
    """
    schema = "term string, rank int, related_term string, cosine_sim double"
    if len(terms) == 0:
        return empty_table(spark, schema)
    broadcast_index = spark.sparkContext.broadcast((terms, vars(Cones.of(embeddings))))

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = broadcast_index.value[0]
        cones = Cones(**broadcast_index.value[1])
        # Batch queries by cone, since terms in the same cone scan the same candidate cones.
        ids_by_cone = np.concatenate(cones.members)
        for batch in batches:
            for term_ids in np.array_split(
                ids_by_cone[batch["id"].to_numpy()], len(batch) // ROWS_PER_BATCH + 1
            ):
                neighbours, _ = cones.nearest(term_ids, k)
                row_idx, rank_idx = np.nonzero(neighbours >= 0)
                query_ids = term_ids[row_idx]
                related_ids = neighbours[row_idx, rank_idx]
                cosines = np.minimum(
                    np.einsum(
                        "ij,ij->i", cones.vectors[query_ids], cones.vectors[related_ids]
                    ),
                    1.0,
                )
                columns = [
                    vocabulary.take(query_ids),
                    pa.array(rank_idx + 1, pa.int32()),
                    vocabulary.take(related_ids),
                    cosines,
                ]
                yield pa.record_batch(
                    columns, names=["term", "rank", "related_term", "cosine_sim"]
                )

    return spark.range(
        len(terms), numPartitions=len(terms) // TERMS_PER_TASK + 1
    ).mapInArrow(find_neighbours, schema)


def related_terms(
    model: TfidfModel,
    books: DataFrame,
    k: int = 5,
    passage_length: int = PASSAGE_LENGTH,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the ``k`` most similar terms for each term, regardless of frequency; see :func:`nearest_terms`."""
    return nearest_terms(
        books.sparkSession,
        *term_embeddings(model, books, passage_length, dimensions),
        k
    )
