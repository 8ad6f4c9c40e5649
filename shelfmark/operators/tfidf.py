"""Table-based TF-IDF: a vector has one row per term, and the model has one row per vocabulary term.

Fitting shuffles only per-term partial aggregates. Weighting computes term frequencies within each document's
row and joins them to the model, so neither step shuffles corpus-sized data. The weights match those of
MLlib's ``CountVectorizer`` followed by ``IDF``.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    log,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmark.functions.cleaning import tokenize_body
from shelfmark.functions.columns import total
from shelfmark.plans.joins import broadcast_if_small, estimate_table_bytes
from shelfmark.plans.ranking import with_position
from shelfmark.plans.scratch import materialize, release
from shelfmark.sources import storage

VOCABULARY_SIZE = 262_144
MOST_INLINE_STOP_WORDS = 10_000


def tokenize(books: DataFrame, *keys: str) -> DataFrame:
    """Tokenize each book's body, returning the key columns (``file_name`` by default) and ``tokens``."""
    return books.select(*(keys or ["file_name"]), tokenize_body().alias("tokens"))


def with_sentinel_token(tokenized: DataFrame) -> DataFrame:
    """Append a null sentinel token to each document, so one pass over the tokens also counts the documents."""
    return tokenized.withColumn(
        "tokens", array_append("tokens", lit(None).cast("string"))
    )


def key_columns(tokenized: DataFrame) -> list[str]:
    """Return the names of the columns that identify a document: all except ``tokens``."""
    return [name for name in tokenized.columns if name != "tokens"]


def remove_stop_words(tokenized: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words from ``tokens``, preserving order and duplicates.

    Up to ``MOST_INLINE_STOP_WORDS`` stop words are inlined in an array filter; longer lists use a join.
    """
    stop_list = [row.word for row in stop_words.take(MOST_INLINE_STOP_WORDS + 1)]
    if len(stop_list) <= MOST_INLINE_STOP_WORDS:
        return tokenized.withColumn(
            "tokens", F.filter("tokens", lambda token: ~token.isin(stop_list))
        )

    keys = key_columns(tokenized)
    exploded = tokenized.select(
        *keys, posexplode_outer("tokens").alias("position", "token")
    )
    is_valid_token = col("token").isNotNull() & col("word").isNull()
    valid_tokens = sort_array(
        collect_list(when(is_valid_token, struct("position", "token")))
    )
    joined = exploded.join(stop_words, col("token") == col("word"), "left")
    return joined.groupBy(*keys).agg(valid_tokens["token"].alias("tokens"))


def with_term_key(terms: DataFrame) -> DataFrame:
    """Add ``term_key``, the 64-bit hash of ``term`` used to join with the output of :func:`count_terms`.

    Integers sort and join much faster than strings. The probability that a term's hash collides with any
    entry in a full vocabulary is about 1 in 10^14.
    """
    return terms.withColumn("term_key", xxhash64("term"))


def count_terms(tokenized: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Compute term frequencies per document, returning the key columns, ``term_key`` and ``tf``.

    Frequencies are the run lengths in each row's sorted token hashes, which avoids a shuffle. With
    ``keep_empty``, a document with no tokens produces one row with null ``term_key`` and ``tf``.
    """
    keys = key_columns(tokenized)
    hashes, bounds = col("hashes"), col("bounds")
    run_bounds = F.filter(
        sequence(lit(0), F.size(hashes)),
        lambda i: ~get(hashes, i - 1).eqNullSafe(get(hashes, i)),
    )
    n_runs = greatest(F.size(bounds) - 1, lit(0))
    runs = arrays_zip(
        array_distinct(hashes), F.slice(bounds, 1, n_runs), F.slice(bounds, 2, n_runs)
    )
    return (
        tokenized.withColumn(
            "hashes", sort_array(transform("tokens", lambda token: xxhash64(token)))
        )
        .withColumn("bounds", run_bounds)
        .select(
            *keys,
            (inline_outer if keep_empty else inline)(runs).alias(
                "term_key", "start", "end"
            ),
        )
        .select(
            *keys, "term_key", (col("end") - col("start")).cast("bigint").alias("tf")
        )
    )


def drop_stop_terms(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``term`` is a stop word. For a small list, Spark pushes the anti join below an aggregation."""
    return terms.join(stop_words.select(col("word").alias("term")), "term", "left_anti")


def term_statistics(tokenized: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute ``term, total_count, doc_freq`` in a single pass over the tokens, excluding stop words."""
    # Emit each document's tokens (for total_count) followed by its distinct tokens (for doc_freq).
    explode_expr = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "position", "term"
    )
    exploded = tokenized.withColumn("n_tokens", F.size("tokens")).select(
        "n_tokens", explode_expr
    )
    is_occurrence = col("position") < col("n_tokens")
    term_stats = exploded.groupBy("term").agg(
        count_if(is_occurrence).alias("total_count"),
        count_if(~is_occurrence).alias("doc_freq"),
    )
    return drop_stop_terms(term_stats, stop_words)


def idf(doc_freq: Column | str, n_books: Column | int) -> Column:
    """Return the smoothed inverse document frequency, which is 0 for a term that appears in every book."""
    return log((lit(n_books) + 1) / (coalesce(doc_freq, lit(0)) + 1))


def _select_top_terms(term_stats: DataFrame, size: int) -> DataFrame:
    """Select the ``size`` most frequent terms.

    A histogram of the counts determines the cutoff, so only terms tied at the cutoff need sorting.
    """
    histogram = (
        term_stats.groupBy("total_count")
        .count()
        .orderBy(desc("total_count"))
        .take(size + 1)
    )
    n_remaining = size
    for cutoff, n_terms in histogram:
        if n_terms > n_remaining:
            tied_terms = (
                term_stats.filter(col("total_count") == cutoff)
                .orderBy("term")
                .limit(n_remaining)
            )
            return term_stats.filter(col("total_count") > cutoff).unionByName(
                tied_terms
            )
        n_remaining -= n_terms
    return term_stats


@dataclass(frozen=True)
class TfidfModel:
    """A fitted vocabulary and its IDF weights. ``terms`` has columns ``term, total_count, doc_freq, idf``."""

    terms: DataFrame
    n_books: int
    n_terms: int
    n_bytes: int

    @classmethod
    def fit(
        cls,
        books: DataFrame,
        stop_words: DataFrame,
        vocabulary_size: int = VOCABULARY_SIZE,
    ) -> "TfidfModel":
        """Fit on the most frequent terms, breaking ties by code point. Empty books count towards ``n_books``."""
        if vocabulary_size < 1:
            raise ValueError(f"The vocabulary size must be positive: {vocabulary_size}")
        stats = materialize(
            term_statistics(with_sentinel_token(tokenize(books)), stop_words)
        )
        is_sentinel = col("term").isNull()
        n_books, n_terms, n_bytes = stats.agg(
            total(when(is_sentinel, col("doc_freq"))),
            count("term"),
            estimate_table_bytes(stats) + 8 * count("*"),
        ).first()
        terms = stats.filter(~is_sentinel).withColumn("idf", idf("doc_freq", n_books))
        if n_terms <= vocabulary_size:
            return cls(terms, n_books, n_terms, n_bytes)
        model = cls.of(materialize(_select_top_terms(terms, vocabulary_size)), n_books)
        release(stats)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TfidfModel":
        """Load a model written by a completed call to :meth:`save`."""
        summary = spark.read.parquet(storage.join_path(folder, "summary")).first()
        return cls(
            spark.read.parquet(storage.join_path(folder, "terms")), **summary.asDict()
        )

    @classmethod
    def of(cls, terms: DataFrame, n_books: int) -> "TfidfModel":
        """Build a model from a materialized terms table, measuring its size to choose the join strategy."""
        return cls(
            terms, n_books, *terms.agg(count("*"), estimate_table_bytes(terms)).first()
        )

    def save(self, folder: str) -> None:
        """Save the model to a new directory. The summary is written last so a partial write cannot be loaded."""
        spark = self.terms.sparkSession
        storage.require_absent(spark, folder)
        self.terms.write.parquet(storage.join_path(folder, "terms"))
        sizes = {
            "n_books": self.n_books,
            "n_terms": self.n_terms,
            "n_bytes": self.n_bytes,
        }
        summary = spark.range(1, numPartitions=1).select(
            *(lit(n).alias(name) for name, n in sizes.items())
        )
        summary.write.parquet(storage.join_path(folder, "summary"))

    def numbered(self) -> "TfidfModel":
        """Return a copy of the model with a zero-based ``term_id``, assigned by descending frequency."""
        ranked = with_position(self.terms, [desc("total_count"), "term"])
        return replace(
            self,
            terms=ranked.withColumn("term_id", col("position").cast("int")).drop(
                "position"
            ),
        )

    def lookup(self, term_values: DataFrame) -> DataFrame:
        """Add the ``term_key`` join key to a lookup table, and broadcast it if the model is small enough.

        The table must have at most one row per term, since the model's size is used as its upper bound.
        """
        return broadcast_if_small(with_term_key(term_values), self.n_bytes)

    def weigh(self, tokenized: DataFrame) -> DataFrame:
        """Compute the TF-IDF weight of each vocabulary term present in each document.

        The result has the key columns, the model's columns, ``tf`` and ``weight``.
        """
        matched_terms = count_terms(tokenized).join(self.lookup(self.terms), "term_key")
        return matched_terms.withColumn("weight", col("tf") * col("idf"))


def norm(weight: Column | str = "weight") -> Column:
    """Return an aggregate expression for a vector's L2 norm, which is 0 if there are no weights."""
    weight = col(weight) if isinstance(weight, str) else weight
    return sqrt(coalesce(F.sum(weight * weight), lit(0.0)))


def vector_norms(model: TfidfModel, books: DataFrame) -> DataFrame:
    """Return ``file_name, norm`` for every book, including books with no terms."""
    counts = count_terms(tokenize(books), keep_empty=True).join(
        model.lookup(model.terms), "term_key", "left"
    )
    return counts.groupBy("file_name").agg(norm(col("tf") * col("idf")).alias("norm"))
