"""Incremental batch and streaming queries over ``book_arrivals`` and ``text_lines``."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs.catalogue import StoredCatalogue
from shelfmark.jobs.frequencies import StoredFrequencies
from shelfmark.jobs.similarity import fit_model, compute_delivery_weights
from shelfmark.operators import deliveries
from shelfmark.operators.similarity import DEFAULT_TARGET
from shelfmark.plans.scratch import scratch_path
from shelfmark.queries import sql_parts as sql
from shelfmark.queries.inputs import fit_model_for_target, load_stop_words, read_corpus
from shelfmark.queries.words import WORD_COUNT_SQL
from shelfmark.sources.tables import read_table, stream_parquet, table_path
from shelfmark.streaming.arrivals import (
    ArrivalScores,
    DailyArrivals,
    LiveCatalogueCounts,
    NewAuthorYears,
)
from shelfmark.streaming.words import RunningWordCounts

_IS_WINNER = "row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, delivery_id DESC NULLS LAST) = 1"
_BOOKS_LEFT = f"""{sql.VALID_DELIVERIES},
books_left AS (
    FROM (FROM valid UNION ALL BY NAME SELECT *, 'put' AS change_kind FROM book_files)
    QUALIFY {_IS_WINNER} AND change_kind = 'put')"""
_DELIVERED_WEIGHTS = f"""{sql.PUTS},
delivered AS (
    SELECT delivery_id, term, count(*) * idf AS weight
    FROM (SELECT delivery_id, unnest({sql.BODY_TOKENS}) AS term FROM puts) JOIN model USING (term)
    GROUP BY delivery_id, term, idf)"""


def _stream_table(
    spark: SparkSession, data_dir: str, table: str = "book_arrivals"
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), table)


CATALOGUE_UPSERT_SQL = (
    f"WITH {_BOOKS_LEFT} SELECT file_name, {sql.FIELDS}, delivery_id FROM books_left"
)


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into a stored catalogue of the corpus and return the result."""
    catalogue = StoredCatalogue(spark, scratch_path(spark, "catalogue"))
    catalogue.add_corpus(read_table(spark, data_dir, "book_files"))
    catalogue.apply("arrivals", read_table(spark, data_dir, "book_arrivals"))
    return catalogue.read()


REJECTED_DELIVERIES_SQL = f"""
WITH {sql.VALID_DELIVERIES}
SELECT DISTINCT delivery_id, file_name, change_kind,
       CASE WHEN file_name IS NULL THEN 'no_file_name'
            WHEN modified_at IS NULL THEN 'no_modified_at'
            ELSE 'unknown_change_kind' END AS reason
FROM book_arrivals ANTI JOIN valid USING (delivery_id)"""


def rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid deliveries with their rejection reasons, for reporting to the sender."""
    rejected = deliveries.rejected_deliveries(
        read_table(spark, data_dir, "book_arrivals")
    )
    return rejected.select("delivery_id", "file_name", "change_kind", "reason")


def _doc_freq_sql(books: str) -> str:
    book_terms_sql = (
        f"SELECT unnest(list_distinct({sql.BODY_TOKENS})) AS term FROM {books}"
    )
    return f"SELECT term, count(*) AS n FROM ({book_terms_sql}) GROUP BY 1"


DOCUMENT_FREQUENCY_REFRESH_SQL = f"""
WITH {_BOOKS_LEFT}
SELECT term, coalesce(earlier.n, 0) AS doc_freq_before, coalesce(later.n, 0) AS doc_freq,
       ln(((SELECT count(*) FROM books_left) + 1) / (doc_freq + 1)) AS idf
FROM ({_doc_freq_sql("book_files")}) earlier FULL JOIN ({_doc_freq_sql("books_left")}) later USING (term)
WHERE term NOT IN (SELECT word FROM stop_words)"""


def document_frequency_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored document frequencies before and after merging the deliveries."""
    frequencies = StoredFrequencies(spark, scratch_path(spark, "frequencies"))
    frequencies.add_corpus(read_corpus(spark, data_dir))
    frequencies.apply(
        "arrivals", read_table(spark, data_dir, "book_arrivals", spread=True)
    )
    return frequencies.read(load_stop_words(spark, data_dir), since="arrivals")


AUTHOR_DEGREES_REFRESH_SQL = f"""
WITH {_BOOKS_LEFT}, earlier AS ({sql.author_years_sql()}), later AS ({sql.author_years_sql("books_left")})
SELECT author1 AS author, count(*) FILTER (is_earlier) AS degree_before,
       count(*) FILTER (NOT is_earlier) AS degree_after
FROM (SELECT author1, true AS is_earlier FROM ({sql.edges("earlier")})
      UNION ALL SELECT author1, false FROM ({sql.edges("later")}))
GROUP BY 1"""


def author_degrees_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's degree before and after applying the deliveries."""
    books, arrivals = (
        read_table(spark, data_dir, table) for table in ("book_files", "book_arrivals")
    )
    return deliveries.author_degrees_refresh(books, arrivals)


TFIDF_MODEL_REUSE_SQL = f"WITH {sql.CORPUS_TFIDF}, {_DELIVERED_WEIGHTS} FROM delivered"


def tfidf_model_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a TF-IDF model on the corpus, save it, and reload it to vectorize the delivered books."""
    model_dir = scratch_path(spark, "model")
    fit_model(read_corpus(spark, data_dir), load_stop_words(spark, data_dir), model_dir)
    return compute_delivery_weights(
        read_table(spark, data_dir, "book_arrivals"), model_dir
    )


STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of ``text_lines`` and return the cumulative word counts."""
    return RunningWordCounts(spark, scratch_path(spark, "stream")).catch_up(
        _stream_table(spark, data_dir, "text_lines")
    )


STREAM_CATALOGUE_COUNTS_SQL = f"""
WITH {sql.VALID_DELIVERIES}
SELECT {sql.LANGUAGE} AS language, {sql.RELEASE_YEAR} AS release_year, count(*) AS count
FROM (FROM valid QUALIFY {_IS_WINNER} AND change_kind = 'put') GROUP BY ALL"""


def stream_catalogue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered books by language and release year, applying streamed updates and deletes."""
    return LiveCatalogueCounts(spark, scratch_path(spark, "stream")).catch_up(
        _stream_table(spark, data_dir)
    )


STREAM_DAILY_ARRIVALS_SQL = f"""
WITH {sql.VALID_DELIVERIES}
SELECT modified_at::DATE AS change_day,
       count(*) FILTER (change_kind = 'put') AS n_puts,
       count(*) FILTER (change_kind = 'delete') AS n_deletes,
       count(*) FILTER (arrived_at > modified_at + INTERVAL 3600 SECOND) AS n_late,
       coalesce(sum(len({sql.words("text")})) FILTER (change_kind = 'put'), 0)::BIGINT AS n_words
FROM valid GROUP BY 1"""


def stream_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count puts, deletes, late arrivals and delivered words by modification date."""
    return DailyArrivals(spark, scratch_path(spark, "stream")).catch_up(
        _stream_table(spark, data_dir)
    )


STREAM_SIMILARITY_SCORES_SQL = f"""
WITH {sql.CORPUS_TFIDF}, {_DELIVERED_WEIGHTS}
SELECT delivery_id, file_name, coalesce(sum(weight * unit) / sqrt(sum(weight * weight)), 0) AS cosine_sim
FROM puts LEFT JOIN delivered USING (delivery_id)
LEFT JOIN (SELECT term, unit FROM units WHERE file_name = '{DEFAULT_TARGET}') USING (term) GROUP BY ALL"""


def stream_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incoming book's cosine similarity to the target, using a model fitted on the corpus."""
    scores = ArrivalScores(
        scratch_path(spark, "stream"), *fit_model_for_target(spark, data_dir)
    )
    return scores.catch_up(_stream_table(spark, data_dir))


STREAM_NEW_AUTHOR_YEARS_SQL = f"""
WITH {sql.PUTS}, records AS ({sql.author_years_sql()})
SELECT author, release_year, count(*) AS n_deliveries,
       (SELECT count(*) FROM records stored
        WHERE stored.author <> put.author AND abs(stored.release_year - put.release_year) <= 5) AS n_links
FROM (SELECT {sql.AUTHOR} AS author, year({sql.FULL_DATE})::INT AS release_year FROM puts) put
ANTI JOIN records USING (author, release_year)
WHERE author IS NOT NULL AND release_year IS NOT NULL GROUP BY author, release_year"""


def stream_new_author_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new author-year pairs in incoming books, with their edge counts to existing pairs."""
    new_author_years = NewAuthorYears(
        scratch_path(spark, "stream"), read_table(spark, data_dir, "book_files")
    )
    return new_author_years.catch_up(_stream_table(spark, data_dir))
