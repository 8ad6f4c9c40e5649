"""Queries for the ``book_files`` catalogue, its statistics, and data quality checks on the loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs.catalogue import run_catalogue
from shelfmark.operators import audits, catalogue, sketches
from shelfmark.queries import sql_parts as sql
from shelfmark.queries.inputs import read_corpus
from shelfmark.sources.tables import read_table, table_path

FILE_TABLES = ("book_files", "text_lines", "lyric_lines")

BOOK_METADATA_SQL = f"WITH {sql.CATALOGUE} FROM catalogue"


def book_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the header fields of every book, including empty books."""
    return catalogue.book_metadata(read_table(spark, data_dir, "book_files"))


BOOK_CATALOGUE_JOB_SQL = (
    f"SELECT file_name, {sql.FIELDS} FROM book_files WHERE text <> ''"
)


def book_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalogue job, which returns the header fields of every non-empty book and produces three reports."""
    return run_catalogue(spark, table_path(data_dir, "book_files"))


EXTRACT_TITLE_SQL = f"WITH {sql.CATALOGUE} SELECT file_name, title FROM catalogue"


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's title from its header field, falling back to the banner line."""
    return book_metadata(spark, data_dir).select("file_name", "title")


EXTRACT_RELEASE_DATE_SQL = (
    f"WITH {sql.CATALOGUE} SELECT file_name, release_date, release_year FROM catalogue"
)


def extract_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's raw release date string and release year."""
    return book_metadata(spark, data_dir).select(
        "file_name", "release_date", "release_year"
    )


EXTRACT_LANGUAGE_SQL = f"WITH {sql.CATALOGUE} SELECT file_name, language FROM catalogue"


def extract_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's declared language."""
    return book_metadata(spark, data_dir).select("file_name", "language")


EXTRACT_ENCODING_SQL = f"WITH {sql.CATALOGUE} SELECT file_name, encoding FROM catalogue"


def extract_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's declared character encoding."""
    return book_metadata(spark, data_dir).select("file_name", "encoding")


BOOKS_PER_YEAR_SQL = f"WITH {sql.CATALOGUE} SELECT release_year, count(*) AS count FROM catalogue GROUP BY 1 ORDER BY 1"


def books_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books by release year."""
    return catalogue.books_per_year(book_metadata(spark, data_dir))


LANGUAGE_COUNTS_SQL = (
    f"WITH {sql.CATALOGUE} SELECT language, count(*) AS count FROM catalogue GROUP BY 1"
)


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books by declared language."""
    return catalogue.language_counts(book_metadata(spark, data_dir))


TOP_LANGUAGES_SQL = f"SELECT *, {sql.rank_sql('count', 'language')} FROM ({LANGUAGE_COUNTS_SQL}) QUALIFY rank <= 5"


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common declared languages."""
    return catalogue.top_languages(book_metadata(spark, data_dir))


AVG_TITLE_LENGTH_SQL = (
    f"WITH {sql.CATALOGUE} SELECT avg(length(title)) AS avg_title_length FROM catalogue"
)


def avg_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average title length."""
    return catalogue.avg_title_length(book_metadata(spark, data_dir))


CATALOGUE_SUMMARY_SQL = f"""
WITH {sql.CATALOGUE}
SELECT language, encoding, release_year, count(*) AS n_books, avg(length(title)) AS avg_title_length
FROM catalogue GROUP BY CUBE (language, encoding, release_year) HAVING count(*) > 0"""


def catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate books over a cube of language, encoding and release year, including all subtotals."""
    return catalogue.catalogue_summary(book_metadata(spark, data_dir))


def _first_match_sql(pattern: str) -> str:
    capture = f"trim(regexp_extract(line, '{pattern}', 1), ' ')"
    return f"arg_min({capture}, byte_offset) FILTER (regexp_matches(line, '{pattern}'))"


_LINE_TITLE = _first_match_sql(rf"(?i)title:[\t-\r ]*({sql.NON_NEWLINE_CHAR}+)")
_LINE_BANNER_TITLE = _first_match_sql(
    f"(?i)the project [a-z]+ ee?book of ({sql.NON_NEWLINE_CHAR}*?)(?:,|$)"
)
_LINE_LANGUAGE = _first_match_sql(r"(?i)language:[\t-\r ]*([^\n]+)")
_LINE_ENCODING = _first_match_sql(r"(?i)character set encoding:[\t-\r ]*([^\n]+)")
CATALOGUE_FROM_LINES_SQL = f"""
SELECT file_name, coalesce({_LINE_TITLE}, {_LINE_BANNER_TITLE}, '') AS title,
       coalesce({_first_match_sql(sql.RELEASE_DATE_PATTERN)}, '') AS release_date,
       coalesce({_LINE_LANGUAGE}, '') AS language, coalesce({_LINE_ENCODING}, '') AS encoding,
       regexp_extract(release_date, '[0-9]{{4}}') AS release_year, count(*) AS n_lines
FROM text_lines GROUP BY file_name"""


def catalogue_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue from ``text_lines`` without holding any whole file in memory."""
    return catalogue.catalogue_from_lines(read_table(spark, data_dir, "text_lines"))


CORPUS_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source, count(*) AS n_rows, count(DISTINCT file_name) AS n_files FROM {name}"
    for name in FILE_TABLES
)


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct files in each of ``FILE_TABLES`` to validate a load."""
    return audits.corpus_counts(
        {name: read_table(spark, data_dir, name) for name in FILE_TABLES}
    )


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the declared encoding of each file in ``folder_files`` against its actual bytes."""
    return audits.encoding_audit(read_table(spark, data_dir, "folder_files"))


def approx_book_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate book length quantiles for each declared language."""
    return sketches.approx_length_quantiles(read_corpus(spark, data_dir))
