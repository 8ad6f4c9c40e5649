"""Build and summarize the catalogue of header metadata. Input books have the columns ``file_name, text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    min_by,
    regexp_extract,
    trim,
    when,
)

from shelfmark.functions import headers, patterns
from shelfmark.plans.ranking import top_k


def book_metadata(books: DataFrame) -> DataFrame:
    """Build the catalogue with one row per book, including books without a header. Requires no shuffle."""
    return books.select("file_name", *headers.catalogue_fields())


def _extract_first_match(pattern: str) -> Column:
    matching_line = min_by("line", when(col("line").rlike(pattern), col("byte_offset")))
    return regexp_extract(matching_line, pattern, 1)


def catalogue_from_lines(lines: DataFrame) -> DataFrame:
    """Build the catalogue, plus ``n_lines``, from one row per line, which supports files of any size.

    Each field comes from the first matching line. Unlike whole-text extraction, matches cannot span lines.
    """
    field_patterns = {
        "title": patterns.TITLE,
        "banner_title": patterns.BANNER_TITLE_IN_LINE,
        "release_date": patterns.RELEASE_DATE,
        "language": patterns.LANGUAGE,
        "encoding": patterns.ENCODING,
    }
    # Every label ends in a colon, so most lines can be filtered out before running the five regexes.
    is_candidate = col("line").contains(":") | col("line").rlike("(?i)book of ")
    captures = (
        _extract_first_match(pattern).alias(name)
        for name, pattern in field_patterns.items()
    )
    first_matches = lines.filter(is_candidate).groupBy("file_name").agg(*captures)
    line_counts = lines.groupBy("file_name").agg(count("*").alias("n_lines"))

    def coalesce_and_trim(*names: str) -> Column:
        return trim(coalesce(*names, lit("")))

    return line_counts.join(first_matches, "file_name", "left").select(
        "file_name",
        coalesce_and_trim("title", "banner_title").alias("title"),
        *(
            coalesce_and_trim(name).alias(name)
            for name in ("release_date", "language", "encoding")
        ),
        headers.extract_year(coalesce_and_trim("release_date")).alias("release_year"),
        "n_lines",
    )


def books_per_year(catalogue: DataFrame) -> DataFrame:
    """Return ``release_year, count`` in ascending year order, with missing years first."""
    return catalogue.groupBy("release_year").count().orderBy("release_year")


def language_counts(catalogue: DataFrame) -> DataFrame:
    """Return ``language, count``. Books with no declared language are counted under ``''``."""
    return catalogue.groupBy("language").count()


def top_languages(catalogue: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most common languages with their ``rank``, breaking ties by name."""
    return top_k(language_counts(catalogue), [desc("count"), "language"], k)


def avg_title_length(catalogue: DataFrame) -> DataFrame:
    """Compute the mean title length in code points, counting missing titles as 0."""
    return catalogue.agg(avg(length("title")).alias("avg_title_length"))


def catalogue_summary(catalogue: DataFrame) -> DataFrame:
    """Build a cube of book counts and mean title length by language, encoding and year. Nulls mark subtotals."""
    dimensions = ["language", "encoding", "release_year"]
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    aggregated = catalogue.groupBy(*dimensions).agg(
        count("*").alias("n_books"), F.sum(length("title")).alias("title_length")
    )
    return aggregated.cube(*dimensions).agg(
        F.sum("n_books").alias("n_books"),
        (F.sum("title_length") / F.sum("n_books")).alias("avg_title_length"),
    )
