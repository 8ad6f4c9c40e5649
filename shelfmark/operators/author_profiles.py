"""Compute each author's book count, active years and exact number of distinct contemporaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    get,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

from shelfmark.operators.network import YEAR_WINDOW, extract_author_fields
from shelfmark.plans.joins import tiled_join
from shelfmark.plans.scratch import materialize

PERIOD_YEARS = 64
COVERS_PER_TILE = 256


def _covered_years(years: Column, window: int) -> Column:
    """Expand release years into a *cover*: a set of years that overlaps another only when the authors are linked.

    Each release covers its own year and the next ``window`` years, so linked authors always overlap. Gaps too
    short to contain an unlinked author are filled, so that as many authors as possible share the same cover.
    """

    def expand_year(year: Column, i: Column) -> Column:
        next_year = get(years, i + 1)
        return sequence(
            year,
            when(next_year - year <= 2 * window + 1, next_year - 1).otherwise(
                year + window
            ),
        )

    return flatten(transform(years, expand_year))


def _period(year: Column) -> Column:
    return floor(year / PERIOD_YEARS)


def _count_overlapping_authors(covers: DataFrame) -> DataFrame:
    """For each cover, count the authors whose cover overlaps it.

    Covers are self-joined on period. To deduplicate, a pair counts only in the period of its first shared year.
    """
    by_period = covers.withColumn(
        "period", explode(array_distinct(transform("cover", _period)))
    )
    other_covers = by_period.withColumnRenamed("cover", "other_cover")
    first_shared_year = array_min(array_intersect("cover", "other_cover"))
    return (
        tiled_join(by_period.drop("n_authors"), other_covers, "period", COVERS_PER_TILE)
        .filter(_period(first_shared_year) == col("period"))
        .groupBy("cover")
        .agg(F.sum("n_authors").alias("n_met"))
    )


def author_profiles(books: DataFrame, window: int = YEAR_WINDOW) -> DataFrame:
    """Return ``author, n_books, n_dated, first_year, last_year, n_neighbours`` for each author named in a header.

    Neighbours are counted over distinct sets of covered years, which are far fewer than the authors.
    """
    years = sort_array(collect_set("release_year"))
    authors = materialize(
        extract_author_fields(books)
        .filter(col("author").isNotNull())
        .groupBy("author")
        .agg(
            count("*").alias("n_books"),
            count("release_year").alias("n_dated"),
            years.alias("years"),
        )
        .withColumn("cover", _covered_years(col("years"), window))
    )
    overlaps = materialize(
        _count_overlapping_authors(
            authors.groupBy("cover").agg(count("*").alias("n_authors"))
        )
    )
    return authors.join(overlaps, "cover", "left").select(
        "author",
        "n_books",
        "n_dated",
        array_min("years").alias("first_year"),
        array_max("years").alias("last_year"),
        coalesce(col("n_met") - 1, lit(0)).alias("n_neighbours"),
    )
