"""The author network: an edge links records of two different authors at most ``window`` years apart.

The edge count is quadratic in the number of records, so only :func:`influence_edges` builds edges. All other
metrics are derived from record counts per year. Years have four digits, so per-year tables and per-author
groups have at most 9,999 rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    year,
)

from shelfmark.functions import headers
from shelfmark.functions.columns import pushdown_barrier, total
from shelfmark.plans.joins import TILE_ROWS, tiled_join
from shelfmark.plans.ranking import top_k
from shelfmark.plans.scratch import materialize

YEAR_WINDOW = 5
EDGES_PER_TASK = TILE_ROWS**2

# Maps an output column name to an inclusive range of year offsets.
Offsets = Mapping[str, tuple[int, int]]


def window_offsets(window: int) -> tuple[int, int]:
    """Return the inclusive offset bounds of a year window."""
    if window < 0:
        raise ValueError(f"The year window cannot be negative: {window}")
    return -window, window


def extract_author_fields(books: DataFrame, *keys: str) -> DataFrame:
    """Return the key columns plus ``author``, ``release_date`` and ``release_year``, null if missing or invalid."""
    raw_fields = pushdown_barrier(
        headers.author("text").alias("author"),
        headers.extract_date_line("text").alias("date_line"),
    )
    release_date = headers.parse_full_date("date_line")
    date_fields = pushdown_barrier(
        release_date.alias("release_date"), year(release_date).alias("release_year")
    )
    return books.select(*keys, raw_fields).select(*keys, "author", date_fields)


def is_valid_record() -> Column:
    """Return whether a row from :func:`extract_author_fields` has both an author and a release year."""
    return col("author").isNotNull() & col("release_year").isNotNull()


def author_records(books: DataFrame) -> DataFrame:
    """Return ``author, release_date`` for each book that has both."""
    return (
        extract_author_fields(books)
        .filter(is_valid_record())
        .select("author", "release_date")
    )


def distinct_author_years(fields: DataFrame) -> DataFrame:
    """Return the distinct valid ``author, release_year`` pairs from :func:`extract_author_fields` output."""
    return fields.filter(is_valid_record()).select("author", "release_year").distinct()


def author_years(books: DataFrame) -> DataFrame:
    """Return the books' distinct ``author, release_year`` pairs, which are the network's input records."""
    return distinct_author_years(extract_author_fields(books))


def influence_edges(records: DataFrame, window: int = YEAR_WINDOW) -> DataFrame:
    """Return ``author1, author2, year1, year2`` for every edge, in both directions.

    The range join is rewritten as an equi-join on year, tiled because the key has few values with many rows each.
    The pair count is computed first from per-year totals, so a larger network gets more tasks, not longer ones.
    """
    records = materialize(records)
    per_year = count_records_in_range(
        records, {"own": (0, 0), "near": window_offsets(window)}
    )
    n_tasks = math.ceil(
        per_year.agg(total(col("own") * col("near"))).first()[0] / EDGES_PER_TASK
    )
    target_years = sequence(
        *(col("year1") + offset for offset in window_offsets(window))
    )
    sources = records.select(
        col("author").alias("author1"), col("release_year").alias("year1")
    )
    targets = records.select(
        col("author").alias("author2"), col("release_year").alias("year2")
    )
    edges = tiled_join(
        sources.withColumn("year2", explode(target_years)),
        targets,
        "year2",
        n_tasks=n_tasks,
    )
    return edges.filter(col("author1") != col("author2")).select(
        "author1", "author2", "year1", "year2"
    )


def edge_degrees(edges: DataFrame) -> DataFrame:
    """Compute ``author, in_degree, out_degree`` from any edge list, such as a filtered one."""
    endpoints = edges.select(
        posexplode(array("author1", "author2")).alias("end", "author")
    )
    return endpoints.groupBy("author").agg(
        count_if(col("end") == 1).alias("in_degree"),
        count_if(col("end") == 0).alias("out_degree"),
    )


def count_records_in_range(records: DataFrame, offsets: Offsets) -> DataFrame:
    """Count the records in each named offset range for every ``release_year`` within range of a record."""
    lower_bounds, upper_bounds = zip(*offsets.values())
    offset = explode(sequence(lit(min(lower_bounds)), lit(max(upper_bounds))))
    per_year = records.groupBy("release_year").count().withColumn("offset", offset)
    return per_year.groupBy(
        (col("release_year") - col("offset")).alias("release_year")
    ).agg(
        *(
            total(when(col("offset").between(*bounds), col("count"))).alias(name)
            for name, bounds in offsets.items()
        )
    )


def count_links(records: DataFrame, offsets: Offsets) -> DataFrame:
    """Add a column per named offset range with the number of other authors' records in that range."""
    author_window = Window.partitionBy("author").orderBy("release_year")
    with_totals = records.join(
        broadcast(count_records_in_range(records, offsets)), "release_year", "left"
    )
    return with_totals.withColumns(
        {
            name: coalesce(name, lit(0))
            - count("*").over(author_window.rangeBetween(*bounds))
            for name, bounds in offsets.items()
        }
    )


def _count_links_per_author(records: DataFrame, offsets: Offsets) -> DataFrame:
    return (
        count_links(records, offsets)
        .groupBy("author")
        .agg(*(F.sum(name).alias(name) for name in offsets))
    )


def author_degrees(records: DataFrame, window: int = YEAR_WINDOW) -> DataFrame:
    """Return ``author, in_degree, out_degree`` for authors with an edge. The degrees are equal by symmetry."""
    degrees = _count_links_per_author(
        records, {"degree": window_offsets(window)}
    ).filter(col("degree") > 0)
    return degrees.select(
        "author", col("degree").alias("in_degree"), col("degree").alias("out_degree")
    )


def forward_degrees(records: DataFrame, window: int = YEAR_WINDOW) -> DataFrame:
    """Compute degrees using only edges from one year to a strictly later year."""
    if window < 1:
        raise ValueError(f"Forward edges need a year window of at least 1: {window}")
    degrees = _count_links_per_author(
        records, {"in_degree": (-window, -1), "out_degree": (1, window)}
    )
    return degrees.filter(col("in_degree") + col("out_degree") > 0)


def network_size(records: DataFrame, window: int = YEAR_WINDOW) -> DataFrame:
    """Return one row with the record count (``valid_records``) and directed edge count (``connections``)."""
    links = count_links(records, {"links": window_offsets(window)})
    return links.agg(
        count("*").alias("valid_records"), total("links").alias("connections")
    )


def sweep_year_windows(records: DataFrame, max_window: int = 10) -> DataFrame:
    """Return ``connections``, ``n_authors`` with an edge and ``max_degree`` for each window up to ``max_window``."""
    windows = range(max_window + 1)
    degrees = _count_links_per_author(
        records, {f"within_{window}": window_offsets(window) for window in windows}
    )

    def build_window_stats(window: int) -> Column:
        degree = col(f"within_{window}")
        return struct(
            lit(window).alias("year_window"),
            total(degree).alias("connections"),
            count_if(degree > 0).alias("n_authors"),
            coalesce(F.max(degree), lit(0)).alias("max_degree"),
        )

    return degrees.agg(
        array(*map(build_window_stats, windows)).alias("windows")
    ).select(inline("windows"))


def top_influenced_authors(degrees: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` authors by in-degree, with their ``rank``."""
    return top_k(degrees, [desc("in_degree"), "author"], k)


def top_influential_authors(degrees: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` authors by out-degree, with their ``rank``."""
    return top_k(degrees, [desc("out_degree"), "author"], k)


def top_authors(degrees: DataFrame, k: int = 5) -> DataFrame:
    """Union the in-degree and out-degree rankings, labelled by the ``ranking`` column."""
    influenced = top_influenced_authors(degrees, k).withColumn(
        "ranking", lit("influenced")
    )
    influential = top_influential_authors(degrees, k).withColumn(
        "ranking", lit("influential")
    )
    return influenced.unionByName(influential).select(
        "ranking", "rank", "author", "in_degree", "out_degree"
    )


def compare_degrees(
    before: DataFrame, after: DataFrame, window: int = YEAR_WINDOW
) -> DataFrame:
    """Return ``author, degree_before, degree_after`` for two sets of records."""
    old_degrees, new_degrees = (
        author_degrees(records, window).select("author", col("out_degree").alias(name))
        for records, name in ((before, "degree_before"), (after, "degree_after"))
    )
    return old_degrees.join(new_degrees, "author", "full").fillna(0)
