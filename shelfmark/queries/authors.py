"""Queries for the authors in ``book_files`` and their influence network."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions import headers
from shelfmark.jobs.authors import run_attribution, run_network
from shelfmark.operators import (
    audits,
    communities,
    network,
    network_graph,
    related_books,
)
from shelfmark.operators import author_profiles as profiles
from shelfmark.queries import sql_parts as sql
from shelfmark.queries.inputs import fit_corpus_model, read_corpus
from shelfmark.sources.tables import read_table, table_path


def _read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_files")


EXTRACT_AUTHOR_SQL = f"SELECT file_name, {sql.AUTHOR} AS author FROM book_files"


def extract_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's author, or null if none is found in the text."""
    return _read_books(spark, data_dir).select(
        "file_name", headers.author("text").alias("author")
    )


PARSE_RELEASE_DATE_SQL = f"""
SELECT file_name, {sql.FULL_DATE} AS release_date, year(release_date)::INT AS release_year FROM book_files"""


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each book's release date, returning null unless it is a complete, valid date."""
    return network.extract_author_fields(
        _read_books(spark, data_dir), "file_name"
    ).drop("author")


AUTHOR_RECORDS_SQL = f"""
FROM (SELECT {sql.AUTHOR} AS author, {sql.FULL_DATE} AS release_date FROM book_files)
WHERE author IS NOT NULL AND release_date IS NOT NULL"""


def author_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author and release date of every book that has both."""
    return network.author_records(_read_books(spark, data_dir))


NETWORK_INPUT_AUDIT_SQL = f"""
SELECT file_name,
       CASE WHEN coalesce(text, '') = '' THEN 'no_text'
            WHEN author IS NULL THEN 'no_author'
            WHEN date_text IS NULL THEN 'no_date'
            WHEN {sql.FULL_DATE} IS NOT NULL THEN 'accepted'
            WHEN regexp_matches(text, '{sql.RELEASE_DATE_PATTERN}') THEN 'catalogue_date_only'
            ELSE 'unreadable_date' END AS status,
       author, date_text
FROM (SELECT *, {sql.AUTHOR} AS author, {sql.DATE_LINE} AS date_text FROM book_files)"""


def network_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each book is valid network input, with the rejection reason if it is not."""
    return audits.network_input_audit(_read_books(spark, data_dir))


AUTHOR_YEARS_SQL = sql.author_years_sql()


def author_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct release years for each author."""
    return network.author_years(_read_books(spark, data_dir))


INFLUENCE_EDGES_SQL = f"WITH {sql.NETWORK} FROM edges"


def influence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges between authors who released books within five years of each other."""
    return network.influence_edges(author_years(spark, data_dir))


NETWORK_SIZE_SQL = f"""
WITH {sql.NETWORK}
SELECT (SELECT count(*) FROM records) AS valid_records, (SELECT count(*) FROM edges) AS connections"""


def network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the author-year records and edges in the network."""
    return network.network_size(author_years(spark, data_dir))


AUTHOR_IN_DEGREE_SQL = f"WITH {sql.NETWORK} SELECT author2 AS author, count(*) AS in_degree FROM edges GROUP BY 1"


def author_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's incoming edges."""
    return author_degrees(spark, data_dir).select("author", "in_degree")


AUTHOR_OUT_DEGREE_SQL = f"WITH {sql.NETWORK} SELECT author1 AS author, count(*) AS out_degree FROM edges GROUP BY 1"


def author_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's outgoing edges."""
    return author_degrees(spark, data_dir).select("author", "out_degree")


AUTHOR_DEGREES_SQL = f"""
SELECT author, coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree
FROM ({AUTHOR_IN_DEGREE_SQL}) FULL JOIN ({AUTHOR_OUT_DEGREE_SQL}) USING (author)"""


def author_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree of every author with at least one edge."""
    return network.author_degrees(author_years(spark, data_dir))


AUTHOR_NETWORK_JOB_SQL = AUTHOR_DEGREES_SQL


def author_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the network job, which returns each connected author's degrees and reports network size and top authors."""
    return run_network(spark, table_path(data_dir, "book_files"))


TOP_INFLUENCED_AUTHORS_SQL = f"""
SELECT *, {sql.rank_sql("in_degree", "author")} FROM ({AUTHOR_DEGREES_SQL}) QUALIFY rank <= 5"""


def top_influenced_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five authors by in-degree."""
    return network.top_influenced_authors(author_degrees(spark, data_dir))


TOP_INFLUENTIAL_AUTHORS_SQL = f"""
SELECT *, {sql.rank_sql("out_degree", "author")} FROM ({AUTHOR_DEGREES_SQL}) QUALIFY rank <= 5"""


def top_influential_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five authors by out-degree."""
    return network.top_influential_authors(author_degrees(spark, data_dir))


TOP_NETWORK_AUTHORS_SQL = f"""
SELECT 'influenced' AS ranking, rank, author, in_degree, out_degree FROM ({TOP_INFLUENCED_AUTHORS_SQL})
UNION ALL SELECT 'influential', rank, author, in_degree, out_degree FROM ({TOP_INFLUENTIAL_AUTHORS_SQL})"""


def top_network_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most influenced and the five most influential authors."""
    return network.top_authors(author_degrees(spark, data_dir))


FORWARD_INFLUENCE_DEGREES_SQL = f"""
WITH {sql.NETWORK}, onward AS (FROM edges WHERE year2 > year1)
SELECT author, count(*) FILTER (is_end) AS in_degree, count(*) FILTER (NOT is_end) AS out_degree
FROM (SELECT author1 AS author, false AS is_end FROM onward UNION ALL SELECT author2, true FROM onward) GROUP BY 1"""


def forward_influence_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author degrees using only edges from earlier to later release years."""
    return network.forward_degrees(author_years(spark, data_dir))


NETWORK_WINDOW_SWEEP_SQL = f"""
WITH {sql.NETWORK}, windows AS (SELECT unnest(range(11))::INT AS year_window),
degrees AS (
    SELECT year_window, a.author, count(*) AS degree
    FROM records a JOIN records b ON a.author <> b.author
    JOIN windows ON abs(a.release_year - b.release_year) <= year_window GROUP BY ALL)
SELECT year_window, coalesce(sum(degree), 0)::BIGINT AS connections, count(degree) AS n_authors,
       coalesce(max(degree), 0) AS max_degree
FROM windows LEFT JOIN degrees USING (year_window) GROUP BY 1"""


def network_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network size for each year window from 0 to 10."""
    return network.sweep_year_windows(author_years(spark, data_dir))


AUTHOR_PROFILES_SQL = f"""
WITH {sql.NETWORK}
SELECT author, count(*) AS n_books, count(year) AS n_dated, min(year) AS first_year, max(year) AS last_year,
       (SELECT count(DISTINCT author2) FROM edges WHERE author1 = author) AS n_neighbours
FROM (SELECT {sql.AUTHOR} AS author, year({sql.FULL_DATE})::INT AS year FROM book_files)
WHERE author IS NOT NULL GROUP BY author"""


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's book counts, first and last release years, and number of distinct neighbours."""
    return profiles.author_profiles(_read_books(spark, data_dir))


AUTHOR_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.NETWORK}, links AS MATERIALIZED (SELECT DISTINCT author1, author2 FROM edges),
reached(author, member) AS (
    SELECT author, author FROM records UNION SELECT author, author2 FROM reached JOIN links ON member = author1)
SELECT author, min(member) AS component, count(*) AS component_size FROM reached GROUP BY author"""


def author_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the author network."""
    return network_graph.author_components(author_years(spark, data_dir))


AUTHOR_HOPS_SQL = f"""
WITH RECURSIVE {sql.NETWORK}, links AS MATERIALIZED (SELECT DISTINCT author1, author2 FROM edges),
authors AS MATERIALIZED (SELECT DISTINCT author FROM records),
source AS (
    SELECT author FROM authors LEFT JOIN edges ON author = author1
    GROUP BY author ORDER BY count(author1) DESC, author LIMIT 1),
walks(author, hops) AS (
    SELECT author, 0 FROM source
    UNION SELECT author2, hops + 1 FROM walks JOIN links ON author = author1
    WHERE hops < (SELECT count(*) FROM authors))
SELECT author, (FROM source) AS source_author, min(hops) AS hops
FROM authors LEFT JOIN walks USING (author) GROUP BY 1"""


def author_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's shortest-path distance, in hops, from the most influential author."""
    return network_graph.author_hops(author_years(spark, data_dir))


SIMILAR_CONTEMPORARIES_SQL = f"""
WITH {sql.CORPUS_TFIDF}, {sql.NETWORK},
summed AS (
    SELECT author, term, sum(weight) AS weight FROM weights JOIN ({EXTRACT_AUTHOR_SQL}) USING (file_name)
    WHERE weight > 0 GROUP BY ALL),
scaled AS (SELECT author, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY author)) AS unit FROM summed),
scores AS (
    SELECT a.author, b.author AS other_author, sum(a.unit * b.unit) AS cosine_sim
    FROM scaled a JOIN scaled b USING (term) GROUP BY ALL)
SELECT author, {sql.rank_sql("cosine_sim", "other_author", per="author")}, other_author, cosine_sim
FROM scores SEMI JOIN edges ON author = author1 AND other_author = author2
WHERE round(cosine_sim, 6) > 0 QUALIFY rank <= 5"""


def similar_contemporaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top five neighbours by TF-IDF cosine similarity."""
    return related_books.similar_contemporaries(*fit_corpus_model(spark, data_dir))


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every author with at least one edge."""
    return network_graph.author_pagerank(author_years(spark, data_dir))


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected authors from the same period."""
    return communities.author_communities(author_years(spark, data_dir))


def author_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an author for each unattributed book, and for held-out books to measure accuracy."""
    return run_attribution(read_corpus(spark, data_dir))
