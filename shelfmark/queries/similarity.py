"""Similarity queries over ``book_files``: target and per-request rankings, phrase search and all-pairs similarity."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs.similarity import run_similarity
from shelfmark.operators import (
    clusters,
    concordance,
    latent,
    related_books,
    similarity,
    sketches,
)
from shelfmark.operators.similarity import DEFAULT_TARGET
from shelfmark.queries import sql_parts as sql
from shelfmark.queries.inputs import (
    fit_corpus_model,
    fit_model_for_target,
    load_stop_words,
    read_corpus,
)
from shelfmark.sources.tables import read_table, table_path

_TARGET_SCORES = f"""
target AS (SELECT term, unit AS target_unit FROM units WHERE file_name = '{DEFAULT_TARGET}'),
scores AS (
    SELECT '{DEFAULT_TARGET}' AS target_file, file_name AS other_file,
           coalesce(sum(unit * target_unit), 0) AS cosine_sim
    FROM books LEFT JOIN units USING (file_name) LEFT JOIN target USING (term)
    WHERE file_name <> '{DEFAULT_TARGET}' GROUP BY file_name)"""
_TOP_FIVE = f"SELECT *, {sql.rank_sql('cosine_sim', 'other_file')} FROM scores QUALIFY rank <= 5"
_PAIR_SCORES = """
pairs AS (
    SELECT a.file_name AS target_file, b.file_name AS other_file, sum(a.unit * b.unit) AS cosine_sim
    FROM units a JOIN units b USING (term) WHERE a.file_name <> b.file_name GROUP BY ALL)"""

TARGET_BOOK_VECTOR_SQL = f"""
WITH {sql.CORPUS_TFIDF} SELECT term, weight FROM weights WHERE file_name = '{DEFAULT_TARGET}'"""


def target_book_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target book's TF-IDF vector."""
    return similarity.target_vector(*fit_model_for_target(spark, data_dir)).select(
        "term", "weight"
    )


CANDIDATE_BOOKS_SQL = (
    f"SELECT file_name FROM book_files WHERE file_name <> '{DEFAULT_TARGET}'"
)


def candidate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate books to compare with the target."""
    return similarity.candidate_books(read_table(spark, data_dir, "book_files")).select(
        "file_name"
    )


CANDIDATE_PAGES_SQL = f"""
SELECT file_name, row_number() OVER (ORDER BY file_name) - 1 AS position, position // 100 AS page
FROM ({CANDIDATE_BOOKS_SQL})"""


def candidate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the candidates in file name order, 100 per page."""
    return similarity.candidate_pages(read_table(spark, data_dir, "book_files"))


CANDIDATE_PAGE_SQL = f"SELECT file_name FROM ({CANDIDATE_PAGES_SQL}) WHERE page = 0"


def candidate_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of candidates."""
    return similarity.candidate_page(read_table(spark, data_dir, "book_files"), page=0)


BOOK_SIMILARITY_SQL = f"WITH {sql.CORPUS_TFIDF}, {_TARGET_SCORES} FROM scores"


def book_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between the target and every other book."""
    return similarity.book_similarity(*fit_model_for_target(spark, data_dir))


TOP_SIMILAR_BOOKS_SQL = f"WITH {sql.CORPUS_TFIDF}, {_TARGET_SCORES} {_TOP_FIVE}"


def top_similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five books most similar to the target."""
    return similarity.top_similar_books(*fit_model_for_target(spark, data_dir))


BOOK_SIMILARITY_JOB_SQL = f"WITH books AS (FROM book_files WHERE text <> ''), {sql.TFIDF}, {_TARGET_SCORES} {_TOP_FIVE}"


def book_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the similarity job to get the target's top five matches, excluding empty files from the corpus."""
    return run_similarity(
        spark, table_path(data_dir, "book_files"), load_stop_words(spark, data_dir)
    )


TOP_SIMILAR_PER_PAGE_SQL = f"""
WITH {sql.CORPUS_TFIDF}, {_TARGET_SCORES}
SELECT page, scores.*, {sql.rank_sql("cosine_sim", "other_file", per="page")}
FROM scores JOIN ({CANDIDATE_PAGES_SQL}) ON other_file = file_name QUALIFY rank <= 5"""


def top_similar_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five books most similar to the target on each page of candidates."""
    return similarity.top_similar_per_page(*fit_model_for_target(spark, data_dir))


SIMILAR_BOOKS_EXPLAINED_SQL = f"""
WITH {sql.CORPUS_TFIDF}, {_TARGET_SCORES},
nearest AS (FROM scores WHERE cosine_sim > 0 ORDER BY round(cosine_sim, 6) DESC, other_file LIMIT 5)
SELECT other_file, cosine_sim, term, unit * target_unit AS contribution
FROM nearest JOIN units ON other_file = file_name JOIN target USING (term)
QUALIFY row_number() OVER (PARTITION BY other_file ORDER BY round(contribution, 6) DESC, term) <= 10"""


def similar_books_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared terms that contribute most to the scores of the target's top five matches."""
    return similarity.explain_similar_books(*fit_model_for_target(spark, data_dir))


SIMILAR_BOOKS_FOR_REQUESTS_SQL = f"""
WITH {sql.CORPUS_TFIDF}, {_PAIR_SCORES},
known AS (FROM similarity_requests SEMI JOIN books ON target_file = file_name),
candidates AS (SELECT known.*, file_name AS other_file FROM known JOIN books ON target_file <> file_name)
SELECT request_id, target_file, {sql.rank_sql("coalesce(pairs.cosine_sim, 0)", "other_file", per="request_id")},
       other_file, coalesce(pairs.cosine_sim, 0) AS cosine_sim
FROM candidates LEFT JOIN pairs USING (target_file, other_file) QUALIFY rank <= 5
UNION ALL
SELECT request_id, target_file, 0, NULL, NULL FROM similarity_requests ANTI JOIN known USING (request_id)"""


def similar_books_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar books for each target in ``similarity_requests``."""
    requests = read_table(spark, data_dir, "similarity_requests")
    return similarity.top_similar_per_request(
        *fit_corpus_model(spark, data_dir), requests
    )


PHRASE_SEARCH_SQL = f"""
WITH {sql.CORPUS_TFIDF},
phrase_weights AS (
    SELECT phrase_id, term, sum(idf) AS weight
    FROM (SELECT phrase_id, unnest({sql.tokenize_sql("phrase")}) AS term FROM search_phrases) JOIN model USING (term)
    WHERE idf > 0 GROUP BY ALL),
lengths AS (SELECT phrase_id, sqrt(sum(weight * weight)) AS length FROM phrase_weights GROUP BY ALL)
SELECT phrase_id, {sql.rank_sql("cosine_sim", "file_name", per="phrase_id")}, file_name, cosine_sim
FROM (SELECT phrase_id, file_name, sum(unit * weight / length) AS cosine_sim
      FROM phrase_weights JOIN lengths USING (phrase_id) JOIN units USING (term) GROUP BY ALL)
WHERE round(cosine_sim, 6) > 0 QUALIFY rank <= 5"""


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-matching books for each phrase in ``search_phrases``."""
    return similarity.phrase_search(
        *fit_corpus_model(spark, data_dir),
        read_table(spark, data_dir, "search_phrases"),
    )


PHRASE_CONCORDANCE_SQL = f"""
WITH phrases AS (SELECT phrase_id, {sql.tokenize_sql("phrase")} AS words FROM search_phrases),
places AS (
    SELECT file_name, unnest(body) AS token, unnest(range(len(body))) AS position
    FROM (SELECT file_name, {sql.BODY_TOKENS} AS body FROM book_files)),
matches AS (
    SELECT phrase_id, file_name, position - nth AS first, first + n_words AS after
    FROM (SELECT phrase_id, unnest(words) AS token, unnest(range(len(words))) AS nth, len(words) AS n_words
          FROM phrases) JOIN places USING (token)
    GROUP BY phrase_id, file_name, first, n_words HAVING count(*) = n_words),
around AS (SELECT *, unnest(range(first - 5, after + 5)) AS position FROM matches)
SELECT phrase_id, file_name, first AS position,
       coalesce(string_agg(token, ' ' ORDER BY places.position) FILTER (places.position < first), '') AS left_context,
       coalesce(string_agg(token, ' ' ORDER BY places.position) FILTER (places.position >= after), '') AS right_context
FROM around JOIN places USING (file_name, position) GROUP BY phrase_id, file_name, first"""


def phrase_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every exact token-sequence match for ``search_phrases``, with five tokens of context on each side."""
    return concordance.phrase_concordance(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "search_phrases")
    )


NEAREST_BOOKS_ALL_SQL = f"""
WITH {sql.CORPUS_TFIDF}, {_PAIR_SCORES}
SELECT target_file, {sql.rank_sql("cosine_sim", "other_file", per="target_file")}, other_file, cosine_sim
FROM pairs WHERE round(cosine_sim, 6) > 0 QUALIFY rank <= 5"""


def nearest_books_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's five nearest neighbours using exact search."""
    return related_books.nearest_books(*fit_corpus_model(spark, data_dir))


SIMILAR_BOOK_PAIRS_SQL = f"""
WITH {sql.CORPUS_TFIDF}, {_PAIR_SCORES}
SELECT target_file AS file1, other_file AS file2, cosine_sim
FROM pairs WHERE target_file < other_file AND round(cosine_sim, 6) >= 0.8"""


def similar_book_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all book pairs with a cosine similarity of at least 0.8."""
    return related_books.similar_book_pairs(*fit_corpus_model(spark, data_dir))


SIMILAR_BOOK_GROUPS_SQL = f"""
WITH RECURSIVE {sql.CORPUS_TFIDF}, {_PAIR_SCORES},
links AS MATERIALIZED (FROM pairs WHERE round(cosine_sim, 6) >= 0.8),
reached(file_name, member) AS (
    SELECT file_name, file_name FROM books
    UNION SELECT file_name, other_file FROM reached JOIN links ON member = target_file)
SELECT file_name, min(member) AS group_file, count(*) AS group_size FROM reached GROUP BY file_name"""


def similar_book_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group books into connected components, linking pairs with a cosine similarity of at least 0.8."""
    return related_books.similar_book_groups(*fit_corpus_model(spark, data_dir))


def approx_nearest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's approximate nearest neighbours with high recall, at a cost linear in corpus size."""
    return related_books.approx_nearest_books(*fit_corpus_model(spark, data_dir))


def approx_book_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's cosine similarity to the target, using hashing instead of a vocabulary."""
    return sketches.hashed_book_similarity(
        read_corpus(spark, data_dir), load_stop_words(spark, data_dir)
    )


def book_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus into twenty clusters of similar books."""
    return clusters.book_clusters(*fit_corpus_model(spark, data_dir))


def latent_similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten books nearest the target in latent semantic space, even if their terms differ."""
    return latent.latent_similar_books(*fit_model_for_target(spark, data_dir))
