"""Text preprocessing, TF-IDF, keyword and topic queries over ``book_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from shelfmark.functions import cleaning
from shelfmark.operators import keywords, latent, topics
from shelfmark.operators import tfidf as weighting
from shelfmark.queries import sql_parts as sql
from shelfmark.queries.inputs import fit_corpus_model, load_stop_words, read_corpus

STRIP_BOILERPLATE_SQL = f"SELECT file_name, {sql.BODY} AS body FROM book_files"


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the archive's header and footer from each book."""
    return read_corpus(spark, data_dir).select(
        "file_name", cleaning.extract_body("text").alias("body")
    )


NORMALIZE_TEXT_SQL = f"""
SELECT file_name, coalesce(array_to_string({sql.BODY_TOKENS}, ' '), '') AS clean_text FROM book_files"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each book's body and collapse punctuation and whitespace into single spaces."""
    clean_text = array_join(cleaning.tokenize_body(), " ")
    return read_corpus(spark, data_dir).select(
        "file_name", clean_text.alias("clean_text")
    )


TOKENIZE_SQL = f"SELECT file_name, {sql.BODY_TOKENS} AS words_raw FROM book_files"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each book's body, preserving token order."""
    return weighting.tokenize(read_corpus(spark, data_dir)).withColumnRenamed(
        "tokens", "words_raw"
    )


REMOVE_STOP_WORDS_SQL = f"""
SELECT file_name, [word FOR word IN words_raw IF NOT list_contains(stop_list, word)] AS words
FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list FROM ({TOKENIZE_SQL}))"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each book's body and remove stop words, preserving token order."""
    tokenized = weighting.tokenize(read_corpus(spark, data_dir))
    return weighting.remove_stop_words(
        tokenized, load_stop_words(spark, data_dir)
    ).withColumnRenamed("tokens", "words")


VOCABULARY_SQL = f"WITH {sql.CORPUS_TFIDF} SELECT term, total_count FROM model"


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms with their total counts."""
    model, _ = fit_corpus_model(spark, data_dir)
    return model.terms.select("term", "total_count")


INVERSE_DOCUMENT_FREQUENCY_SQL = (
    f"WITH {sql.CORPUS_TFIDF} SELECT term, doc_freq, idf FROM model"
)


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vocabulary term's document frequency and IDF weight."""
    model, _ = fit_corpus_model(spark, data_dir)
    return model.terms.select("term", "doc_freq", "idf")


TERM_FREQUENCIES_SQL = (
    f"WITH {sql.CORPUS_TFIDF} SELECT file_name, term, tf FROM weights"
)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary term in each book."""
    model, books = fit_corpus_model(spark, data_dir)
    return model.weigh(weighting.tokenize(books)).select("file_name", "term", "tf")


TFIDF_SQL = f"WITH {sql.CORPUS_TFIDF} SELECT file_name, term, weight FROM weights"


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's TF-IDF vector, one row per term."""
    model, books = fit_corpus_model(spark, data_dir)
    return model.weigh(weighting.tokenize(books)).select("file_name", "term", "weight")


VECTOR_NORMS_SQL = f"""
WITH {sql.CORPUS_TFIDF}
SELECT file_name, sqrt(coalesce(sum(weight * weight), 0)) AS norm
FROM books LEFT JOIN weights USING (file_name) GROUP BY file_name"""


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each book's TF-IDF vector."""
    return weighting.vector_norms(*fit_corpus_model(spark, data_dir))


BOOK_KEYWORDS_SQL = f"""
WITH {sql.CORPUS_TFIDF}
SELECT file_name, {sql.rank_sql("weight", "term", per="file_name")}, term, weight FROM weights QUALIFY rank <= 10"""


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top ten terms by TF-IDF weight."""
    return keywords.book_keywords(*fit_corpus_model(spark, data_dir))


TERM_TRENDS_BY_YEAR_SQL = f"""
WITH {sql.CORPUS_TFIDF}, {sql.CATALOGUE}
SELECT release_year, {sql.rank_sql("total_weight", "term", per="release_year")}, term, total_weight, n_books
FROM (SELECT release_year, term, sum(weight) AS total_weight, count(*) AS n_books
      FROM weights JOIN catalogue USING (file_name) GROUP BY ALL)
QUALIFY rank <= 10"""


def term_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by total TF-IDF weight for each release year."""
    return keywords.term_trends_by_year(*fit_corpus_model(spark, data_dir))


VOCABULARY_COVERAGE_SQL = f"""
WITH {sql.CORPUS_TFIDF},
places AS (
    SELECT term, sum(tf) AS n, row_number() OVER (ORDER BY sum(tf) DESC, term) AS place FROM term_counts GROUP BY term),
rarest AS (SELECT max(place) AS place FROM term_counts JOIN places USING (term) GROUP BY file_name)
SELECT vocab_size,
       (SELECT count(*) FROM places WHERE place <= vocab_size) AS n_terms,
       (SELECT coalesce(sum(n), 0) FROM places WHERE place <= vocab_size)::BIGINT AS kept_occurrences,
       (SELECT coalesce(sum(n), 0) FROM places WHERE place > vocab_size)::BIGINT AS lost_occurrences,
       (SELECT count(*) FROM rarest WHERE place <= vocab_size) AS n_books_whole
FROM (SELECT unnest({list(keywords.COVERAGE_SIZES)}) AS vocab_size)"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure corpus coverage at five vocabulary sizes."""
    return keywords.vocabulary_coverage(
        read_corpus(spark, data_dir), load_stop_words(spark, data_dir)
    )


def book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's distribution over twenty learned topics, with each topic's top terms."""
    return topics.learn_topics(*fit_corpus_model(spark, data_dir)).labelled_shares()


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms of each learned topic, with their probabilities."""
    return topics.learn_topics(*fit_corpus_model(spark, data_dir)).terms


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five semantically related terms per term, for query expansion."""
    return latent.related_terms(*fit_corpus_model(spark, data_dir))
