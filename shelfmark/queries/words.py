"""Word counts over ``text_lines`` and ``lyric_lines``."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.words import WordRule, keep_letters
from shelfmark.jobs.word_count import merge_word_counts, run_word_count
from shelfmark.operators import sketches, word_counts
from shelfmark.plans.scratch import scratch_path
from shelfmark.queries import sql_parts as sql
from shelfmark.queries.inputs import load_stop_words, read_corpus
from shelfmark.sources.count_files import read_counts, write_counts
from shelfmark.sources.tables import read_table, table_path

LARGE_BOOK = "200.txt"

_WORDS_BY_RULE = {
    WordRule.PLAIN: sql.words("line"),
    WordRule.LOWER: sql.words(sql.lower("line")),
    WordRule.LETTERS: sql.words(sql.strip_non_letters_sql("line")),
    WordRule.LETTERS_LOWER: sql.words(f"lower({sql.strip_non_letters_sql('line')})"),
}


def _counts_sql(rule: WordRule, source: str = "text_lines") -> str:
    occurrences_sql = f"SELECT unnest({_WORDS_BY_RULE[rule]}) AS word FROM {source}"
    return f"SELECT word, count(*) AS count FROM ({occurrences_sql}) GROUP BY 1"


def _word_positions_sql(rule: WordRule) -> str:
    return f"""SELECT file_name, byte_offset, unnest(range(len(words)))::INT AS position, unnest(words) AS word
    FROM (SELECT *, {_WORDS_BY_RULE[rule]} AS words FROM text_lines)"""


def _read_lines(
    spark: SparkSession, data_dir: str, table: str = "text_lines"
) -> DataFrame:
    return read_table(spark, data_dir, table, spread=True)


WORD_COUNT_SQL = _counts_sql(WordRule.PLAIN)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, preserving case and punctuation."""
    return word_counts.count_words(_read_lines(spark, data_dir))


WORD_COUNT_LOWER_SQL = _counts_sql(WordRule.LOWER, "lyric_lines")


def word_count_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lowercased words in ``lyric_lines``."""
    return word_counts.count_words(
        _read_lines(spark, data_dir, "lyric_lines"), WordRule.LOWER
    )


WORD_COUNT_LETTERS_SQL = _counts_sql(WordRule.LETTERS)


def word_count_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after stripping non-letters, preserving case."""
    return word_counts.count_words(_read_lines(spark, data_dir), WordRule.LETTERS)


WORD_COUNT_LETTERS_LOWER_SQL = _counts_sql(WordRule.LETTERS_LOWER)


def word_count_letters_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after stripping non-letters and lowercasing."""
    return word_counts.count_words(_read_lines(spark, data_dir), WordRule.LETTERS_LOWER)


SINK_WORD_COUNTS_SQL = _counts_sql(WordRule.PLAIN, "lyric_lines")


def sink_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``lyric_lines`` word counts as tab-separated text and read them back."""
    output_dir = scratch_path(spark, "counts")
    write_counts(
        word_counts.count_words(_read_lines(spark, data_dir, "lyric_lines")), output_dir
    )
    return read_counts(spark, output_dir)


WORD_COUNT_JOB_SQL = WORD_COUNT_SQL


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-count job, preserving case and punctuation."""
    return run_word_count(
        spark, table_path(data_dir, "text_lines"), scratch_path(spark, "counts")
    )


WORD_COUNT_LOWER_JOB_SQL = WORD_COUNT_LOWER_SQL


def word_count_lower_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-count job on lowercased ``lyric_lines``."""
    return run_word_count(
        spark,
        table_path(data_dir, "lyric_lines"),
        scratch_path(spark, "counts"),
        WordRule.LOWER,
    )


WORD_COUNT_LETTERS_JOB_SQL = WORD_COUNT_LETTERS_SQL


def word_count_letters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-count job, stripping non-letters and preserving case."""
    return run_word_count(
        spark,
        table_path(data_dir, "text_lines"),
        scratch_path(spark, "counts"),
        WordRule.LETTERS,
    )


WORD_COUNT_LETTERS_LOWER_JOB_SQL = WORD_COUNT_LETTERS_LOWER_SQL


def word_count_letters_lower_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-count job, stripping non-letters and lowercasing."""
    input_path = table_path(data_dir, "text_lines")
    return run_word_count(
        spark, input_path, scratch_path(spark, "counts"), WordRule.LETTERS_LOWER
    )


WORD_COUNT_ONE_FILE_JOB_SQL = _counts_sql(
    WordRule.LETTERS, f"text_lines WHERE file_name = '{LARGE_BOOK}'"
)


def word_count_one_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-count job on ``LARGE_BOOK`` only, stripping non-letters."""
    input_path = table_path(data_dir, "text_lines")
    return run_word_count(
        spark,
        input_path,
        scratch_path(spark, "counts"),
        WordRule.LETTERS,
        only_file=LARGE_BOOK,
    )


WORD_COUNT_MERGE_SQL = f"""
SELECT word, coalesce(stored.count, 0) AS count_before, coalesce(batch.count, 0) AS count_added,
       count_before + count_added AS count
FROM ({WORD_COUNT_SQL}) stored FULL JOIN ({SINK_WORD_COUNTS_SQL}) batch USING (word)"""


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``lyric_lines`` as a new batch into the stored ``text_lines`` word counts."""
    totals_dir = scratch_path(spark, "counts")
    run_word_count(spark, table_path(data_dir, "text_lines"), totals_dir)
    batch_path = table_path(data_dir, "lyric_lines")
    return merge_word_counts(
        spark,
        batch_path,
        scratch_path(spark, "totals"),
        "lyrics",
        start_from=totals_dir,
    )


SPLIT_WORDS_SQL = _word_positions_sql(WordRule.PLAIN)


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence, with its file, line offset and position."""
    return word_counts.split_words(_read_lines(spark, data_dir))


STRIP_NON_LETTERS_SQL = (
    f"SELECT file_name, {sql.strip_non_letters_sql('text')} AS text FROM book_files"
)


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip all characters except ASCII letters, spaces and line breaks from each book."""
    return read_corpus(spark, data_dir).select(
        "file_name", keep_letters("text").alias("text")
    )


WORD_RULE_COMPARISON_SQL = " UNION ALL ".join(
    f"""SELECT '{rule.value}' AS rule, coalesce(sum(count), 0)::BIGINT AS n_words, count(*) AS n_distinct,
    count(*) FILTER (count = 1) AS n_once FROM ({_counts_sql(rule)})"""
    for rule in WordRule
)


def word_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total word count and vocabulary size across the four tokenization rules."""
    return word_counts.compare_rules(_read_lines(spark, data_dir))


TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name, {sql.rank_sql("count", "word", per="file_name")}, word, count,
       count / sum(count) OVER (PARTITION BY file_name) AS share
FROM (SELECT file_name, word, count(*) AS count FROM ({_word_positions_sql(WordRule.LETTERS_LOWER)})
      WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY ALL)
QUALIFY rank <= 10"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's ten most frequent words, excluding stop words."""
    return word_counts.top_words_per_file(
        _read_lines(spark, data_dir), load_stop_words(spark, data_dir)
    )


WORD_RANK_COVERAGE_SQL = f"""
SELECT word, count, row_number() OVER ranking AS rank, sum(count) OVER ranking / sum(count) OVER () AS cumulative_share
FROM ({WORD_COUNT_LETTERS_LOWER_SQL}) WINDOW ranking AS (ORDER BY count DESC, word)"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency and compute their cumulative share of all occurrences."""
    return word_counts.rank_coverage(word_count_letters_lower(spark, data_dir))


WORD_PAIR_COUNTS_SQL = f"""
SELECT word1, word2, count(*) AS count
FROM (SELECT word AS word1, lead(word) OVER (PARTITION BY file_name ORDER BY byte_offset, position) AS word2
      FROM ({_word_positions_sql(WordRule.LETTERS_LOWER)}))
WHERE word2 IS NOT NULL GROUP BY ALL"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams, including those that span line breaks."""
    return word_counts.count_word_pairs(_read_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per file and overall."""
    return sketches.approx_distinct_words(_read_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of all occurrences, with estimated counts."""
    return sketches.approx_frequent_words(_read_lines(spark, data_dir))
