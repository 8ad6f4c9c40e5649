"""SQL expressions and CTEs shared by the DuckDB query definitions."""

WHITESPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NON_NEWLINE_CHAR = r"[^\r\n\x{85}\x{2028}\x{2029}]"
RELEASE_DATE_PATTERN = (
    r"(?i)release date:[\t-\r ]*([a-z]+(?:[\t-\r ]+[0-9]{1,2})?,?[\t-\r ]+[0-9]{4})"
)

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''’.:"


def lower(text: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB's ``lower`` does not handle final sigma or dotted capital I."""
    final_sigma = f"([{_CASED}][{_CASE_IGNORABLE}]*)Σ([{_CASE_IGNORABLE}]*(?:[^{_CASED}{_CASE_IGNORABLE}]|$))"
    return rf"lower(replace(regexp_replace({text}, '{final_sigma}', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))"


def words(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^ \t\n\r\f]+')"


def strip_non_letters_sql(text: str) -> str:
    return rf"regexp_replace(coalesce({text}, ''), '[^a-zA-Z \r\n]', '', 'g')"


def tokenize_sql(text: str) -> str:
    return rf"regexp_extract_all({lower(text)}, '[\p{{L}}\p{{N}}_]+')"


def _extract_field_sql(pattern: str) -> str:
    return f"trim(replace(regexp_extract(coalesce(text, ''), '{pattern}', 1), chr(13), ''), ' ')"


def _extract_nullable_field_sql(pattern: str) -> str:
    return f"trim(regexp_replace(nullif(regexp_extract(text, '{pattern}', 1), ''), '{WHITESPACE}+', ' ', 'g'), ' ')"


_LABELLED_TITLE = rf"(?i)title:[\t-\r ]*({NON_NEWLINE_CHAR}+)"
_BANNER_TITLE = rf"(?i)the project [a-z]+ ee?book of ({NON_NEWLINE_CHAR}*?)[,\n]"
TITLE = f"if(regexp_matches(text, '{_LABELLED_TITLE}'), {_extract_field_sql(_LABELLED_TITLE)}, {_extract_field_sql(_BANNER_TITLE)})"
RELEASE_DATE = _extract_field_sql(RELEASE_DATE_PATTERN)
RELEASE_YEAR = f"regexp_extract({RELEASE_DATE}, '[0-9]{{4}}')"
LANGUAGE = _extract_field_sql(r"(?i)language:[\t-\r ]*([^\n]+)")
ENCODING = _extract_field_sql(r"(?i)character set encoding:[\t-\r ]*([^\n]+)")
FIELDS = f"""{TITLE} AS title, {RELEASE_DATE} AS release_date, {LANGUAGE} AS language,
    {ENCODING} AS encoding, {RELEASE_YEAR} AS release_year"""
CATALOGUE = f"catalogue AS (SELECT file_name, {FIELDS} FROM book_files)"

AUTHOR = _extract_nullable_field_sql(rf"(?i)author:{WHITESPACE}*([^,\n]+)")
DATE_LINE = _extract_nullable_field_sql(rf"(?i)release date:{WHITESPACE}*([^\n]+)")
FULL_DATE = f"""CASE WHEN regexp_full_match({DATE_LINE}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}')
    AND {DATE_LINE} NOT LIKE '%0000' THEN try_strptime({DATE_LINE}, '%B %d, %Y')::DATE END"""

_START_MARKER_SPLIT = (
    rf"regexp_split_to_array(coalesce(text, ''), '(?i)\*\*\*{WHITESPACE}*start of')"
)
BODY = rf"regexp_split_to_array(coalesce({_START_MARKER_SPLIT}[2], {_START_MARKER_SPLIT}[1]), '(?i)\*\*\*{WHITESPACE}*end of')[1]"
BODY_TOKENS = tokenize_sql(BODY)

TFIDF = f"""
term_counts AS (
    SELECT file_name, term, count(*) AS tf
    FROM (SELECT file_name, unnest({BODY_TOKENS}) AS term FROM books)
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL),
model AS (
    SELECT term, sum(tf)::BIGINT AS total_count, count(*) AS doc_freq,
           ln(((SELECT count(*) FROM books) + 1) / (count(*) + 1)) AS idf
    FROM term_counts GROUP BY term ORDER BY total_count DESC, term LIMIT 262144),
weights AS (SELECT file_name, term, tf, tf * idf AS weight FROM term_counts JOIN model USING (term)),
units AS (
    SELECT file_name, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY file_name)) AS unit
    FROM weights WHERE weight > 0)"""
CORPUS_TFIDF = f"books AS (FROM book_files), {TFIDF}"

VALID_DELIVERIES = """valid AS (
    SELECT DISTINCT * FROM book_arrivals
    WHERE file_name IS NOT NULL AND modified_at IS NOT NULL AND change_kind IN ('put', 'delete'))"""
PUTS = "puts AS (SELECT DISTINCT * FROM book_arrivals WHERE change_kind = 'put')"


def author_years_sql(books_table: str = "book_files") -> str:
    """Build SQL that selects the distinct, non-null author-year pairs from a books table."""
    return f"""SELECT DISTINCT * FROM (SELECT {AUTHOR} AS author, year({FULL_DATE})::INT AS release_year FROM {books_table})
    WHERE author IS NOT NULL AND release_year IS NOT NULL"""


def edges(table: str) -> str:
    """Build SQL that self-joins an author-year table to link different authors at most five years apart."""
    return f"""SELECT a.author AS author1, b.author AS author2, a.release_year AS year1, b.release_year AS year2
    FROM {table} a JOIN {table} b ON a.author <> b.author AND abs(a.release_year - b.release_year) <= 5"""


NETWORK = f"records AS ({author_years_sql()}), edges AS ({edges('records')})"


def rank_sql(score: str, tiebreaker: str, per: str | None = None) -> str:
    """Build SQL for a ``rank`` column, ordered by descending rounded score and then by ``tiebreaker``."""
    partition_clause = f"PARTITION BY {per} " if per else ""
    return f"(row_number() OVER ({partition_clause}ORDER BY round({score}, 6) DESC, {tiebreaker}))::INT AS rank"
