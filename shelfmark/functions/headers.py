"""Column expressions that extract a book's header fields.

Each field uses the first match anywhere in the text. Catalogue fields are lenient and default to ``''``,
so every book is listed. Network fields are strict and default to null, so books with unreliable headers are excluded.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    trim,
)

from shelfmark.functions import patterns
from shelfmark.functions.words import null_to_empty


def regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group, or null if there is no match. The group must not match an empty string."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _clean_value(value: Column) -> Column:
    return trim(replace(null_to_empty(value), lit("\r")))


def _collapse_spaces(value: Column) -> Column:
    return trim(regexp_replace(value, patterns.SPACE + "+", " "))


def title(text: Column | str) -> Column:
    """Extract the labelled title, falling back to the title in the opening banner."""
    return _clean_value(
        coalesce(
            regexp_extract_or_null(text, patterns.TITLE),
            regexp_extract(text, patterns.BANNER_TITLE, 1),
        )
    )


def release_date(text: Column | str) -> Column:
    """Extract the raw release date (a word, an optional day and four digits) without validating it."""
    return _clean_value(regexp_extract(text, patterns.RELEASE_DATE, 1))


def extract_year(raw_date: Column | str) -> Column:
    """Extract the trailing four-digit year from a :func:`release_date` value, as a string."""
    return substring(raw_date, -4, 4)


def release_year(text: Column | str) -> Column:
    """Extract the year of the text's :func:`release_date`, as a string."""
    return extract_year(release_date(text))


def language(text: Column | str) -> Column:
    """Extract the declared language. A list of languages is returned as a single string."""
    return _clean_value(regexp_extract(text, patterns.LANGUAGE, 1))


def extract_encoding(text: Column | str) -> Column:
    """Extract the declared character set. It is informational only and never used for decoding."""
    return _clean_value(regexp_extract(text, patterns.ENCODING, 1))


def catalogue_fields(text: Column | str = "text") -> list[Column]:
    """Return the five catalogue fields as aliased columns."""
    return [
        title(text).alias("title"),
        release_date(text).alias("release_date"),
        language(text).alias("language"),
        extract_encoding(text).alias("encoding"),
        release_year(text).alias("release_year"),
    ]


def author(text: Column | str) -> Column:
    """Extract the author up to the first comma (``Doe, Jane`` becomes ``Doe``), or null if the label is missing."""
    return _collapse_spaces(regexp_extract_or_null(text, patterns.AUTHOR))


def extract_date_line(text: Column | str) -> Column:
    """Extract the rest of the line after the release date label, or null if the label is missing."""
    return _collapse_spaces(regexp_extract_or_null(text, patterns.DATE_LINE))


def parse_full_date(line: Column | str) -> Column:
    """Parse an :func:`extract_date_line` value; null unless the entire value is a valid date like ``March 1, 2011``.

    The month is looked up rather than parsed, so the session's date parser policy has no effect.
    """
    month_name, day, year = (
        regexp_extract(line, patterns.FULL_DATE, group) for group in (1, 2, 3)
    )
    month = array_position(lit(list(patterns.MONTHS)), lower(month_name))
    return concat(year, lit("-"), month.cast("string"), lit("-"), day).try_cast("date")
