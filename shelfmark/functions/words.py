"""The four tokenization rules for word counts."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from shelfmark.functions import patterns


class WordRule(Enum):
    """Normalization applied before splitting on whitespace. The examples show the output for ``We're``."""

    PLAIN = "plain"  # We're
    LOWER = "lower"  # we're
    LETTERS = "letters"  # Were
    LETTERS_LOWER = "letters_lower"  # were

    @property
    def letters_only(self) -> bool:
        return self in (WordRule.LETTERS, WordRule.LETTERS_LOWER)

    @property
    def lowercase(self) -> bool:
        return self in (WordRule.LOWER, WordRule.LETTERS_LOWER)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def keep_letters(text: Column | str) -> Column:
    """Keep only ASCII letters, spaces and line endings. Words separated by hyphens or tabs are concatenated."""
    return regexp_replace(null_to_empty(text), patterns.NON_LETTERS, "")


def words(text: Column | str, rule: WordRule = WordRule.PLAIN) -> Column:
    """Split text into words using ``rule``, preserving order. The array is never null and has no empty strings."""
    normalized = keep_letters(text) if rule.letters_only else null_to_empty(text)
    if rule.lowercase:
        normalized = lower(normalized)
    return regexp_extract_all(normalized, lit(patterns.WORD), 0)
