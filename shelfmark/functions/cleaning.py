"""Body extraction and tokenization for raw book text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, lit, lower, regexp_extract_all, split

from shelfmark.functions import patterns
from shelfmark.functions.words import null_to_empty


def extract_body(text: Column | str) -> Column:
    """Strip the archive's header and footer from the text.

    The body runs from the first start marker to the next start or end marker. Either marker may be
    missing. The rest of the start marker's line is included in the body.
    """
    segments = split(null_to_empty(text), patterns.BODY_START, 3)
    after_header = element_at(F.slice(segments, 1, 2), -1)
    return split(after_header, patterns.BODY_END, 2)[0]


def tokens(text: Column | str) -> Column:
    """Extract lowercased runs of Unicode letters, numbers and underscores, preserving order and duplicates."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(patterns.TOKEN), 0)


def tokenize_body(text: Column | str = "text") -> Column:
    """Extract a book's body and tokenize it."""
    return tokens(extract_body(text))
