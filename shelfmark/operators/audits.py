"""Data quality checks for ingested files and analysis inputs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    substring,
    when,
)

from shelfmark.functions import headers, patterns
from shelfmark.functions.words import null_to_empty
from shelfmark.sources.text_files import decode_utf8

UTF8_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def corpus_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``source, n_rows, n_files``: the row count and exact distinct file count for each source."""
    counts = (
        df.agg(
            lit(name).alias("source"),
            count("*").alias("n_rows"),
            count_distinct("file_name").alias("n_files"),
        )
        for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, counts)


def encoding_audit(files: DataFrame) -> DataFrame:
    """Summarize files by their ``declared`` header encoding and the ``actual`` one detected from ``raw_bytes``."""
    raw = col("raw_bytes")
    size = octet_length(raw)
    actual = (
        when(size == 0, "empty")
        .when(~is_valid_utf8(raw.cast("string")), "other")
        .when(length(raw.cast("string")) == size, "ascii")
        .otherwise("utf8")
    )
    return files.groupBy(
        headers.extract_encoding(decode_utf8(raw)).alias("declared"),
        actual.alias("actual"),
    ).agg(
        count("*").alias("n_files"),
        count_if(substring(raw, 1, 3) == lit(UTF8_BYTE_ORDER_MARK)).alias("n_with_bom"),
        F.sum(size).alias("n_bytes"),
    )


def network_input_audit(books: DataFrame) -> DataFrame:
    """Label each book with a ``status``: accepted into the author network, or the reason for rejection.

    ``catalogue_date_only`` marks a date that is valid for the catalogue but not for the network.
    """
    fields = books.withColumns(
        {
            "author": headers.author("text"),
            "date_text": headers.extract_date_line("text"),
        }
    )
    status = (
        when(null_to_empty("text") == "", "no_text")
        .when(col("author").isNull(), "no_author")
        .when(col("date_text").isNull(), "no_date")
        .when(headers.parse_full_date("date_text").isNotNull(), "accepted")
        .when(col("text").rlike(patterns.RELEASE_DATE), "catalogue_date_only")
        .otherwise("unreadable_date")
    )
    return fields.select("file_name", status.alias("status"), "author", "date_text")
