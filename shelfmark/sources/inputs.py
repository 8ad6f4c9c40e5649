"""Input readers for the jobs. Paths ending in ``.parquet`` are read as tables, all others as plain text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when

from shelfmark.plans.joins import broadcast_if_small
from shelfmark.plans.scratch import materialize
from shelfmark.sources import text_files
from shelfmark.sources.tables import read_parquet, stream_parquet


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def load_lines(
    spark: SparkSession,
    path: str,
    only_file: str | None = None,
    decompress: bool = False,
) -> DataFrame:
    """Load ``file_name, line`` rows, optionally filtered to files with the base name ``only_file``."""
    file_filter = col("file_name") == only_file
    if _is_parquet_path(path):
        lines = read_parquet(spark, path, "text_lines", spread=True)
    else:
        lines = text_files.read_lines(spark, path, decompress)
        file_filter |= substring_index("file_path", "/", -1) == only_file
    return (lines if only_file is None else lines.filter(file_filter)).select(
        "file_name", "line"
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Return a streaming DataFrame with a ``line`` column, reading files as they arrive at ``path``."""
    if _is_parquet_path(path):
        return stream_parquet(spark, path, "text_lines", files_per_batch)
    return text_files.stream_lines(spark, path, files_per_batch)


def load_books(
    spark: SparkSession, path: str, name_pattern: str = "*", skip_empty: bool = False
) -> DataFrame:
    """Load one ``file_name, text, modified_at`` row per book. ``name_pattern`` filters plain-text files only.

    ``file_name`` is the base name, or the path relative to the input if that name occurs in several directories.
    Parquet rows with null or empty text are kept unless ``skip_empty`` is set; Spark always skips empty files.
    """
    if _is_parquet_path(path):
        books = read_parquet(spark, path, "book_files", spread=True)
        return books.filter(col("text") != "") if skip_empty else books

    books = text_files.read_books(spark, path, name_pattern)
    duplicate_names = materialize(
        books.groupBy("file_name").count().filter(col("count") > 1)
    )
    if not duplicate_names.isEmpty():
        file_name = when(col("count").isNull(), col("file_name")).otherwise(
            col("file_path")
        )
        books = books.join(
            broadcast_if_small(duplicate_names), "file_name", "left"
        ).withColumn("file_name", file_name)
    return books.select("file_name", "text", "modified_at")
