"""Schemas and readers for the archive's tables, each a ``<name>.parquet`` file or folder in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources import storage

SCHEMAS = {
    "book_files": "file_name string, text string, modified_at timestamp_ntz",
    "text_lines": "file_name string, byte_offset bigint, line string",
    "lyric_lines": "file_name string, byte_offset bigint, line string",
    "folder_files": "file_path string, raw_bytes binary, modified_at timestamp_ntz",
    "book_arrivals": (
        "delivery_id bigint, file_name string, change_kind string, "
        "modified_at timestamp_ntz, arrived_at timestamp_ntz, text string"
    ),
    "stop_words": "word string",
    "similarity_requests": "request_id bigint, target_file string",
    "search_phrases": "phrase_id bigint, phrase string",
}

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    return storage.join_path(data_dir, f"{table_name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(
    spark: SparkSession, path: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read Parquet data using the declared schema of ``table_name``.

    Set ``spread`` when all of the text will be processed. Input too small to provide one split per core
    is then repartitioned, at the cost of one shuffle; larger input keeps its partitioning.
    """
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if spread and storage.size_in_bytes(df) < parallelism * MIN_SPLIT_BYTES:
        return df.repartition(parallelism)
    return df


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a table from a data folder."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name, spread)


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a Parquet file, or the files arriving in a folder, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if storage.is_file(spark, path):
        # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
