"""Table reader, shared column helpers and word pattern for training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2, struct, unhex

from shelfmark.sources import storage
from shelfmark.sources.tables import MIN_SPLIT_BYTES, table_path

# Java regex for a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"\S+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning if it has fewer splits than cores but is large enough to benefit."""
    df = spark.read.parquet(table_path(data_dir, name))
    cores = spark.sparkContext.defaultParallelism
    is_underpartitioned = (
        MIN_SPLIT_BYTES // 4 < storage.size_in_bytes(df) < cores * MIN_SPLIT_BYTES
    )
    return (
        df.repartition(cores)
        if is_underpartitioned and len(df.inputFiles()) < cores
        else df
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with an operator's internal columns."""
    return struct("*").alias("row")


def digest(value: Column) -> Column:
    """Return the SHA-256 of a string as 32 bytes."""
    return unhex(sha2(value, 256))
