"""Read and write word counts as sorted ``word<TAB>count`` text.

The files are plain text rather than CSV so that quotes, backslashes and the word ``null`` are preserved
verbatim. Concatenating the part files in name order gives a single list sorted by word in byte order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    split,
    split_part,
    substring_index,
    when,
)

from shelfmark.plans.joins import broadcast_if_small
from shelfmark.plans.scratch import materialize
from shelfmark.sources import storage

LINES_PER_FILE = 1_000_000
WHOLE_READ_BYTES = 32 * 1024 * 1024
BYTE_ORDER_MARK = "\ufeff"


def write_counts(counts: DataFrame, folder: str) -> None:
    """Write ``word, count`` rows to a new directory. ``_SUCCESS`` is created only after all part files are written."""
    storage.require_absent(counts.sparkSession, folder)
    lines = counts.orderBy("word").select(
        concat_ws("\t", "word", col("count").cast("string"))
    )
    lines.write.options(
        maxRecordsPerFile=LINES_PER_FILE, **storage.SUCCESS_MARKER_OPTIONS
    ).text(folder)


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory into a ``line`` column, preserving any BOM (U+FEFF) at the start of a part file.

    Spark's line reader drops a leading BOM, so small directories are read in ``wholetext`` mode. In large
    ones, the BOM is restored for part files whose lines add up to fewer bytes than the file size.
    """
    part_files = spark.read.text(folder, wholetext=True)
    if storage.size_in_bytes(part_files) <= WHOLE_READ_BYTES:
        return part_files.select(explode(split("value", "\n")).alias("line"))

    lines = spark.read.text(folder, lineSep="\n").select("value", "_metadata.*")
    lines = lines.withColumn("nth", monotonically_increasing_id())
    dropped_boms = (
        lines.groupBy("file_path", "file_size")
        .agg(
            F.min(when(col("file_block_start") == 0, col("nth"))).alias("nth"),
            F.sum(octet_length("value") + 1).alias("n_read"),
        )
        .filter(col("n_read") < col("file_size"))
        .select("file_path", "nth", lit(BYTE_ORDER_MARK).alias("lost"))
    )
    restored_lines = lines.join(
        broadcast_if_small(materialize(dropped_boms)), ["file_path", "nth"], "left"
    )
    return restored_lines.select(concat_ws("", "lost", "value").alias("line"))


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``word, count`` rows from a directory with a ``_SUCCESS`` marker. Malformed lines raise an error."""
    if not storage.exists(spark, storage.join_path(folder, storage.SUCCESS_MARKER)):
        raise FileNotFoundError(f"No complete word counts in {folder}")
    lines = _read_lines(spark, folder).filter(col("line") != "")
    count = split_part("line", lit("\t"), lit(2)).try_cast("bigint")
    parse_error = raise_error(concat(lit("Not a word<TAB>count line: "), "line"))
    return lines.select(
        substring_index("line", "\t", 1).alias("word"),
        coalesce(count, parse_error).alias("count"),
    )
