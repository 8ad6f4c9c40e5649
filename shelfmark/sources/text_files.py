"""Line and whole-file readers for plain text, with source file metadata.

A path may be a folder tree, a glob or a single file. Empty files are skipped, as are files and folders whose
names start with ``_`` or ``.``. Bytes are decoded as UTF-8, with each invalid sequence replaced by U+FFFD.

Three columns identify a row's source file: ``original_name`` is the full URI, ``file_name`` is the URI's last
segment (still percent-encoded), and ``file_path`` is the decoded path relative to the input folder.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftleft,
    spark_partition_id,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from shelfmark.sources import storage

# File extensions that Spark and Hadoop use to select a compression codec.
COMPRESSED_FILE_PATTERN = (
    r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd|passthrough)$"
)
LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

Reader = DataFrameReader | DataStreamReader


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(raw_bytes.cast("string"))


def _with_file_metadata(scan_df: DataFrame, path: str, *columns: Column) -> DataFrame:
    uri = col("_metadata.file_path")
    relative_uri = substr(uri, lit(len(storage.folder_uri(scan_df.sparkSession, path))))
    # Spark's file listing does not exclude some hidden names, such as "_metadata" and "_a=b".
    is_hidden = relative_uri.contains("/_") | relative_uri.contains("/.")
    # url_decode treats "+" as a space, which is correct for web forms but not for paths.
    file_path = url_decode(replace(substr(relative_uri, lit(2)), lit("+"), lit("%2B")))
    return scan_df.filter(~is_hidden).select(
        file_path.alias("file_path"),
        uri.alias("original_name"),
        substring_index(uri, "/", -1).alias("file_name"),
        *columns,
    )


def _scan_files(spark: SparkSession, path: str, name_pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return reader.load(path).filter(col("length") > 0)


def _scan_lines(
    create_reader: Callable[[], Reader], path: str, decompress: bool, place: Column
) -> DataFrame:
    """Return one row per line, with its text in ``line`` and its sort key in ``place``.

    Spark's text reader decompresses any file with a compression extension. Unless ``decompress`` is set, those
    few files are excluded from the text scan and read whole as binary files.
    """
    text_df = (
        create_reader().schema("value string").text(path, recursiveFileLookup=True)
    )
    columns = place.alias("place"), decode_utf8(col("value")).alias("line")
    if decompress:
        return _with_file_metadata(text_df, path, *columns)

    has_codec_extension = col("_metadata.file_name").rlike(COMPRESSED_FILE_PATTERN)
    binary_df = (
        create_reader()
        .format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(path)
    )
    content = regexp_replace(decode_utf8(col("content")), "^\ufeff", "")
    lines = posexplode(regexp_extract_all(content, lit(LINE_PATTERN), 1)).alias(
        "place", "line"
    )
    return _with_file_metadata(
        text_df.filter(~has_codec_extension), path, *columns
    ).union(_with_file_metadata(binary_df.filter(has_codec_extension), path, lines))


def read_lines(spark: SparkSession, path: str, decompress: bool = False) -> DataFrame:
    """Read one row per line into ``line``. Large files are split across tasks unless they have a compression extension.

    LF, CR and CRLF are all line terminators, and a leading byte-order mark is stripped. By default files are read
    as is, regardless of extension; set ``decompress`` to decompress those with extensions such as ``.gz``.
    """
    return _scan_lines(lambda: spark.read, path, decompress, place=lit(0)).drop("place")


def read_ordered_lines(
    spark: SparkSession, path: str, decompress: bool = False
) -> DataFrame:
    """Read lines with a sort key, ``place``, that increases within each file and requires no shuffle.

    Spark exposes split offsets but not line offsets, so the key combines the split offset with the row's
    index in its partition. Only a file's last split shares a partition with other files.
    """
    row_index = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    return _scan_lines(
        lambda: spark.read,
        path,
        decompress,
        place=2 * col("_metadata.file_block_start") + row_index,
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 1000,
    decompress: bool = False,
) -> DataFrame:
    """Stream lines from files arriving in a folder tree, parsed as in :func:`read_lines`."""

    def create_reader() -> Reader:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)

    return _scan_lines(create_reader, folder, decompress, place=lit(0)).select("line")


def read_books(spark: SparkSession, path: str, name_pattern: str = "*") -> DataFrame:
    """Read one row per file whose name matches the glob, with its full ``text`` and ``modified_at`` in UTC.

    Line endings and any byte-order mark are preserved.
    """
    text = decode_utf8(col("content")).alias("text")
    modified_at = convert_timezone(
        None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
    )
    return _with_file_metadata(
        _scan_files(spark, path, name_pattern),
        path,
        text,
        modified_at.alias("modified_at"),
    )


def file_provenance(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's ``file_path``, ``original_name``, ``file_name`` and line count, ``n_lines``."""
    line_counts_df = (
        read_lines(spark, path)
        .groupBy("original_name")
        .agg(count("*").alias("n_lines"))
    )
    # Use the file listing to include files that contain only a byte-order mark. Listing does not open any files.
    files_df = _with_file_metadata(_scan_files(spark, path, "*"), path)
    return files_df.join(line_counts_df, "original_name", "left").select(
        "file_path",
        "original_name",
        "file_name",
        coalesce("n_lines", lit(0)).alias("n_lines"),
    )
