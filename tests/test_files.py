"""Tests for reading directories of text files and writing word counts."""

import gzip
import os
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, spark_partition_id

from shelfmark.sources import count_files, text_files
from shelfmark.sources.count_files import read_counts, write_counts
from shelfmark.sources.inputs import load_books
from shelfmark.sources.stop_words import default_stop_words
from shelfmark.streaming.words import RunningWordCounts
from tests.helpers import assert_same_rows, rows_of, read_table_rows, table

# The invalid UTF-8 bytes are synthetic test data.
FILES = {
    "a b+c%.txt": b"one\r\ntwo\rthree\n\nlast",
    "sub/bom.txt": b"\xef\xbb\xbfcaf\xe9\n",
    "sub/year=1/bom.txt": b"\xef\xbb\xbf",
    "upper.TXT": b"\n",
    "empty.txt": b"",
    "_hidden.txt": b"no",
    "_a=b/hidden.txt": b"no",
    "sub/.hidden/x.txt": b"no",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("files") / "_my shelf"
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, (86_400, 86_400))
    return root


def test_read_lines_reads_all_non_hidden_files(spark, folder):
    lines = text_files.read_lines(spark, str(folder)).select("line")
    assert_same_rows(lines, zip(["one", "two", "three", "", "last", "caf\ufffd", ""]))


def test_read_books_preserves_line_endings_and_bom(spark, folder):
    books = text_files.read_books(spark, f"file://{folder}/", "*.txt")
    assert dict(books.select("file_path", "text").collect()) == {
        "a b+c%.txt": "one\r\ntwo\rthree\n\nlast",
        "sub/bom.txt": "\ufeffcaf\ufffd\n",
        "sub/year=1/bom.txt": "\ufeff",
    }
    assert books.first().modified_at == datetime(1970, 1, 2)


@pytest.mark.parametrize("path", ["sub/bom.txt", "sub/b*.txt"])
def test_read_lines_accepts_single_file_or_glob(spark, folder, path):
    lines = text_files.read_lines(spark, str(folder / path))
    assert rows_of(lines.select("file_path", "line")) == [("bom.txt", "caf\ufffd")]


def test_read_ordered_lines_preserves_order_across_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "64")
    configure("spark.sql.files.openCostInBytes", "1")
    files = {
        "long": [""] * 150 + [str(i) for i in range(150)],
        "short": list("abcdefghijklmnop"),
        "tiny": ["z"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))

    rows = sorted(
        rows_of(
            text_files.read_ordered_lines(spark, str(tmp_path)).select(
                "file_name", "place", "line"
            )
        )
    )
    assert [(name, line) for name, _, line in rows] == [
        (name, line) for name in files for line in files[name]
    ]
    assert len({row[:2] for row in rows}) == len(rows)


def test_plain_text_reads_ignore_extension_and_split_large_files(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    files = {
        "a.gz": b"\xef\xbb\xbfone\r\n\rtwo\n",
        "b.bz2": b"caf\xe9",
        "c.ZST": b"\xef\xbb\xbf",
        "d": b"line\n" * 900,
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, content in (files | {"_a=b": b"hidden"}).items():
        (input_dir / name).write_bytes(content)

    lines = (
        text_files.read_lines(spark, str(input_dir))
        .select("line", spark_partition_id())
        .collect()
    )
    assert sorted(line for line, _ in lines) == [
        "",
        "caf\ufffd",
        *["line"] * 900,
        "one",
        "two",
    ]
    assert len({partition_id for line, partition_id in lines if line == "line"}) > 1
    line_counts = text_files.file_provenance(spark, str(input_dir)).select(
        "file_name", "n_lines"
    )
    assert_same_rows(line_counts, zip(files, [3, 1, 0, 900]))
    counts = RunningWordCounts(spark, str(tmp_path / "store")).catch_up(
        text_files.stream_lines(spark, str(input_dir))
    )
    assert dict(counts.collect()) == {"one": 1, "two": 1, "caf\ufffd": 1, "line": 900}


def test_read_lines_decompresses_when_enabled(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"one\ntwo"))
    assert_same_rows(
        text_files.read_lines(spark, str(tmp_path), decompress=True).select("line"),
        zip(["one", "two"]),
    )


def test_duplicate_basenames_fall_back_to_relative_paths(spark, folder):
    names = load_books(spark, str(folder), "*.txt").select("file_name")
    assert_same_rows(
        names, zip(["a%20b+c%25.txt", "sub/bom.txt", "sub/year=1/bom.txt"])
    )


def test_provenance_includes_path_encoded_name_and_uri(spark, folder):
    files = text_files.file_provenance(spark, str(folder))
    assert_same_rows(
        files.drop("original_name"),
        [
            ("a b+c%.txt", "a%20b+c%25.txt", 5),
            ("sub/bom.txt", "bom.txt", 1),
            ("sub/year=1/bom.txt", "bom.txt", 0),
            ("upper.TXT", "upper.TXT", 1),
        ],
    )
    assert all(row.original_name.startswith("file:/") for row in files.collect())


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("whole_read_bytes", [0, count_files.WHOLE_READ_BYTES])
def test_counts_round_trip_unquoted_in_byte_order(
    spark, tmp_path, monkeypatch, whole_read_bytes
):
    monkeypatch.setattr(count_files, "WHOLE_READ_BYTES", whole_read_bytes)
    words = [
        "null",
        '"a',
        "b\\",
        "Z",
        "é",
        "ﬁ",
        "𠮷",
        "\x01",
        "a\u2028b",
        *(f"\ufeff{i}" for i in range(20)),
    ]
    counts = [(word, 2**40 + i) for i, word in enumerate(words)]
    write_counts(
        table(spark, counts, "word string, count bigint"), str(tmp_path / "out")
    )

    part_files = sorted((tmp_path / "out").glob("part-*"))
    assert len(part_files) > 1
    output = b"".join(part.read_bytes() for part in part_files).decode()
    assert output == "".join(f"{word}\t{count}\n" for word, count in sorted(counts))
    assert_same_rows(read_counts(spark, str(tmp_path / "out")), counts)


def test_write_counts_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_counts(
            table(spark, [("a", 1)], "word string, count bigint"), str(tmp_path)
        )


def test_read_counts_rejects_output_of_failed_write(spark, tmp_path):
    failing_df = spark.range(3).select(
        col("id").cast("string").alias("word"), raise_error("stop").alias("count")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_counts(failing_df, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        read_counts(spark, str(tmp_path / "out"))


def test_read_counts_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "part-0").write_text("fine\t1\nbroken\n")
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(PySparkException, match="broken"):
        read_counts(spark, str(tmp_path)).collect()


def test_default_stop_words_match_archive_table(spark, data_dir):
    assert_same_rows(
        default_stop_words(spark),
        [(row["word"],) for row in read_table_rows(data_dir, "stop_words")],
    )
