"""End-to-end tests for the CLI commands, using real text files."""

import logging
import re
import subprocess
import sys
from pathlib import Path

import pytest

from shelfmark import cli
from shelfmark.operators.tfidf import TfidfModel
from shelfmark.queries.index import QUERIES
from shelfmark.sources.count_files import read_counts
from tests import odd_archive
from tests.helpers import assert_same_rows, write_parquet
from tests.odd_archive import make_book_text, make_delivery

BOOKS = {
    "10.txt": make_book_text("apple apple banana", "Ann", "May 1, 2000"),
    "old/11.txt": make_book_text("apple banana", "Bob", "May 1, 2004", "French"),
    "12.txt": make_book_text("cherry", "Cy", "May 1, 2007"),
    "notes.md": "apple",
    "empty.txt": "",
}


@pytest.fixture
def shelf(tmp_path):
    for name, text in BOOKS.items():
        (tmp_path / "shelf" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "shelf" / name).write_bytes(text.encode())
    return tmp_path / "shelf"


@pytest.fixture
def feed(tmp_path):
    far_future = 10**7
    rows = [
        make_delivery(
            1,
            "13.txt",
            "put",
            1,
            make_book_text("apple apple banana", "Di", "May 1, 2001"),
        ),
        make_delivery(2, "12.txt", "delete", far_future, None),
    ]
    return write_parquet(rows, "book_arrivals", tmp_path / "feed.parquet")


@pytest.fixture
def run(spark, caplog):
    caplog.set_level(logging.INFO, "shelfmark")
    yield lambda *argv: cli.run(
        spark, cli.parser.parse_args([str(arg) for arg in argv])
    )
    spark.conf.unset(cli.STATE_STORE_SETTING)


@pytest.fixture
def result_of(spark, run, tmp_path_factory):
    def run_and_read_output(*argv):
        output_path = tmp_path_factory.mktemp("command") / "result"
        assert run(*argv, "--output", output_path) == 0
        return spark.read.parquet(str(output_path))

    return run_and_read_output


def test_word_count_runs_as_subprocess(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1").write_text("Hello World Bye World\n\n")
    (tmp_path / "in" / "2").write_text("Hello Spark Goodbye Spark\n\n")
    command = [
        sys.executable,
        "-m",
        "shelfmark",
        "word-count",
        tmp_path / "in",
        tmp_path / "out",
    ]

    def run_command():
        return subprocess.run(
            command,
            cwd=Path(cli.__file__).parents[1],
            capture_output=True,
            text=True,
            timeout=300,
        )

    first_run = run_command()
    second_run = run_command()
    assert (first_run.returncode, second_run.returncode) == (0, 1)
    assert re.search(r"in \d+ ms", first_run.stdout)
    assert "already exists" in second_run.stdout
    output = "".join(
        part.read_text() for part in sorted((tmp_path / "out").glob("part-*"))
    )
    assert output == "Bye\t1\nGoodbye\t1\nHello\t2\nSpark\t2\nWorld\t2\n"


def test_catalogue_command(result_of, shelf, caplog):
    entries = result_of("catalogue", shelf).select("file_name", "release_year")
    assert dict(entries.collect()) == {
        "10.txt": "2000",
        "11.txt": "2004",
        "12.txt": "2007",
        "notes.md": "",
    }
    assert re.search(r"2000 +1\n +2004 +1\n +2007 +1", caplog.text)
    assert re.search(r"English +2 +1", caplog.text)
    assert "Mean title length: 9.5" in caplog.text


def test_similar_command(run, result_of, shelf, caplog):
    assert_same_rows(
        result_of("similar", shelf).select("other_file", "rank"),
        [("11.txt", 1), ("12.txt", 2)],
    )
    assert "Books loaded: 3" in caplog.text
    assert_same_rows(
        result_of("similar", shelf, "--page-size", 1).select("page", "rank"),
        [(0, 1), (1, 1)],
    )

    assert run("similar", shelf, "--target", "99.txt") == 1
    assert (
        "'99.txt' is not in the corpus, whose first names are ['10.txt', '11.txt', '12.txt']"
        in caplog.text
    )


def test_network_command(run, result_of, shelf, caplog):
    assert_same_rows(
        result_of("network", shelf, "--window", 3), [("Bob", 1, 1), ("Cy", 1, 1)]
    )
    assert "Books: 4, author-years: 3, edges: 2" in caplog.text
    assert "Most influential authors" in caplog.text

    assert run("network", shelf / "notes.md") == 0
    assert "has both an author and a valid release date" in caplog.text


def test_missing_input_fails(run, tmp_path):
    assert run("catalogue", tmp_path / "nowhere") == 1


def test_saved_model_supports_batch_and_streaming(
    run, result_of, shelf, feed, tmp_path
):
    (tmp_path / "stop.txt").write_text("The\nbanana")
    assert (
        run(
            "fit-model",
            shelf,
            tmp_path / "model",
            "--stop-words",
            tmp_path / "stop.txt",
        )
        == 0
    )
    assert_same_rows(
        result_of("apply-model", shelf / "10.txt", tmp_path / "model").select("term"),
        [("apple",)],
    )
    scores = result_of(
        "stream-scores", shelf, tmp_path / "model", feed, tmp_path / "scores"
    )
    assert_same_rows(scores, [(1, "13.txt", 1.0)])


def test_update_commands_apply_change_feed(result_of, shelf, feed, tmp_path):
    entries = result_of(
        "update-catalogue", shelf, feed, tmp_path / "catalogue", "--batch-id", "monday"
    )
    assert {row.file_name for row in entries.collect()} == {
        "10.txt",
        "11.txt",
        "13.txt",
        "notes.md",
    }
    terms = result_of(
        "update-frequencies",
        shelf,
        feed,
        tmp_path / "frequencies",
        "--batch-id",
        "monday",
    )
    assert_same_rows(
        terms.drop("idf"), [("apple", 2, 3), ("banana", 2, 3), ("cherry", 1, 0)]
    )


def test_commands_match_queries_on_table_with_empty_books(
    spark, run, result_of, odd_dir, tmp_path, caplog
):
    books = f"{odd_dir}/book_files.parquet"
    feed = f"{odd_dir}/book_arrivals.parquet"
    stop_list = tmp_path / "stop"
    stop_list.write_text(
        "\n".join(word for (word,) in odd_archive.TABLES["stop_words"])
    )

    entries = result_of(
        "update-catalogue", books, feed, tmp_path / "catalogue", "--batch-id", "all"
    )
    assert_same_rows(entries, QUERIES["catalogue_upsert"](spark, odd_dir))
    options = "--batch-id", "all", "--stop-words", stop_list
    terms = result_of(
        "update-frequencies", books, feed, tmp_path / "frequencies", *options
    )
    assert_same_rows(terms, QUERIES["document_frequency_refresh"](spark, odd_dir))
    assert run("fit-model", books, tmp_path / "model", "--stop-words", stop_list) == 0
    saved_terms = TfidfModel.load(spark, str(tmp_path / "model")).terms.select(
        "term", "doc_freq", "idf"
    )
    assert_same_rows(saved_terms, QUERIES["inverse_document_frequency"](spark, odd_dir))
    assert_same_rows(
        result_of("network", books), QUERIES["author_degrees"](spark, odd_dir)
    )
    assert f"Books: {len(odd_archive.BOOKS)}," in caplog.text


@pytest.mark.parametrize("name", ["a b.txt", "a%20b.txt"])
def test_only_file_option_accepts_plain_or_url_encoded_name(
    spark, run, shelf, tmp_path, name
):
    (shelf / "a b.txt").write_text("only this")
    assert run("word-count", shelf, tmp_path / "counts", "--only-file", name) == 0
    assert_same_rows(
        read_counts(spark, str(tmp_path / "counts")), [("only", 1), ("this", 1)]
    )


def test_streaming_word_counts_match_batch_merge(result_of, shelf, tmp_path):
    merged = result_of(
        "merge-counts",
        shelf,
        tmp_path / "totals",
        "--batch-id",
        "all",
        "--rule",
        "letters",
    )
    streamed = result_of(
        "stream-word-count", shelf, tmp_path / "running", "--rule", "letters"
    )
    assert_same_rows(streamed, merged.select("word", "count"))
    assert (
        cli.ROCKSDB_STATE_STORE_PROVIDER
        in (tmp_path / "running" / "checkpoint" / "offsets" / "0").read_text()
    )


def test_streaming_commands_process_change_feed(result_of, shelf, feed, tmp_path):
    assert_same_rows(
        result_of("stream-catalogue", feed, tmp_path / "a"), [("English", "2001", 1)]
    )
    assert_same_rows(
        result_of("stream-arrivals", feed, tmp_path / "b").select("n_puts"),
        [(0,), (1,)],
    )
    assert_same_rows(
        result_of("stream-authors", shelf, feed, tmp_path / "c"), [("Di", 2001, 1, 2)]
    )


def test_builtin_queries_run_on_packed_books(run, result_of, shelf, tmp_path):
    assert run("pack", shelf, tmp_path / "tables") == 0
    vocabulary = result_of("query", "vocabulary", tmp_path / "tables")
    assert dict(vocabulary.collect()) == {"apple": 3, "banana": 2, "cherry": 1}

    assert run("pack-lines", shelf, tmp_path / "tables") == 0
    assert ("banana", "end", 2) in result_of(
        "query", "word_pair_counts", tmp_path / "tables"
    ).collect()
