"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.words import WordRule
from shelfmark.jobs.authors import run_attribution, run_network
from shelfmark.jobs.catalogue import StoredCatalogue, run_catalogue
from shelfmark.jobs.frequencies import StoredFrequencies
from shelfmark.jobs.report import log
from shelfmark.jobs.similarity import (
    BOOK_FILE_GLOB,
    fit_model,
    run_similarity,
    compute_book_weights,
)
from shelfmark.jobs.word_count import merge_word_counts, run_word_count
from shelfmark.operators.network import YEAR_WINDOW
from shelfmark.operators.similarity import DEFAULT_TARGET
from shelfmark.operators.tfidf import VOCABULARY_SIZE, TfidfModel
from shelfmark.queries.index import QUERIES
from shelfmark.sources import storage
from shelfmark.sources.inputs import load_books, stream_lines
from shelfmark.sources.stop_words import default_stop_words, read_stop_words
from shelfmark.sources.tables import read_parquet, stream_parquet, table_path
from shelfmark.sources.text_files import read_ordered_lines
from shelfmark.streaming.arrivals import (
    ArrivalScores,
    DailyArrivals,
    LiveCatalogueCounts,
    NewAuthorYears,
)
from shelfmark.streaming.base import StreamJob
from shelfmark.streaming.words import RunningWordCounts

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

ARGUMENTS = {
    "files": {"help": "text files: a folder, a glob or one file"},
    "lines": {
        "help": "text files (a folder, a glob or one file), or a .parquet table of lines"
    },
    "books": {
        "help": "book files (a folder, a glob or one file), or a .parquet table of books"
    },
    "deliveries": {"help": "Parquet file or folder of deliveries"},
    "counts": {"help": "new folder for the word<TAB>count files"},
    "store": {"help": "folder that keeps the result between runs"},
    "model": {"help": "folder of the TF-IDF model"},
    "data_dir": {"help": "folder that holds the archive's tables"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; without it, the first rows are printed"
    },
    "--rule": {
        "choices": [rule.value for rule in WordRule],
        "default": "plain",
        "help": "what makes a word",
    },
    "--only-file": {"help": "count only the file of this base name"},
    "--decompress": {
        "action": "store_true",
        "help": "unpack files that are named as compressed, such as .gz",
    },
    "--batch-id": {
        "required": True,
        "help": "name of this batch; a name already applied is skipped",
    },
    "--start-from": {
        "help": "counts of an earlier word-count run, to which the first batch is added"
    },
    "--stop-words": {"help": "text file of stop words (default: Spark's English list)"},
    "--target": {
        "default": DEFAULT_TARGET,
        "help": "base name of the target book (default: %(default)s)",
    },
    "--top": {
        "type": int,
        "default": 5,
        "help": "number of books to report (default: %(default)s)",
    },
    "--page-size": {
        "type": int,
        "help": "rank within each page of this many candidates",
    },
    "--window": {
        "type": int,
        "default": YEAR_WINDOW,
        "help": "greatest gap in years (default: %(default)s)",
    },
    "--vocabulary-size": {
        "type": int,
        "default": VOCABULARY_SIZE,
        "help": "terms kept (default: %(default)s)",
    },
    "--every": {
        "help": "keep polling at this interval, such as '1 minute' (default: catch up and stop)"
    },
}

Handler = Callable[[SparkSession, Namespace], DataFrame | None]

parser = ArgumentParser(
    prog="shelfmark", description="Spark jobs for an archive of plain-text books."
)
parser.set_defaults(output=None)
_commands = parser.add_subparsers(dest="command", metavar="command", required=True)


def command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. Its docstring is the help text, and any DataFrame it returns is the output."""

    def register(handler: Handler) -> Handler:
        subparser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        return handler

    return register


def _load_stop_words(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_stop_words(spark, args.stop_words)
        if args.stop_words
        else default_stop_words(spark)
    )


def _read_delivery_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_parquet(spark, args.deliveries, "book_arrivals")


def _run_stream(job: StreamJob, stream: DataFrame, args: Namespace) -> DataFrame:
    # Default to RocksDB: the state has one row per word or delivery and quickly outgrows the on-heap state store.
    if stream.sparkSession.conf.get(STATE_STORE_SETTING, None) is None:
        stream.sparkSession.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
    job.start(stream, args.every).awaitTermination()
    return job.read()


@command("word-count", "lines", "counts", "--rule", "--only-file", "--decompress")
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count words, and write the counts as sorted tab-separated text."""
    run_word_count(
        spark,
        args.lines,
        args.counts,
        WordRule(args.rule),
        args.only_file,
        args.decompress,
    )


@command(
    "merge-counts", "lines", "store", "--batch-id", "--rule", "--start-from", "--output"
)
def merge_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a batch's word counts to stored totals."""
    return merge_word_counts(
        spark,
        args.lines,
        args.store,
        args.batch_id,
        WordRule(args.rule),
        args.start_from,
    )


@command("catalogue", "books", "--output")
def catalogue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Catalogue the books' header fields, and report on years, languages and titles."""
    return run_catalogue(spark, args.books)


@command(
    "similar", "books", "--target", "--top", "--page-size", "--stop-words", "--output"
)
def similar(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the books most like a target by TF-IDF cosine."""
    return run_similarity(
        spark,
        args.books,
        _load_stop_words(spark, args),
        args.target,
        args.top,
        args.page_size,
    )


@command("network", "books", "--window", "--output")
def network(spark: SparkSession, args: Namespace) -> DataFrame:
    """Link authors who released within a few years of each other, and rank them by degree."""
    return run_network(spark, args.books, args.window)


@command("attribute", "books", "--output")
def attribute(spark: SparkSession, args: Namespace) -> DataFrame:
    """Suggest authors for books whose header names none."""
    return run_attribution(load_books(spark, args.books, BOOK_FILE_GLOB))


@command("fit-model", "books", "model", "--stop-words", "--vocabulary-size")
def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a vocabulary and IDF weights, and save them."""
    fit_model(
        load_books(spark, args.books, BOOK_FILE_GLOB),
        _load_stop_words(spark, args),
        args.model,
        args.vocabulary_size,
    )


@command("apply-model", "books", "model", "--output")
def apply_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn books into TF-IDF vectors with a saved model."""
    return compute_book_weights(
        load_books(spark, args.books, BOOK_FILE_GLOB), args.model
    )


@command("update-catalogue", "books", "deliveries", "store", "--batch-id", "--output")
def update_catalogue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch of deliveries into a stored catalogue, which the first run builds from the books."""
    store = StoredCatalogue(spark, args.store)
    store.add_corpus(load_books(spark, args.books))
    store.apply(args.batch_id, read_parquet(spark, args.deliveries, "book_arrivals"))
    return store.read()


@command(
    "update-frequencies",
    "books",
    "deliveries",
    "store",
    "--batch-id",
    "--stop-words",
    "--output",
)
def update_frequencies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch of deliveries into stored document frequencies, which the first run builds from the books."""
    store = StoredFrequencies(spark, args.store)
    store.add_corpus(load_books(spark, args.books, BOOK_FILE_GLOB))
    store.apply(
        args.batch_id,
        read_parquet(spark, args.deliveries, "book_arrivals", spread=True),
    )
    return store.read(_load_stop_words(spark, args), since=args.batch_id)


@command("stream-word-count", "lines", "store", "--rule", "--every", "--output")
def stream_word_count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep running word counts while files arrive."""
    job = RunningWordCounts(spark, args.store, WordRule(args.rule))
    return _run_stream(job, stream_lines(spark, args.lines), args)


@command("stream-catalogue", "deliveries", "store", "--every", "--output")
def stream_catalogue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep live counts of delivered books by language and year."""
    return _run_stream(
        LiveCatalogueCounts(spark, args.store), _read_delivery_stream(spark, args), args
    )


@command("stream-arrivals", "deliveries", "store", "--every", "--output")
def stream_arrivals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep daily figures on the delivery feed."""
    return _run_stream(
        DailyArrivals(spark, args.store), _read_delivery_stream(spark, args), args
    )


@command(
    "stream-scores",
    "books",
    "model",
    "deliveries",
    "store",
    "--target",
    "--every",
    "--output",
)
def stream_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each arriving book against a target, with a saved model."""
    books = load_books(spark, args.books, BOOK_FILE_GLOB)
    job = ArrivalScores(
        args.store, TfidfModel.load(spark, args.model), books, args.target
    )
    return _run_stream(job, _read_delivery_stream(spark, args), args)


@command(
    "stream-authors", "books", "deliveries", "store", "--window", "--every", "--output"
)
def stream_authors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the author-years that arriving books add to the network."""
    job = NewAuthorYears(args.store, load_books(spark, args.books), args.window)
    return _run_stream(job, _read_delivery_stream(spark, args), args)


@command("pack", "books", "data_dir", "--stop-words")
def pack(spark: SparkSession, args: Namespace) -> None:
    """Pack a folder of books into the tables book_files and stop_words, for the ready-made queries."""
    load_books(spark, args.books, BOOK_FILE_GLOB).write.parquet(
        table_path(args.data_dir, "book_files")
    )
    _load_stop_words(spark, args).write.parquet(table_path(args.data_dir, "stop_words"))


@command("pack-lines", "files", "data_dir")
def pack_lines(spark: SparkSession, args: Namespace) -> None:
    """Pack text files of any size into the table text_lines, with offsets that order lines but are not exact."""
    lines = read_ordered_lines(spark, args.files).select("file_path", "place", "line")
    lines.toDF("file_name", "byte_offset", "line").write.parquet(
        table_path(args.data_dir, "text_lines")
    )


@command("query", "name", "data_dir", "--output")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    return QUERIES[args.name](spark, args.data_dir)


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command in the given session and return its exit status."""
    try:
        if args.output:
            storage.require_absent(spark, args.output)
        result = args.handler(spark, args)
        if args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(truncate=60)
    except (AnalysisException, OSError, ValueError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session, logging reports to stdout."""
    args = parser.parse_args(argv)
    log.addHandler(logging.StreamHandler(sys.stdout))
    log.setLevel(logging.INFO)
    with SparkSession.builder.appName(
        f"shelfmark {args.command}"
    ).getOrCreate() as spark:
        return run(spark, args)
