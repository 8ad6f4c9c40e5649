"""Write word counts to sorted text files, and merge new batches into the totals incrementally."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.words import WordRule
from shelfmark.jobs.report import log
from shelfmark.operators.word_counts import compare_counts, count_words
from shelfmark.sources.count_files import read_counts, write_counts
from shelfmark.sources.inputs import load_lines
from shelfmark.sources.stored import VersionedBatchStore, BatchVersion
from shelfmark.sources.tables import empty_table


def run_word_count(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    rule: WordRule = WordRule.PLAIN,
    only_file: str | None = None,
    decompress: bool = False,
) -> DataFrame:
    """Write word counts to the new directory ``output_dir``, log the elapsed time, and return the written counts.

    ``only_file`` restricts the input to the file with that base name, either literal or percent-encoded.
    """
    start_time = time.monotonic()
    lines = load_lines(spark, input_path, only_file, decompress)
    write_counts(count_words(lines, rule), output_dir)
    log.info(
        "Wrote word counts to %s in %d ms",
        output_dir,
        1000 * (time.monotonic() - start_time),
    )
    return read_counts(spark, output_dir)


def merge_word_counts(
    spark: SparkSession,
    input_path: str,
    store_dir: str,
    batch_id: str,
    rule: WordRule = WordRule.PLAIN,
    start_from: str | None = None,
) -> DataFrame:
    """Merge a batch into the running totals in ``store_dir``. The merge is idempotent per ``batch_id``.

    If given, ``start_from`` seeds the totals with the output of an earlier run. Returns
    ``word, count_before, count_added, count`` for this batch, even if it had already been applied.
    """
    store = VersionedBatchStore(spark, store_dir)

    def read_previous_totals(version: BatchVersion) -> DataFrame:
        previous_paths = [
            other.path for other in store.versions() if other.number < version.number
        ]
        path = previous_paths[-1] if previous_paths else start_from
        return (
            read_counts(spark, path)
            if path
            else empty_table(spark, "word string, count bigint")
        )

    def write_totals(version: BatchVersion) -> None:
        combined = read_previous_totals(version).unionByName(
            count_words(load_lines(spark, input_path), rule)
        )
        write_counts(
            combined.groupBy("word").agg(F.sum("count").alias("count")), version.path
        )

    version = store.commit(batch_id, write_totals)
    log.info("Totals including batch %s are in %s", batch_id, version.path)
    return compare_counts(
        read_previous_totals(version), read_counts(spark, version.path)
    )
