"""Streaming jobs match the single-batch result across multiple micro-batches, failures and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmark.queries.index import QUERIES
from shelfmark.queries.inputs import fit_corpus_model
from shelfmark.sources.tables import read_table, stream_parquet
from shelfmark.sources.text_files import stream_lines
from shelfmark.streaming.arrivals import (
    ArrivalScores,
    DailyArrivals,
    LiveCatalogueCounts,
    NewAuthorYears,
)
from shelfmark.streaming.words import RunningWordCounts
from tests.helpers import assert_same_rows, write_parquet
from tests.odd_archive import TABLES, make_book_text, make_delivery

JOBS = {
    "stream_word_count": lambda spark, store_dir, _: RunningWordCounts(
        spark, store_dir
    ),
    "stream_catalogue_counts": lambda spark, store_dir, _: LiveCatalogueCounts(
        spark, store_dir
    ),
    "stream_daily_arrivals": lambda spark, store_dir, _: DailyArrivals(
        spark, store_dir
    ),
    "stream_similarity_scores": lambda spark, store_dir, data_dir: ArrivalScores(
        store_dir, *fit_corpus_model(spark, data_dir)
    ),
    "stream_new_author_years": lambda spark, store_dir, data_dir: NewAuthorYears(
        store_dir, read_table(spark, data_dir, "book_files")
    ),
}


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("name", JOBS)
def test_processes_rows_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    source_table = "text_lines" if name == "stream_word_count" else "book_arrivals"
    rows = TABLES[source_table]
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    job = JOBS[name](spark, str(tmp_path / "store"), odd_dir)

    def run_stream():
        return job.catch_up(
            stream_parquet(spark, str(input_dir), source_table, files_per_batch=1)
        )

    # Fail once before the batch is written, then again after the write but before Spark commits the batch.
    write_parquet(rows[:4], source_table, input_dir / "1.parquet")
    write_batch = job.store
    for failing_write in (stop, lambda *args: stop(write_batch(*args))):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(job, "store", failing_write)
            run_stream()

    write_parquet(rows[4:9], source_table, input_dir / "2.parquet")
    write_parquet([], source_table, input_dir / "3.parquet")
    write_parquet(rows[9:], source_table, input_dir / "4.parquet")
    expected_df = QUERIES[name](spark, odd_dir)
    assert_same_rows(run_stream(), expected_df)
    assert_same_rows(run_stream(), expected_df)
    assert len(job.table.versions()) == 4


def test_incremental_batch_does_not_read_stored_books(spark, tmp_path):
    input_dir = tmp_path / "feed"
    store_dir = tmp_path / "store"
    input_dir.mkdir()
    initial_rows = [
        make_delivery(i, f"{i}.txt", "put", 1, make_book_text("")) for i in range(200)
    ]
    batches = initial_rows, [make_delivery(200, "7.txt", "put", 2, None)]
    for batch_id, rows in enumerate(batches):
        write_parquet(rows, "book_arrivals", input_dir / f"{batch_id}.parquet")
        counts_df = LiveCatalogueCounts(spark, str(store_dir)).catch_up(
            stream_parquet(spark, str(input_dir), "book_arrivals")
        )
    assert_same_rows(counts_df, [("English", "2000", 199), ("", "", 1)])
    assert (
        sum(pq.read_metadata(path).num_rows for path in store_dir.rglob("*.parquet"))
        == 3
    )


def test_duplicate_delivery_is_scored_only_in_first_batch(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "feed"
    delivery = make_delivery(
        1, "a.txt", "put", 1, make_book_text("apple apple banana ΟΔΟΣ")
    )
    input_dir.mkdir()
    for batch_id in range(2):
        write_parquet(
            [delivery] * 3, "book_arrivals", input_dir / f"{batch_id}.parquet"
        )
    job = ArrivalScores(str(tmp_path / "store"), *fit_corpus_model(spark, odd_dir))
    assert_same_rows(
        job.catch_up(stream_parquet(spark, str(input_dir), "book_arrivals", 1)),
        [(1, "a.txt", 1.0)],
    )
    assert [job.table.rows_of(version).count() for version in job.table.versions()] == [
        1,
        0,
    ]


def test_output_is_readable_by_another_instance_while_stream_runs(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    input_dir.mkdir()
    reader = RunningWordCounts(spark, store_dir)
    query = RunningWordCounts(spark, store_dir).start(
        stream_lines(spark, str(input_dir)), every="100 milliseconds"
    )
    try:
        for n_files in (1, 2):
            (tmp_path / "draft").write_text("again and again")
            (tmp_path / "draft").rename(input_dir / f"{n_files}.txt")
            # Wait twice: the first call can return after a trigger that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_same_rows(reader.read(), [("again", 2 * n_files), ("and", n_files)])
    finally:
        query.stop()
