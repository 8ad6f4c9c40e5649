"""Tests for incremental updates: out-of-order batches, idempotent replays and failure recovery."""

from pathlib import Path

import pytest

from shelfmark.jobs.catalogue import StoredCatalogue
from shelfmark.jobs.frequencies import StoredFrequencies
from shelfmark.jobs.word_count import merge_word_counts
from shelfmark.queries import changes
from shelfmark.sources.stored import StoredTable
from shelfmark.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_same_rows, get_executed_plan, table
from tests.odd_archive import DELIVERIES

SCHEMA = "key int, value string"
# Deliveries arrive out of order, and some are redelivered under a different batch ID.
BATCHES = {"one": DELIVERIES[6:], "two": DELIVERIES[:4], "three": DELIVERIES[2:7]}


def stop(*_):
    raise InterruptedError


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    store = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    expected = {}
    for i in range(7):
        rows = [(i % 4, f"v{i}"), (9, None if i % 2 else "even")]
        version = store.upsert(f"batch{i}", table(spark, rows, SCHEMA))
        assert dict(store.read(before=version).collect()) == expected
        expected |= rows
    assert_same_rows(store.read(), expected.items())
    assert len({Path(path).parent for path in store.read().inputFiles()}) == 1


def test_small_batch_merge_looks_up_existing_rows_without_shuffle(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    store.upsert("all", table(spark, [(i, "old") for i in range(1000)], SCHEMA))

    def check_and_replace(batch_df, existing_df):
        assert_same_rows(existing_df, [(7, "old")])
        assert "- Exchange" not in get_executed_plan(existing_df)
        return batch_df

    store.merge(
        "few", table(spark, [(7, "new"), (-1, "new")], SCHEMA), check_and_replace
    )
    assert_same_rows(store.read().groupBy("value").count(), [("old", 999), ("new", 2)])


def test_uncommitted_version_is_ignored_and_committed_version_is_immutable(
    spark, tmp_path
):
    store = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])

    def fail_mid_write(version):
        Path(version.path).mkdir()
        # Simulate a truncated Parquet file.
        (Path(version.path) / "part-0.parquet").write_text("cut short")
        stop()

    with pytest.raises(InterruptedError):
        store.commit("monday", fail_mid_write)
    assert store.read().isEmpty()

    store.upsert("monday", table(spark, [(1, "first")], SCHEMA))
    store.upsert("monday", table(spark, [(1, "again")], SCHEMA))
    assert_same_rows(store.read(), [(1, "first")])


def test_detects_concurrent_writers(spark, tmp_path):
    slow_writer, fast_writer, reader = (
        StoredTable(spark, str(tmp_path), SCHEMA, ["key"]) for _ in range(3)
    )
    df = table(spark, [(1, "a")], SCHEMA)

    def write_after_concurrent_commit(version):
        fast_writer.upsert("quick", df)
        df.write.parquet(version.path)

    slow_writer.commit("slow", write_after_concurrent_commit)
    with pytest.raises(OSError, match="Two writers"):
        reader.read()


def test_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError, match="batch id"):
        StoredTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(
            "../x", table(spark, [], SCHEMA)
        )


def test_merge_word_counts_is_idempotent(spark, tmp_path):
    (tmp_path / "monday.txt").write_text('null "a" null')
    (tmp_path / "tuesday.txt").write_text("null b\\")

    def merge_batch(batch_id):
        return merge_word_counts(
            spark, str(tmp_path / f"{batch_id}.txt"), str(tmp_path / "totals"), batch_id
        )

    for _ in range(2):
        assert_same_rows(merge_batch("monday"), [("null", 0, 2, 2), ('"a"', 0, 1, 1)])
        assert_same_rows(
            merge_batch("tuesday"),
            [("null", 2, 1, 3), ('"a"', 1, 0, 1), ("b\\", 0, 1, 1)],
        )


def test_catalogue_is_independent_of_delivery_order_and_batching(
    spark, odd_dir, tmp_path
):
    store = StoredCatalogue(spark, str(tmp_path))
    for batch_id, rows in [*BATCHES.items(), ("one", DELIVERIES)]:
        store.add_corpus(read_table(spark, odd_dir, "book_files"))
        store.apply(batch_id, table(spark, rows, SCHEMAS["book_arrivals"]))

    assert_same_rows(store.read(), changes.catalogue_upsert(spark, odd_dir))
    assert_same_rows(
        store.rejected.read().select("delivery_id", "reason"),
        [
            (10, "no_file_name"),
            (11, "no_modified_at"),
            (12, "unknown_change_kind"),
            (13, "unknown_change_kind"),
        ],
    )


def test_frequencies_recover_from_failure_between_table_commits(
    spark, odd_dir, tmp_path, monkeypatch
):
    store = StoredFrequencies(spark, str(tmp_path))
    store.add_corpus(read_table(spark, odd_dir, "book_files"))
    monkeypatch.setattr(store.terms, "upsert", stop)
    with pytest.raises(InterruptedError):
        store.apply("one", table(spark, BATCHES["one"], SCHEMAS["book_arrivals"]))

    store = StoredFrequencies(spark, str(tmp_path))
    for batch_id in ("two", "three", "one"):
        store.apply(batch_id, table(spark, BATCHES[batch_id], SCHEMAS["book_arrivals"]))
    refreshed = store.read(read_table(spark, odd_dir, "stop_words"), since="one")
    assert_same_rows(refreshed, changes.document_frequency_refresh(spark, odd_dir))
