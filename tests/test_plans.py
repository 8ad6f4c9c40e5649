"""Tests for the shared query plan helpers and the physical plans of full-corpus queries."""

import random
import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from shelfmark.operators import catalogue, network, similarity, word_counts
from shelfmark.operators.tfidf import TfidfModel, tokenize
from shelfmark.plans.joins import tiled_join
from shelfmark.plans.ranking import with_running_totals
from shelfmark.plans.scratch import materialize, release, scratch_path
from shelfmark.sources import storage
from shelfmark.sources.tables import read_table
from tests.helpers import assert_same_rows, get_executed_plan, table


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (.*)", plan)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_rows", [0, 2, 500])
def test_running_totals_continue_across_partitions(spark, n_rows):
    totals = with_running_totals(spark.range(n_rows), [desc("id")], so_far=col("id"))
    descending_ids = range(n_rows - 1, -1, -1)
    assert_same_rows(totals, zip(descending_ids, accumulate(descending_ids)))


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(spark):
    left = table(
        spark,
        [("hot", i) for i in range(200)] + [("cold", 0), ("alone", 0), (None, 0)],
        "key string, a int",
    )
    right = table(
        spark,
        [("hot", i) for i in range(50)] + [("cold", 0), ("cold", 0), (None, 0)],
        "key string, b int",
    )
    joined = tiled_join(left, right, "key", tile_rows=10)
    assert_same_rows(joined, left.join(right, "key"))
    assert (
        max(n for _, n in joined.groupBy(spark_partition_id()).count().collect())
        < 0.4 * 200 * 50
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_scratch_tables(spark, odd_dir):
    scratch_df = materialize(spark.range(3))
    source_df = read_table(spark, odd_dir, "book_files")
    scratch_file = scratch_df.inputFiles()[0]
    source_file = source_df.inputFiles()[0]
    release(scratch_df, source_df)
    assert not storage.exists(spark, scratch_file) and storage.exists(
        spark, source_file
    )
    with pytest.raises(ValueError, match="temporary"):
        storage.remove_temporary_folder(spark, odd_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_word_counts_prune_columns_and_partially_aggregate_before_shuffle(
    spark, data_dir
):
    plan = get_executed_plan(
        word_counts.count_words(read_table(spark, data_dir, "text_lines"))
    )
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan
    assert len(find_shuffles(plan)) == 1


def test_top_words_scan_text_once_and_apply_group_limit_before_shuffle(spark, data_dir):
    lines, stop_words = (
        read_table(spark, data_dir, name) for name in ("text_lines", "stop_words")
    )
    plan = get_executed_plan(word_counts.top_words_per_file(lines, stop_words))
    assert len(re.findall(r"FileScan parquet \[[^]]*line", plan)) == 1
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_catalogue_and_weights_avoid_shuffles_and_similarity_shuffles_only_by_file_name(
    spark, data_dir, stop_words
):
    books = read_table(spark, data_dir, "book_files")
    model = TfidfModel.fit(books, stop_words)
    assert not find_shuffles(get_executed_plan(catalogue.book_metadata(books)))
    assert not find_shuffles(get_executed_plan(model.weigh(tokenize(books))))

    plan = get_executed_plan(similarity.book_similarity(model, books))
    assert all(
        re.match(r"hashpartitioning\(file_name#\d+, \d+\)", shuffle)
        for shuffle in find_shuffles(plan)
    )
    assert "EqualTo(file_name,10.txt)" in plan


def test_author_degrees_scan_and_parse_each_text_once(spark, data_dir):
    plan = get_executed_plan(
        network.author_degrees(
            network.author_years(read_table(spark, data_dir, "book_files"))
        )
    )
    assert plan.count("FileScan") == 1
    assert not re.search(r"Filter .*regexp", plan)
