"""Tests for source mixing: exact word targets, hypergeometric quota splitting and deterministic sampling."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from shelfmark.functions.columns import array_literal
from shelfmark.llm import mixing
from shelfmark.llm.hypergeometric import multivariate_hypergeometric
from shelfmark.llm.mixing import MixConfig
from tests.helpers import assert_same_rows, table
from tests.llm import plain
from tests.llm.rows import documents, generate_text, uses_python_udf

SOURCES = ["hot", "hot", "hot", "b", "ﬁ", "𠮷", None, "hot", "c", "b"]
ROWS = [
    (i, generate_text(i, 5 + i * 7 % 40), None, SOURCES[i % 10]) for i in range(120)
]
ROWS += [
    (200, None, None, "b"),
    (201, " \n", None, "wordless"),
    (202, generate_text(1, 3000), None, "hot"),
]
ROWS += [ROWS[3], ROWS[3], (None, "has no id", None, "c")]
SOURCE_BY_DOC_ID = {doc_id: source for doc_id, _, _, source in ROWS}
SIZES = Counter()
for _, text, _, source in ROWS:
    SIZES[source] += len(plain.words(text))
TARGETS = plain.mix_targets(SIZES)
RECIPE = MixConfig(block_words=64, n_shards=3)


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    counts = [5, 0, 3, 4, 1]
    n_draws = 6
    n_trials = 20_000
    draw_col = multivariate_hypergeometric(
        array_literal(counts, "bigint"), lit(n_draws), col("id")
    )
    outcomes = spark.range(n_trials).groupBy(draw_col).count().collect()

    probabilities = [
        math.prod(map(math.comb, counts, sample)) / math.comb(sum(counts), n_draws)
        for sample, _ in outcomes
    ]
    assert all(sum(sample) == n_draws for sample, _ in outcomes)
    assert sum(probabilities) == pytest.approx(1)
    chi_square = sum(
        (n - n_trials * prob) ** 2 / (n_trials * prob)
        for (_, n), prob in zip(outcomes, probabilities)
    )
    assert chi_square < 2 * len(outcomes)


def test_split_quotas_balances_shards_with_disjoint_ranges_covering_each_quota(spark):
    quotas = {"huge": 3_000_000_001, "large": 1_000_000_000, "few": 5, "none": 0}
    allocations = mixing.split_quotas(
        table(spark, quotas.items(), "source_key string, quota bigint"), n_shards=5
    ).collect()

    allocated_blocks = Counter()
    shard_sizes = Counter()
    for shard, source, first_block, n_blocks in sorted(allocations):
        assert first_block == allocated_blocks[source]
        assert source == "few" or n_blocks == pytest.approx(
            quotas[source] / 5, rel=1e-3
        )
        allocated_blocks[source] += n_blocks
        shard_sizes[shard] += n_blocks
    assert allocated_blocks == Counter(quotas)
    assert sorted(shard_sizes.values()) == [800_000_001] * 4 + [800_000_002]


@pytest.mark.usefixtures("many_partitions")
def test_mix_meets_exact_word_targets_and_is_deterministic(spark):
    docs_df = documents(spark, ROWS)
    weights_df = mixing.repeating_weights(docs_df, (5, 2, 1))
    mix = mixing.plan_mix(docs_df, weights_df, RECIPE)
    usage_df = mix.usage()
    usage_rows = usage_df.collect()
    expected = [
        (i, len(plain.words(text)), SIZES[source], TARGETS[source])
        for i, text, _, source in ROWS
    ]
    assert_same_rows([row[:4] for row in usage_rows], expected)
    assert not uses_python_udf(usage_df)

    sampled_words = Counter()
    for row in usage_rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[SOURCE_BY_DOC_ID[row.doc_id]] += row.taken
    assert sampled_words == {
        source: math.floor(target + 0.5) for source, target in TARGETS.items()
    }

    draws = mix.draws.collect()
    positions = defaultdict(list)
    for draw in draws:
        positions[draw.shard].append(draw.position)
    assert [
        sorted(positions[shard]) == list(range(len(positions[shard])))
        for shard in positions
    ] == [True] * 3
    assert {draw.epoch for draw in draws if draw.shard == 0} == {0, 1}
    assert_same_rows(
        mixing.plan_mix(
            documents(spark, ROWS[::-1]).repartition(3), weights_df, RECIPE
        ).draws,
        draws,
    )


def test_mix_samples_whole_documents_at_most_twice(spark):
    docs_df = documents(spark, ROWS)
    weights_df = table(
        spark,
        [("b", 30.0), (None, 1.0), ("c", -1.0), ("ﬁ", None)],
        "source string, weight double",
    )
    mixed_df = mixing.mix_documents(
        docs_df, weights_df, MixConfig(budget=0.25, n_shards=2)
    )
    assert mixed_df.columns == docs_df.columns

    row_counts = Counter(row[:4] for row in mixed_df.collect())
    sampled_words = Counter()
    for row, count in row_counts.items():
        assert count <= 2 * ROWS.count(row)
        sampled_words[row[3]] += count * len(plain.words(row[1]))
    remaining_budget = 0.25 * SIZES.total() - 2 * SIZES["b"]
    assert sampled_words == {
        "b": 2 * SIZES["b"],
        None: pytest.approx(remaining_budget, abs=22),
    }


def test_empty_corpus_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert (
        mixing.plan_mix(docs_df, mixing.repeating_weights(docs_df, (1,)), RECIPE)
        .usage()
        .collect()
        == []
    )
