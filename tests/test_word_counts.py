"""Tests for tokenization rules and word counts."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from shelfmark.functions.words import WordRule, keep_letters
from shelfmark.operators import word_counts
from shelfmark.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, make_lines_df, rows_of, table

MIXED_TEXT = "It's well-known\tcafé 42\nIT'S"


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (WordRule.PLAIN, {"It's": 1, "well-known": 1, "café": 1, "42": 1, "IT'S": 1}),
        (WordRule.LOWER, {"it's": 2, "well-known": 1, "café": 1, "42": 1}),
        (WordRule.LETTERS_LOWER, {"its": 2, "wellknowncaf": 1}),
        (WordRule.LETTERS, {"Its": 1, "wellknowncaf": 1, "ITS": 1}),
    ],
)
def test_word_counts_are_independent_of_line_splitting(spark, rule, expected):
    for lines in ([MIXED_TEXT], [None, *MIXED_TEXT.split("\n"), "", "  "]):
        assert (
            dict(word_counts.count_words(make_lines_df(spark, *lines), rule).collect())
            == expected
        )


def test_split_words_uses_only_five_delimiters(spark):
    words_df = word_counts.split_words(make_lines_df(spark, " a\fb\u00a0c\x0bd\re "))
    assert rows_of(words_df.select("position", "word")) == [
        (0, "a"),
        (1, "b\u00a0c\x0bd"),
        (2, "e"),
    ]


def test_letter_filter_runs_before_lowercasing(spark):
    kelvin_sign = "\u212a"
    assert rows_of(
        word_counts.count_words(
            make_lines_df(spark, f"{kelvin_sign}M"), WordRule.LETTERS_LOWER
        )
    ) == [("m", 1)]


def test_keep_letters_removes_characters_without_inserting_separators(spark):
    cleaned_df = make_lines_df(spark, "well-known café 42\r\n", None).select(
        keep_letters("line")
    )
    assert rows_of(cleaned_df) == [("wellknown caf \r\n",), ("",)]


def test_compare_rules_returns_zero_counts_for_empty_input(spark):
    assert_same_rows(
        word_counts.compare_rules(make_lines_df(spark)),
        [(rule.value, 0, 0, 0) for rule in WordRule],
    )


@pytest.mark.usefixtures("many_partitions")
def test_bigrams_span_lines_and_partitions_but_not_files(spark):
    rng = random.Random(1)
    lines, expected = [], Counter()
    for file_name in ("x", "y"):
        offset, file_words = 0, []
        for _ in range(200):
            words = rng.choices("abcdefghijkl", k=rng.choice([0, 0, 1, 3]))
            lines.append(
                (file_name, offset, " ".join(words) or rng.choice([None, "", "42 !"]))
            )
            file_words += words
            offset += rng.choice([1, 80, 2**17, 2**19, 2**35])
        expected.update(pairwise(file_words))
    rng.shuffle(lines)

    bigrams_df = word_counts.count_word_pairs(
        table(spark, lines, SCHEMAS["text_lines"])
    )
    assert {
        (first, second): count for first, second, count in bigrams_df.collect()
    } == expected


@pytest.mark.usefixtures("many_partitions")
def test_coverage_ranks_by_count_and_then_alphabetically(spark):
    counts_df = word_counts.count_words(make_lines_df(spark, "b b b b d d a c"))
    assert_same_rows(
        word_counts.rank_coverage(counts_df),
        [("b", 4, 1, 0.5), ("d", 2, 2, 0.75), ("a", 1, 3, 0.875), ("c", 1, 4, 1.0)],
    )
