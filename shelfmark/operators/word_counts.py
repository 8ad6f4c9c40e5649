"""Word counts over tables with a ``line`` column, plus ``file_name`` and ``byte_offset`` where position matters."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    desc,
    element_at,
    explode,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    shiftright,
    size,
    split,
    struct,
    when,
)

from shelfmark.functions.columns import pushdown_barrier, total
from shelfmark.functions.words import WordRule, words
from shelfmark.plans.ranking import top_k_per_group, with_running_totals

# Files are split into 256 KiB segments, which are grouped into 64 GiB sections.
SEGMENT_BITS = 18


def split_words(lines: DataFrame, rule: WordRule = WordRule.PLAIN) -> DataFrame:
    """Explode each line into one row per ``word`` with its zero-based ``position``, keeping the other columns."""
    other_cols = [name for name in lines.columns if name != "line"]
    return lines.select(
        *other_cols, posexplode(words("line", rule)).alias("position", "word")
    )


def count_words(lines: DataFrame, rule: WordRule = WordRule.PLAIN) -> DataFrame:
    """Return ``word, count`` for a batch or streaming DataFrame of lines."""
    return split_words(lines, rule).groupBy("word").count()


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two word count tables, returning ``word, count_before, count_added, count``."""
    combined = before.withColumnRenamed("count", "count_before").unionByName(
        after, allowMissingColumns=True
    )
    return combined.groupBy("word").agg(
        total("count_before").alias("count_before"),
        (total("count") - total("count_before")).alias("count_added"),
        total("count").alias("count"),
    )


def compare_rules(lines: DataFrame) -> DataFrame:
    """Count the total, distinct and single-occurrence words under each tokenization rule.

    The input is scanned once. No rule produces a word spanning a space or line break, so the text is split
    on those delimiters and each distinct chunk is tokenized only once per rule.
    """
    chunks = (
        lines.select(explode(split("line", r"[ \r\n]")).alias("chunk"))
        .groupBy("chunk")
        .count()
    )
    rule_words = [
        struct(lit(rule.value).alias("rule"), words("chunk", rule).alias("words"))
        for rule in WordRule
    ]
    counts = (
        chunks.select("count", inline(array(*rule_words)))
        .select("rule", "count", explode("words").alias("word"))
        .groupBy("rule", "word")
        .agg(F.sum("count").alias("count"))
    )

    def build_rule_stats(rule: WordRule) -> Column:
        count = when(col("rule") == rule.value, col("count"))
        return struct(
            lit(rule.value).alias("rule"),
            total(count).alias("n_words"),
            F.count(count).alias("n_distinct"),
            count_if(count == 1).alias("n_once"),
        )

    return counts.agg(array(*map(build_rule_stats, WordRule)).alias("rules")).select(
        inline("rules")
    )


def top_words_per_file(
    lines: DataFrame,
    stop_words: DataFrame,
    k: int = 10,
    rule: WordRule = WordRule.LETTERS_LOWER,
) -> DataFrame:
    """Return each file's ``k`` most frequent words and their ``share`` of its total, excluding stop words from both."""
    counts = (
        split_words(lines, rule)
        .groupBy("file_name", "word")
        .count()
        .join(stop_words, "word", "left_anti")
    )
    file_totals = counts.groupBy("file_name").agg(F.sum("count").alias("n_words"))
    top_words = top_k_per_group(counts, ["file_name"], [desc("count"), "word"], k)
    return top_words.join(file_totals, "file_name").select(
        "file_name",
        "rank",
        "word",
        "count",
        (col("count") / col("n_words")).alias("share"),
    )


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Return each word's ``rank`` by count and the ``cumulative_share`` of all occurrences up to that rank."""
    ranked = with_running_totals(
        counts, [desc("count"), "word"], rank=lit(1), covered=col("count")
    )
    n_words = ranked.agg(F.sum("count")).scalar()
    return ranked.select(
        "word", "count", "rank", (col("covered") / n_words).alias("cumulative_share")
    )


def count_word_pairs(
    lines: DataFrame, rule: WordRule = WordRule.LETTERS_LOWER
) -> DataFrame:
    """Count bigrams as ``word1, word2, count``, including those that span line breaks within a file.

    To avoid sorting a whole file in one task, boundary bigrams are computed hierarchically: between lines
    in a segment, segments in a section, and sections in a file. Only each span's first and last word are needed.
    """
    tokenized = lines.select(
        "file_name", "byte_offset", pushdown_barrier(words("line", rule).alias("word1"))
    )
    next_words = F.slice("word1", 2, size("word1")).alias("word2")
    within_line_pairs = tokenized.select(inline(arrays_zip("word1", next_words)))

    spans = tokenized.filter(size("word1") > 0).select(
        "file_name",
        col("byte_offset").alias("place"),
        shiftright("byte_offset", SEGMENT_BITS).alias("parent"),
        element_at("word1", 1).alias("first"),
        element_at("word1", -1).alias("last"),
    )
    # All three levels reuse this shuffle.
    spans = spans.repartition("file_name", "parent")
    pairs = [within_line_pairs, _boundary_word_pairs(spans)]
    for parent in (shiftright("place", SEGMENT_BITS), lit(0)):
        spans = (
            spans.groupBy("file_name", "parent")
            .agg(
                min_by("first", "place").alias("first"),
                max_by("last", "place").alias("last"),
            )
            .withColumnRenamed("parent", "place")
            .withColumn("parent", parent)
        )
        pairs.append(_boundary_word_pairs(spans))
    return (
        reduce(DataFrame.unionByName, pairs).dropna().groupBy("word1", "word2").count()
    )


def _boundary_word_pairs(spans: DataFrame) -> DataFrame:
    parent_window = Window.partitionBy("file_name", "parent").orderBy("place")
    return spans.select(
        lag("last").over(parent_window).alias("word1"), col("first").alias("word2")
    )
