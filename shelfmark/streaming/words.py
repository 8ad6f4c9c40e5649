"""Running word counts over a stream of lines."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.words import WordRule
from shelfmark.operators.word_counts import count_words
from shelfmark.streaming.base import StreamJob


class RunningWordCounts(StreamJob):
    """Maintain cumulative ``word, count`` totals. Each batch upserts only the words that it contains."""

    def __init__(
        self, spark: SparkSession, folder: str, rule: WordRule = WordRule.PLAIN
    ):
        super().__init__(spark, folder, "word string, count bigint", ["word"])
        self.rule = rule

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return count_words(stream_df, self.rule)
