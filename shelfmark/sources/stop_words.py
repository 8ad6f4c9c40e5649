"""Load stop words as DataFrames with a single ``word`` column."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from shelfmark.functions.words import WordRule, words
from shelfmark.sources.text_files import read_lines


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Return Spark's built-in stop words for ``language``."""
    return spark.range(1).select(
        explode(lit(StopWordsRemover.loadDefaultStopWords(language))).alias("word")
    )


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read whitespace-separated stop words from a text file, lowercased and deduplicated."""
    return (
        read_lines(spark, path)
        .select(explode(words("line", WordRule.LOWER)).alias("word"))
        .distinct()
    )
