"""From raw documents to token ids: identify languages, drop near-duplicates, redact secrets, mix and encode.

Every stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet in the shared directory
and read back as the next stage's input, so a failure never recomputes more than one stage. All stages except
the last preserve the input columns and return an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfmark.llm import language_id, mixing, simhash
from shelfmark.llm.queries import (
    SOURCE_WEIGHTS,
    train_language_model_with_holdout,
    tokens_with_digests,
)
from shelfmark.llm.secret_scan import SecretLedger
from shelfmark.llm.tables import read_table
from shelfmark.plans.scratch import materialize, release, scratch_path
from shelfmark.sources import storage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or are tied between two languages.

    The model is trained on the ``lang`` labels, so the result is empty if no document is labelled.
    """
    return language_id.filter_identified(docs, train_language_model_with_holdout(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 3), keeping the lowest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted = SecretLedger(spark, scratch_path(spark, "ledger")).redact(docs)
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, at most twice each, until each source has its weighted share of 150% of the words."""
    return mixing.mix_documents(docs, mixing.repeating_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and decoded text. Documents sampled twice appear twice."""
    return tokens_with_digests(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    with SparkSession.builder.appName(
        "shelfmark corpus pipeline"
    ).getOrCreate() as spark:
        storage.require_absent(spark, args.output)
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
