"""Predefined queries, each taking ``(spark, data_dir)`` and applying one operator to a whole table.

``data_dir`` contains ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels`` (``doc_id, toxic``),
``embeddings`` (``vec_id, embedding, label``) and ``pages`` (``page_id, url, html``). Large results are reported
as digests, which can be compared across runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shelfmark.llm import (
    embedding_dedup,
    fingerprints,
    html_extraction,
    mixing,
    simhash,
    warc,
)
from shelfmark.llm.bpe import BytePairEncoding
from shelfmark.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from shelfmark.llm.sampling import assign_fold
from shelfmark.llm.secret_scan import BASE_RULES, SecretLedger
from shelfmark.llm.tables import read_table
from shelfmark.llm.toxicity import train_toxicity_model, score_toxicity
from shelfmark.plans.scratch import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
TOXIC_SCORE = 0.7


def word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairEncoding:
    """Load the word-level tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairEncoding(
        spark, str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    )


def _is_held_out(n_folds: int, holdout_fold: int) -> Column:
    return assign_fold(n_folds).eqNullSafe(holdout_fold).alias("held_out")


def train_language_model_with_holdout(docs: DataFrame) -> LanguageModel:
    """Train a language classifier on 80% of the documents, holding out the rest for evaluation."""
    return train_language_model(docs.filter(~_is_held_out(5, 0)))


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sketch, which holds about an eighth of its five-word shingle hashes."""
    return fingerprints.sketch_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a mix of 150% of the corpus, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.repeating_weights(docs, SOURCE_WEIGHTS)).usage()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label edges (cosine similarity >= 0.98), connected component and keep flag."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def tokens_with_digests(docs: DataFrame) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and the decoded text."""
    encoded = word_tokenizer(docs.sparkSession).encode(docs, decode_again=True)
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokens_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels, holding out the rest."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back each page's record."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    pages = warc.read_pages(spark, archive_dir)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents, holding out the rest."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_model_with_holdout(docs))
    return predictions.select(
        "doc_id", _is_held_out(5, 0), "lang_pred", "score", "ambiguous"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest of base rule matches."""
    findings = SecretLedger(spark, scratch_path(spark, "ledger")).findings(
        read_table(spark, data_dir, "documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))
