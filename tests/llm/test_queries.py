"""Tests for the built-in queries on full tables, using Python references or held-out accuracy."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfmark.llm import __main__ as commands
from shelfmark.llm import queries
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm import plain
from tests.llm.rows import tokenizer_file


@pytest.fixture(scope="module")
def docs(data_dir):
    return {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}


def test_source_mix(spark, data_dir, docs):
    available_words = Counter()
    sampled_words = Counter()
    for row in queries.source_mix(spark, data_dir).collect():
        available_words[docs[row.doc_id]["source"]] += len(
            plain.words(docs[row.doc_id]["text"])
        )
        sampled_words[docs[row.doc_id]["source"]] += row.taken
    assert sampled_words == pytest.approx(plain.mix_targets(available_words), abs=0.5)


def test_embedding_duplicates(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(data_dir, "embeddings")
    ]
    assert_same_rows(
        queries.embedding_duplicates(spark, data_dir).drop("audited_recall"),
        plain.cosine_groups(rows),
    )


def test_token_digests(spark, data_dir, docs):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k"))
    expected = []
    for doc_id, doc in docs.items():
        token_ids = reference_tokenizer.encode(
            doc["text"] or "", add_special_tokens=False
        ).ids
        decoded = reference_tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                plain.sha256(" ".join(map(str, token_ids))),
                plain.sha256(decoded),
            )
        )
    assert_same_rows(queries.token_digests(spark, data_dir), expected)


def test_simhash_duplicates(spark, data_dir, docs):
    fingerprints = [plain.simhash(doc["text"]) for doc in docs.values()]
    expected = zip(
        docs,
        map("{:016x}".format, fingerprints),
        plain.hamming_groups(list(docs), fingerprints),
    )
    assert_same_rows(queries.simhash_duplicates(spark, data_dir), expected)


def test_toxicity_scores(spark, data_dir, docs):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert {i: row.held_out for i, row in scores.items()} == {
        i: zlib.crc32(b"%d" % i) % 3 == 1 for i in docs
    }
    held_out_labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (row["toxic"], scores[row["doc_id"]].predicted) for row in held_out_labels
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.7
    )


def test_archived_pages(spark, data_dir):
    expected_sizes = [
        (row["page_id"], len((row["html"] or "").encode()))
        for row in read_table_rows(data_dir, "pages")
    ]
    assert_same_rows(
        queries.archived_pages(spark, data_dir).select("page_id", "payload_bytes"),
        expected_sizes,
    )


def test_document_languages(spark, data_dir, docs):
    predictions = queries.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        i: zlib.crc32(b"%d" % i) % 5 == 0 for i in docs
    }
    assert (
        np.mean(
            [
                row.lang_pred == docs[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert np.mean([row.ambiguous for row in predictions]) < 0.01


def test_secret_findings(spark, data_dir, docs):
    expected = []
    for doc_id, doc in docs.items():
        spans = plain.secret_spans(doc["text"])
        counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                plain.sha256(serialized_spans),
                serialized_spans,
            )
        )
    assert_same_rows(queries.secret_findings(spark, data_dir), expected)


def test_page_texts_via_cli(spark, data_dir, tmp_path):
    commands.run(
        spark,
        commands.parser.parse_args(["page_texts", data_dir, str(tmp_path / "texts")]),
    )
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(" ".join(block) for block in blocks if block)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(spark.read.parquet(str(tmp_path / "texts")), expected)
