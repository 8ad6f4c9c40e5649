"""Tests for threshold-scaled sketches against a Python reference, and for their similarity estimates."""

import pytest
import xxhash
from pyspark.sql.functions import lit

from shelfmark.llm.fingerprints import (
    Sketcher,
    containment,
    jaccard_similarity,
    sketch_documents,
)
from tests.helpers import assert_same_rows, table
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_text, uses_python_udf


def reference_sketch(*texts: str | None) -> list[int]:
    hashes = set()
    for text in texts:
        word_hashes = [
            xxhash.xxh64_intdigest(word.lower().encode(), 42)
            for word in plain.words(text)
        ]
        for start in range(max(len(word_hashes) - 4, 1) if word_hashes else 0):
            shingle_hash = 42
            for word_hash in word_hashes[start : start + 5]:
                shingle_hash = xxhash.xxh64_intdigest(
                    word_hash.to_bytes(8, "little"), shingle_hash
                )
            hashes.add(shingle_hash >> 1)
    return [
        value
        for rank, value in enumerate(sorted(hashes))
        if value < 2**63 // 8 or rank == 0
    ]


def test_sketch_contains_all_hashes_below_threshold(spark):
    sketches_df = sketch_documents(documents(spark, EDGE_CASE_TEXTS))
    assert_same_rows(
        sketches_df,
        [(doc_id, reference_sketch(text)) for doc_id, text in EDGE_CASE_TEXTS],
    )
    assert not uses_python_udf(sketches_df)
    assert sketch_documents(documents(spark, [])).collect() == []


def test_pairwise_containment_jaccard_and_merge(spark):
    short_text = generate_text(1, 400)
    long_text = generate_text(2, 20_000)
    pairs = [
        (short_text, f"{long_text} {short_text}"),
        (f"{short_text} {generate_text(3, 400)}", f"{short_text} {long_text}"),
        (short_text, long_text),
    ]
    pairs += [("", None), ("", short_text), ("short", "short"), ("short", "brief")]
    sketcher = Sketcher()
    texts_df = table(spark, pairs, "one string, other string")
    sketches_df = texts_df.withColumns(
        {column: sketcher.sketch(column) for column in texts_df.columns}
    )
    result_df = sketches_df.select(
        containment("one", "other"),
        jaccard_similarity("one", "other"),
        sketcher.merge("one", "other"),
    )
    containment_scores, jaccard_scores, merged_sketches = zip(*result_df.collect())

    assert containment_scores == (1, pytest.approx(0.5, abs=0.12), 0, 1, 0, 1, 0)
    assert jaccard_scores[0] == pytest.approx(0.02, abs=0.01)
    assert list(merged_sketches) == [reference_sketch(*pair) for pair in pairs]


def test_containment_in_merged_collection(spark):
    sketcher = Sketcher()
    sketches_df = sketch_documents(
        documents(
            spark,
            [
                (1, generate_text(1, 500)),
                (2, generate_text(2, 500)),
                (2, generate_text(2, 500)),
            ],
        )
    )
    collection_df = sketcher.merge_groups(
        sketches_df.withColumn("shelf", lit("one")), "shelf"
    )
    assert sorted(row.hash for row in collection_df.collect()) == reference_sketch(
        generate_text(1, 500), generate_text(2, 500)
    )

    query_rows = [
        (1, generate_text(1, 300)),
        (2, f"{generate_text(2, 500)} {generate_text(3, 500)}"),
        (3, generate_text(4, 300)),
        (4, None),
    ]
    result_df = sketcher.containment_in(
        sketch_documents(documents(spark, query_rows)), collection_df
    )
    assert dict(result_df.collect()) == {1: 1, 2: pytest.approx(0.5, abs=0.12), 3: 0}
