"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfmark.plans.scratch import materialize
from tests.llm import plain
from tests.llm.rows import documents, generate_text

CLEAN_ROWS = [
    (i, generate_text(i, 80, lang), lang, f"source{i % 3}")
    for i, lang in enumerate(["aa", "bb"] * 30)
]
ROWS_WITHOUT_LETTERS = [
    (100, None, "aa", None),
    (101, "", None, "source0"),
    (102, "1 2 3", "bb", "source1"),
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (200, CLEAN_ROWS[1][1] + "\n", None, None),
    (None, *CLEAN_ROWS[2][1:]),
]
# The password is fake test data.
ROW_WITH_SECRET = (
    300,
    f"{generate_text(300, 9000)} password=madeup123",
    "aa",
    "source0",
)


def test_each_stage_processes_previous_stage_output(spark):
    docs_df = documents(
        spark, CLEAN_ROWS + ROWS_WITHOUT_LETTERS + DUPLICATE_ROWS + [ROW_WITH_SECRET]
    )
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    identified, deduplicated, redacted, mixed = (
        Counter(row[:4] for row in rows) for rows in stage_outputs[:4]
    )

    assert identified == Counter(CLEAN_ROWS + DUPLICATE_ROWS + [ROW_WITH_SECRET])
    assert deduplicated == Counter(CLEAN_ROWS + [ROW_WITH_SECRET])
    assert redacted == Counter(
        CLEAN_ROWS + [(300, f"{generate_text(300, 9000)} [REDACTED]", "aa", "source0")]
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs[2])

    available_words = Counter()
    sampled_words = Counter()
    for row in redacted:
        available_words[row[3]] += len(plain.words(row[1]))
        sampled_words[row[3]] += len(plain.words(row[1])) * mixed[row]
    assert mixed <= redacted + redacted
    for source, target in plain.mix_targets(available_words).items():
        max_doc_words = max(
            len(plain.words(row[1])) for row in redacted if row[3] == source
        )
        assert sampled_words[source] == pytest.approx(target, abs=max_doc_words / 2 + 1)

    assert Counter(row.doc_id for row in stage_outputs[4]) == Counter(
        row.doc_id for row in stage_outputs[3]
    )
    assert all(row.n_tokens == len(row.ids) >= 80 for row in stage_outputs[4])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
