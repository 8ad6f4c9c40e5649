"""Tests for secret detection and redaction against a Python reference, and for incremental scans via the ledger."""

import random

from shelfmark.llm.secret_scan import (
    BASE_RULES,
    CHUNK_CHARS,
    PLACEHOLDER,
    Rule,
    SecretLedger,
)
from tests.helpers import assert_same_rows, table
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_text, uses_python_udf

# All credentials in this file are fake test data.
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    "password",
    "Token",
    "API_KEY",
    "apikey",
    "ſecret",
    "=",
    ": ",
    '"',
    "'",
    " ",
    "\n",
    "abc",
    "x/y+z",
    "𠮷",
]
FRAGMENTS += ["AKIA", "MADEUP00", "0123456789ab", "token=", ACCESS_KEY, HEX]


def test_findings_match_python_reference(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (100 + i, "".join(rng.choices(FRAGMENTS, k=25))) for i in range(200)
    ] + EDGE_CASE_TEXTS
    rows += [
        (None, "token=token =abcdefg"),
        (9, f"{generate_text(1, 20_000)} {ACCESS_KEY}"),
        (10, f"{HEX} é " * 3000),
    ]
    rows += [(11, f"token={HEX}")] * 3
    findings_df = SecretLedger(spark, str(tmp_path)).findings(documents(spark, rows))
    actual = [
        (doc_id, list(map(tuple, spans))) for doc_id, spans in findings_df.collect()
    ]
    assert_same_rows(
        actual, [(doc_id, plain.secret_spans(text)) for doc_id, text in rows]
    )
    assert not uses_python_udf(findings_df)


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def make_revisions_df(*rows):
        return table(spark, rows, "file string, revision int, text string")

    initial_rows = [("a", 1, f"pin 1234 {ACCESS_KEY}"), ("a", 2, "clean")]
    updated_df = make_revisions_df(
        *initial_rows, ("moved", 3, initial_rows[0][2]), ("b", 3, "pin 99")
    )
    assert (
        SecretLedger(spark, str(tmp_path), BASE_RULES)
        .scan(make_revisions_df(*initial_rows))
        .count()
        == 2 * 3
    )

    updated_rule = Rule("assign", "pin [0-9]+")
    ledger = SecretLedger(spark, str(tmp_path), [updated_rule, *BASE_RULES[1:]])
    scanned_versions = [row.rule for row in ledger.scan(updated_df).collect()]
    assert sorted(scanned_versions) == sorted(
        [updated_rule.version] * 3 + [rule.version for rule in BASE_RULES[1:]]
    )

    expected_spans = [("assign", 0, 8), ("access", 9, 29)]
    findings = {
        row[:2]: row.spans
        for row in ledger.findings(updated_df, ["file", "revision"]).collect()
    }
    assert findings == {
        ("a", 1): expected_spans,
        ("a", 2): [],
        ("moved", 3): expected_spans,
        ("b", 3): [("assign", 0, 6)],
    }


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark, tmp_path):
    pem_marker = "-----{} RSA PRIVATE KEY-----"
    expected_by_input = {
        f'𠮷 token = "{HEX}" and {ACCESS_KEY}': '𠮷 [REDACTED]" and [REDACTED]',
        f"key {pem_marker.format('BEGIN')}\nbWFkZSB1cA==\n{pem_marker.format('END')}.": "key [REDACTED].",
        "jwt " + ".".join(["eyJmadeupmadeup"] * 3): "jwt [REDACTED]",
        f"use ghp_{'X' * 36} now": "use [REDACTED] now",
        "see db://me:madeup@example.org:80/": "see db[REDACTED]example.org:80/",
    }
    docs_df = documents(spark, [*enumerate(expected_by_input), *EDGE_CASE_TEXTS])
    redacted_df = SecretLedger(spark, str(tmp_path)).redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [*enumerate(expected_by_input.values()), *EDGE_CASE_TEXTS],
    )


def test_redaction_matches_reference_across_chunk_boundaries_and_with_many_secrets(
    spark, tmp_path
):
    def reference_redact(text):
        segments, offset = [], 0
        for _, start, end in plain.secret_spans(text):
            if start >= offset:
                segments.append(text[offset:start])
            offset = max(offset, end)
        return PLACEHOLDER.join([*segments, text[offset:]])

    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=600)) for _ in range(20)]
    texts += [
        f"{'𠮷' * (CHUNK_CHARS + shift)}{HEX}\r\n{generate_text(shift, 500)} {HEX}"
        for shift in (-33, -32, -1, 0, 1)
    ]
    texts += [f"{HEX} é " * 50_000, HEX + ACCESS_KEY]
    redacted_df = SecretLedger(spark, str(tmp_path), BASE_RULES).redact(
        documents(spark, enumerate(texts))
    )
    assert dict(redacted_df.select("doc_id", "text").collect()) == dict(
        enumerate(map(reference_redact, texts))
    )
    assert not uses_python_udf(redacted_df)


def test_empty_input_has_no_findings(spark, tmp_path):
    assert (
        SecretLedger(spark, str(tmp_path)).findings(documents(spark, [])).collect()
        == []
    )
