"""Incremental secret scanning across all document versions, using only built-in Spark expressions.

Each text is keyed by its SHA-256 (its *blob*), and each rule by a digest of its definition (its *version*). A ledger
folder stores the result for each (blob, rule version) pair. Copies, renamed files and unchanged revisions are
therefore never rescanned, only changed rules are rerun, and findings are joined back to every path that has
contained the blob. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    floor,
    inline,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from shelfmark.functions.columns import array_literal, let
from shelfmark.llm.lookup import salted_left_join
from shelfmark.llm.tables import digest, null_to_empty, row_struct
from shelfmark.plans.joins import broadcast_if_small
from shelfmark.plans.scratch import materialize
from shelfmark.sources import storage
from shelfmark.sources.stored import VersionedBatchStore
from shelfmark.sources.tables import empty_table

LEDGER_SCHEMA = "blob binary, rule string, start bigint, end bigint"
PLACEHOLDER = "[REDACTED]"
CHUNK_CHARS = 1024


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is discarded if its capture group ``value_group`` has
    fewer than ``least_length`` characters.
    """

    kind: str
    pattern: str
    value_group: int = 0
    least_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever any field does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        least_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a recognisable format: PEM keys, JSON web tokens, prefixed tokens and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]++-----END \1-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("prefixed_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)


def _blob_digest(text_col: str) -> Column:
    return digest(null_to_empty(text_col)).alias("blob")


def _find_matches(rule: Rule) -> Column:
    """Return a ``gap, length, counts`` struct for each match in ``text``.

    ``gap`` is the distance from the previous match, and ``counts`` is whether the value meets the minimum length.
    """

    def extract_group(group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    def measure_match(match: Column) -> Column:
        meets_min_length = length(match["value"]) >= rule.least_length
        return struct(
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            meets_min_length.alias("counts"),
        )

    def build_match_structs(matches: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, size(matches))
        values = extract_group(rule.value_group) if rule.value_group else matches
        parts = arrays_zip(gaps, matches, values).cast(
            "array<struct<gap: string, whole: string, value: string>>"
        )
        return when(size(matches) > 0, transform(parts, measure_match))

    return let(extract_group(0), build_match_structs)


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build ledger rows from ``blob, text, unseen``. A (blob, rule) pair with no findings gets a null ``start``."""

    def apply_rule(rule: Rule) -> Column:
        result = struct(
            lit(rule.version).alias("rule"), _find_matches(rule).alias("matches")
        )
        return when(array_contains("unseen", rule.version), result)

    pairs = blobs.select("blob", inline(array_compact(array(*map(apply_rule, rules)))))
    matches = pairs.select(
        "blob", "rule", posexplode_outer("matches").alias("nth", "match")
    )
    running_window = (
        Window.partitionBy("blob", "rule")
        .orderBy("nth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = when(
        col("match.counts"),
        F.sum(col("match.gap") + col("match.length")).over(running_window),
    )
    return matches.select(
        "blob", "rule", (end - col("match.length")).alias("start"), end.alias("end")
    )


def _clean_spans(findings: DataFrame) -> DataFrame:
    """Return each blob's clean spans (``stretches``) before each run of overlapping findings, and its ``last_end``."""
    preceding_rows = (
        Window.partitionBy("blob")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ordered = findings.withColumn(
        "covered", coalesce(F.max("end").over(preceding_rows), lit(0))
    )
    clean_span = struct(col("covered").alias("start"), col("start").alias("end"))
    clean_spans = sort_array(
        collect_list(when(col("covered") <= col("start"), clean_span))
    )
    return ordered.groupBy("blob").agg(
        clean_spans.alias("stretches"), F.max("end").alias("last_end")
    )


def _redact_text(text: Column) -> Column:
    """Concatenate the clean spans in ``stretches`` and the text after ``last_end``, separated by placeholders.

    Locating a code point requires a scan from the start of the string, so spans are extracted from short chunks.
    The cost then grows with the text length plus the number of secrets, not with their product.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first, last = (
            floor(span[field] / CHUNK_CHARS).cast("int") for field in ("start", "end")
        )
        chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
        return substr(
            chunk_text, span["start"] % CHUNK_CHARS + 1, span["end"] - span["start"]
        )

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0)
    segments = let(
        chunks,
        lambda bound_chunks: transform(
            "stretches", lambda span: extract_span(bound_chunks, span)
        ),
    )
    return concat_ws(PLACEHOLDER, segments, substr(text, col("last_end") + 1))


class SecretLedger:
    """A persistent store of scan results. Each scan adds one sub-folder, which is visible only once committed.

    Input DataFrames hold document versions: a ``text`` column, where null is treated as empty, and any columns
    that identify its source.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    ):
        self.spark = spark
        self.rules = list(dict.fromkeys(rules))
        self._rule_versions = [rule.version for rule in self.rules]
        self._scans = VersionedBatchStore(spark, folder)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan the (blob, rule version) pairs missing from the ledger and return the appended rows."""
        blobs = docs.select(_blob_digest("text"), null_to_empty("text").alias("text"))
        all_rules = array_literal(self._rule_versions, "string")
        if self._scans.versions():
            seen = (
                self._entries().groupBy("blob").agg(collect_set("rule").alias("seen"))
            )
            unseen = array_except(all_rules, coalesce("seen", array())).alias("unseen")
            pending = (
                blobs.select("blob")
                .distinct()
                .join(seen, "blob", "left")
                .select("blob", unseen)
            )
            blobs = blobs.join(
                broadcast_if_small(materialize(pending.filter(size("unseen") > 0))),
                "blob",
            )
        else:
            blobs = blobs.withColumn("unseen", all_rules)

        writer = _scan(blobs.dropDuplicates(["blob"]), self.rules).write.options(
            **storage.SUCCESS_MARKER_OPTIONS
        )
        committed = self._scans.commit(
            uuid.uuid4().hex, lambda scan: writer.parquet(scan.path)
        )
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(committed.path)

    def findings(
        self, docs: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Run an incremental scan and return ``path_cols`` and ``spans`` for every row, including duplicates.

        Spans are ``kind, start, end`` and cover whole matches. Offsets are zero-based code points with an exclusive
        end. Spans are sorted by start and then by rule order. A text with no findings gets an empty list.
        """
        self.scan(docs)
        locations = materialize(
            docs.select(struct(*path_cols).alias("path"), _blob_digest("text"))
        )
        joined = salted_left_join(locations, self._spans(), "blob", spread_by="path")
        return joined.select("path.*", coalesce("spans", array()).alias("spans"))

    def redact(
        self, docs: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Run an incremental scan and return all rows and columns with secrets redacted.

        Null texts and texts with no findings are unchanged.
        """
        self.scan(docs)
        rows = docs.select(
            row_struct(), xxhash64(*path_cols).alias("path"), _blob_digest("text")
        )
        text = when(isnull("last_end"), col("row.text")).otherwise(
            _redact_text(col("row.text"))
        )
        joined = salted_left_join(
            rows, _clean_spans(self._found()), "blob", spread_by="path"
        )
        return joined.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def _entries(self) -> DataFrame:
        folders = [scan.path for scan in self._scans.versions()]
        if not folders:
            return empty_table(self.spark, LEDGER_SCHEMA)
        return (
            self.spark.read.schema(LEDGER_SCHEMA)
            .parquet(*folders)
            .filter(col("rule").isin(self._rule_versions))
        )

    def _found(self) -> DataFrame:
        return self._entries().filter(col("start").isNotNull())

    def _spans(self) -> DataFrame:
        """Return ``blob, spans`` for blobs with at least one finding under the current rules."""
        rule_index = (
            array_position(array_literal(self._rule_versions, "string"), col("rule"))
            - 1
        )
        kinds = array_literal([rule.kind for rule in self.rules], "string")

        def add_kind(span: Column) -> Column:
            return struct(
                kinds[span["nth_rule"]].alias("kind"),
                *(span[field].alias(field) for field in ("start", "end")),
            )

        spans = transform(
            sort_array(
                collect_list(struct("start", rule_index.alias("nth_rule"), "end"))
            ),
            add_kind,
        )
        return self._found().groupBy("blob").agg(spans.alias("spans"))
