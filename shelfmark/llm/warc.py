"""Read and write web pages as dictionary-compressed WARC archives with deduplicated payloads."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    lit,
    octet_length,
    sequence,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.llm import warc_format
from shelfmark.llm.batches import SLICE_BYTES, batch_by_size, text_slices
from shelfmark.llm.lookup import salted_left_join
from shelfmark.llm.tables import digest, null_to_empty
from shelfmark.plans.scratch import materialize, release
from shelfmark.sources import storage
from shelfmark.sources.text_files import decode_utf8

EXTENSION = ".warc.zst"
# Roll over to a new archive at this uncompressed size. A task holds one archive in memory at a time.
ARCHIVE_BYTES = 64 * 1024 * 1024
COMPRESSION_LEVEL = 6
NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_ESCAPES = {code: quote(chr(code)) for code in [*range(ord(" ") + 1), 127]}

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record_id(page: dict, sha256: bytes, copy_number: int) -> str:
    """Build a deterministic record id that is stable across task retries. ``copy_number`` distinguishes duplicates."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page['page_id'], page['url'], sha256.hex(), copy_number)))}>"


def _target_uri(page: dict) -> str:
    return (page["url"] or NO_URL).translate(_URL_ESCAPES)


def _build_record(row: dict, date: str) -> bytes:
    """Build a response record, or a revisit record if the row has an ``original``. Both include the HTTP headers."""
    page, original = row["page"], row["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, row["content"], row["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_base32(row['sha1'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, row["content"], 1)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = date
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    return warc_format.format_record(
        headers, http_headers.encode() + (row["html"] or "").encode()
    )


def _plan_records(
    payloads: DataFrame, page_counts: DataFrame, min_dedup_bytes: int
) -> DataFrame:
    """Return one row per WARC record. Map-side deduplication means a hot payload is shuffled only once per task."""
    should_dedup = col("size") >= min_dedup_bytes
    bodies = payloads.groupBy(
        "content", "sha1", "size", when(~should_dedup, col("page")).alias("owner")
    ).agg(
        F.max("page").alias("page"),
        first("html").alias("html"),
        count("*").alias("copies"),
    )
    n_responses = when(should_dedup, 1).otherwise(col("copies"))
    responses = bodies.withColumn("copy", explode(sequence(lit(1), n_responses)))

    dedup_candidates = page_counts.where(should_dedup)
    originals = dedup_candidates.groupBy("content").agg(F.max("page").alias("original"))
    is_revisit = (col("page") != col("original")) | (col("copy") > 1)
    revisits = (
        salted_left_join(dedup_candidates, originals, "content", spread_by="page")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .where(is_revisit)
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop(
        "owner", "copies"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_dedup_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to archives in a new folder.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the greatest (id, URL) becomes
    the response record, and all other rows, including its own duplicates, become revisit records. Null html is
    written as an empty payload and a missing URL as ``about:blank``. Spaces and control characters in URLs are
    percent-encoded.
    """
    spark = pages.sparkSession
    storage.require_absent(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    html = null_to_empty("html")
    payloads = pages.select(
        struct("page_id", "url").alias("page"),
        digest(html).alias("content"),
        unhex(F.sha1(html)).alias("sha1"),
        octet_length(html).alias("size"),
        html.alias("html"),
    )
    page_counts = materialize(
        payloads.groupBy("page", "content", "sha1", "size").agg(
            count("*").alias("copies")
        )
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in text_slices(batch["html"])
            for row in batch[chunk].to_pylist()
        )
        for records in batch_by_size(
            (_build_record(row, date) for row in rows), len, archive_bytes
        ):
            yield pa.record_batch(
                {"archive": [warc_format.compress_archive(records, COMPRESSION_LEVEL)]}
            )

    # Spark's text writer passes bytes through, supports any file system and discards output from failed attempts.
    # It requires a line separator after each row, so use an empty skippable frame.
    archives = _plan_records(payloads, page_counts, min_dedup_bytes).mapInArrow(
        build_archives, "archive binary"
    )
    writer = archives.select(col("archive").cast("string")).write
    writer.options(maxRecordsPerFile=1, **storage.SUCCESS_MARKER_OPTIONS)
    writer.text(
        folder, compression="none", lineSep=warc_format.EMPTY_FRAME.decode("ascii")
    )
    storage.change_extensions(spark, folder, ".txt", EXTENSION)
    release(page_counts)


def _record_to_row(archive: str, record: warc_format.Record) -> dict:
    headers = record.headers
    payload_digest = headers.get("warc-payload-digest", "")
    payload = None
    if headers.get("warc-type") == "response":
        payload = record.block.partition(warc_format.BLANK_LINE)[2]
        computed_digest = f"sha1:{_base32(hashlib.sha1(payload).digest())}"
        if payload_digest.startswith("sha1:") and payload_digest != computed_digest:
            raise ValueError(
                f"The payload at byte {record.offset} of {archive} does not have its declared digest"
            )
        payload_digest = computed_digest
    return {
        "archive": archive,
        "offset": record.offset,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "payload_digest": payload_digest.removeprefix("sha1:") or None,
        "original_id": headers.get("warc-refers-to"),
        "payload": payload,
    }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder's archives using ``RECORD_SCHEMA``. Only response records have a payload.

    Checksums, lengths and payload digests are verified, and corrupt data fails the read.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            (path.as_py(), content.as_py())
            for batch in batches
            for path, content in zip(*batch.columns)
        )
        rows = (
            _record_to_row(path, record)
            for path, content in files
            for record in warc_format.read_archive(content)
        )
        for chunk in batch_by_size(
            rows, lambda row: 256 + len(row["payload"] or b""), SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses and revisits as ``page_id, url, record_type, payload_digest, refers_to, payload_bytes, html``.

    A revisit gets the payload of the response it ``refers_to``, or nulls if that response is not in the folder.
    Payloads are shuffled only if ``html`` is selected.
    """
    records = read_records(spark, folder)
    metadata_cols = ["page_id", "url", "record_type", "payload_digest"]
    payload = col("payload")
    body_cols = [
        octet_length(payload).cast("bigint").alias("payload_bytes"),
        decode_utf8(payload).alias("html"),
    ]
    responses, revisits = (
        records.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *body_cols,
    )
    revisits = materialize(revisits.select(*metadata_cols, "original_id", "record_id"))
    resolved = salted_left_join(
        revisits, originals, "original_id", spread_by="record_id"
    ).drop("original_id", "record_id")
    return resolved.unionByName(
        responses.select(*metadata_cols, *body_cols), allowMissingColumns=True
    )
