"""Tests for WARC archives: binary format conformance and lossless page round trips."""

import base64
import hashlib
import struct

import pytest
import zstandard

from shelfmark.llm import warc, warc_format
from tests.helpers import assert_same_rows
from tests.llm.rows import make_pages_df, generate_text

DUPLICATE_HTML = f"<p>{generate_text(1)}</p>"
ROWS = [
    (
        i,
        f"http://example.org/{i}",
        DUPLICATE_HTML if i % 3 == 0 else f"<p>{generate_text(100 + i)}</p>",
    )
    for i in range(60)
]
ROWS += [
    (60, "http://example.org/é", None),
    (61, None, ""),
    (62, "http://example.org/long", generate_text(2, 200_000)),
]
ROWS += [(63, "http://example.org/twice", "𠮷\r\n\r\nWARC/1.1\r\n\0")] * 2 + [
    (None, "http://example.org/a b\n", DUPLICATE_HTML)
]


def expected_page(page_id, url, html, refers_to):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    url = (url or "about:blank").replace(" b\n", "%20b%0A")
    return (
        page_id,
        url,
        "response" if refers_to is None else "revisit",
        digest,
        refers_to,
        len(payload),
        html or "",
    )


@pytest.mark.parametrize("least_bytes", [0, 100])
def test_pages_round_trip_with_duplicates_as_revisits_of_highest_page_id(
    spark, tmp_path, least_bytes
):
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        make_pages_df(spark, ROWS), str(archive_dir), least_bytes, archive_bytes=10_000
    )

    refers_to_ids = [
        57 if html == DUPLICATE_HTML and page_id != 57 else None
        for page_id, _, html in ROWS
    ]
    if least_bytes == 0:
        refers_to_ids[60], refers_to_ids[63] = 61, 63
    expected = [
        expected_page(*row, refers_to) for row, refers_to in zip(ROWS, refers_to_ids)
    ]
    assert_same_rows(warc.read_pages(spark, str(archive_dir)), expected)

    records = [
        record
        for file in archive_dir.glob("*.warc.zst")
        for record in warc_format.read_archive(file.read_bytes())
    ]
    assert len({record.headers["warc-record-id"] for record in records}) == len(ROWS)
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, ROWS), str(archive_dir))


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path / "archives"))
    assert warc.read_pages(spark, str(tmp_path / "archives")).collect() == []


RECORDS = [
    warc_format.format_record(
        {"WARC-Type": "resource"},
        f"{generate_text(0, 200)} {generate_text(i, 10)}".encode(),
    )
    for i in range(300)
]


@pytest.mark.parametrize("n_records", [1, 300])
def test_archive_starts_with_dictionary_frame_and_records_decompress_independently(
    n_records,
):
    archive = warc_format.compress_archive(RECORDS[:n_records], level=6)
    magic, frame_size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + frame_size])
    )
    assert magic == 0x184D2A5D and dictionary.dict_id() > 0

    for record, (offset, _, _) in zip(
        RECORDS[:n_records], warc_format.read_archive(archive), strict=True
    ):
        assert (
            zstandard.get_frame_parameters(archive[offset:]).dict_id
            == dictionary.dict_id()
        )
        assert (
            zstandard.ZstdDecompressor(dictionary).decompress(archive[offset:])
            == record
        )


def test_dictionary_compression_reduces_archive_size():
    assert len(warc_format.compress_archive(RECORDS, 6)) < 0.3 * sum(
        len(zstandard.compress(record, 6)) for record in RECORDS
    )


def test_reading_corrupted_archive_raises():
    archive = warc_format.compress_archive(RECORDS, 6)
    # Simulate corruption by truncating the archive or flipping a bit.
    for corrupted in (
        archive[:-3],
        archive[:20],
        archive[:-1] + bytes([archive[-1] ^ 1]),
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc_format.read_archive(corrupted))
