"""Read and write WARC 1.1 records in Zstandard-compressed archives, following the IIPC's proposed standard.

An archive starts with a skippable frame containing its dictionary, followed by one frame per record. This allows
random access by offset, while the shared dictionary lets small records compress as if they were in one stream.
"""

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers for the dictionary frame and the first of the 16 skippable frame types.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
SKIPPABLE_HEADER = "<II"
EMPTY_FRAME = struct.pack(SKIPPABLE_HEADER, SKIPPABLE_MAGIC, 0)

DICTIONARY_BYTES = 112 * 1024
TRAINING_BYTES = 4 * 1024 * 1024
TRAINING_CHUNK_BYTES = 16 * 1024
MIN_TRAINING_CHUNKS = 16
READ_BYTES = 16 * 1024
BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record with the byte ``offset`` of its first frame. Header names are lowercased."""

    offset: int
    headers: dict[str, str]
    block: bytes


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None. Header values must not contain line breaks."""
    headers = headers | {"Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def build_dictionary(
    records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary on evenly sampled chunks of the records.

    The size limit is 2% of the input, clamped between 1 KiB and ``DICTIONARY_BYTES``.
    """
    size = sum(map(len, records))
    chunks = [
        (record, start)
        for record in records
        for start in range(0, len(record), TRAINING_CHUNK_BYTES)
    ]
    samples = [
        record[start : start + TRAINING_CHUNK_BYTES]
        for record, start in chunks[:: size // TRAINING_BYTES + 1]
    ]
    samples *= MIN_TRAINING_CHUNKS // len(samples) + 1
    dict_size = min(max(size // 50, 1024), DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        dict_size, samples, k=512, d=8, split_point=1.0, level=level
    )


def compress_archive(records: Sequence[bytes], level: int) -> bytes:
    """Compress one or more records into an archive, using a dictionary trained on them."""
    dictionary = build_dictionary(records, level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    dict_frame = (
        struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    return b"".join([dict_frame, *map(compressor.compress, records)])


def _iter_frames(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset + len(EMPTY_FRAME) <= len(archive):
        start = offset
        magic, size = struct.unpack_from(SKIPPABLE_HEADER, archive, start)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            offset += len(EMPTY_FRAME) + size
            if magic == DICTIONARY_MAGIC:
                dictionary = archive[offset - size : offset]
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = (
                        zstandard.ZstdDecompressor()
                        .decompressobj()
                        .decompress(dictionary)
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        decoder, chunks = decompressor.decompressobj(), []
        while not decoder.eof and offset < len(archive):
            chunks.append(decoder.decompress(archive[offset : offset + READ_BYTES]))
            offset = min(offset + READ_BYTES, len(archive))
        if not decoder.eof:
            raise ValueError(f"The archive ends within the frame at byte {start}")
        offset -= len(decoder.unused_data)
        yield start, b"".join(chunks)
    if offset != len(archive):
        raise ValueError("The archive ends within a frame")


def read_archive(archive: bytes) -> Iterator[Record]:
    """Yield the records in an archive, raising an error on corrupt data. A record may span multiple frames."""
    frames = _iter_frames(archive)
    for offset, content in frames:
        raw_headers, _, body = content.partition(BLANK_LINE)
        version, *lines = raw_headers.decode().split("\r\n")
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        if not version.startswith("WARC/") or "content-length" not in headers:
            raise ValueError(f"No WARC record at byte {offset}")
        length = int(headers["content-length"])
        while len(body) < length + len(BLANK_LINE) and (
            next_frame := next(frames, None)
        ):
            body += next_frame[1]
        if body[length:] != BLANK_LINE:
            raise ValueError(
                f"The record at byte {offset} does not have its declared length"
            )
        yield Record(offset, headers, body[:length])
