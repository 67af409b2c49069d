"""Serialize and parse WARC 1.1 records (ISO 28500) in Zstandard files.

A file begins with an optional skippable frame containing a compression dictionary, which may itself be
compressed. Each record is stored in its own frame, so it can be decoded independently and corruption
in one record does not affect the others.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Zstandard frame magic numbers. The lowest four bits of a skippable frame's magic number vary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_HEADER_TERMINATOR = b"\r\n\r\n"

# A record ID must be a URI in angle brackets, and a date must be a UTC timestamp of any precision.
_HEADER_PATTERNS = {
    "warc-record-id": re.compile(r"<[^\s<>]+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|\+00:00))?)?)?", re.ASCII
    ),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_DICTIONARY_BYTES = 2**16
_READ_BYTES = 2**13


@dataclass
class Record:
    """A WARC record and the location of its frame. Invalid records have only ``offset``, ``length`` and ``error``.

    A revisit record has no ``payload``, but carries the length and digest of the payload it refers to.
    """

    offset: int
    length: int
    error: str | None = None
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    url: str | None = None
    date: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


def format_record(headers: Mapping[str, str], payload: bytes) -> bytes:
    """Serialize an HTTP response as a WARC record. Revisit records store only the payload's length and digest."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block += _HEADER_TERMINATOR + (
        b"" if headers["WARC-Type"] == "revisit" else payload
    )
    fields = {
        **headers,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header_text.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def initialize_archive(
    stream: BinaryIO, samples: Sequence[bytes], level: int
) -> zstandard.ZstdCompressor:
    """Train and write a compression dictionary if there are enough samples, and return the record compressor."""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(level, write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(
        struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
    )
    return zstandard.ZstdCompressor(level, dict_data=dictionary, write_checksum=True)


def read_file(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file. After a corrupt frame, reading resumes at the next frame."""
    file_size = stream.seek(0, 2)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < file_size:
        stream.seek(offset)
        magic, n_bytes = struct.unpack("<II", stream.read(8).ljust(8, b"\0"))
        try:
            if magic & ~0xF != SKIPPABLE_MAGIC:
                content, end = _decode_frame(stream, offset, decompressor)
                yield _parse_record_or_error(content, offset, end - offset)
            elif (end := offset + 8 + n_bytes) > file_size:
                raise zstandard.ZstdError("the file ends within the frame")
            elif magic == DICTIONARY_MAGIC:
                decompressor = _build_decompressor(stream.read(n_bytes))
        except zstandard.ZstdError as error:
            end = _find_next_frame(stream, offset + 1)
            yield Record(offset, end - offset, f"bad frame: {error}")
        offset = end


def _build_decompressor(dict_bytes: bytes) -> zstandard.ZstdDecompressor:
    if dict_bytes.startswith(struct.pack("<I", FRAME_MAGIC)):
        dict_bytes = zstandard.ZstdDecompressor().decompressobj().decompress(dict_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_bytes))


def _decode_frame(
    stream: BinaryIO, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    stream.seek(offset)
    decoder, chunks = decompressor.decompressobj(), []
    while not decoder.eof:
        if not (data := stream.read(_READ_BYTES)):
            raise zstandard.ZstdError("the file ends within the frame")
        chunks.append(decoder.decompress(data))
    return b"".join(chunks), stream.tell() - len(decoder.unused_data)


def _find_next_frame(stream: BinaryIO, offset: int) -> int:
    """Return the offset of the next frame magic number, or the end of the file if there is none."""
    magic = struct.pack("<I", FRAME_MAGIC)
    while True:
        stream.seek(offset)
        data = stream.read(_READ_BYTES)
        if magic in data or len(data) < _READ_BYTES:
            return offset + len(data.partition(magic)[0])
        offset += len(data) - len(magic)


def _parse_record_or_error(content: bytes, offset: int, length: int) -> Record:
    try:
        return Record(offset, length, **_parse_record_fields(content))
    except ValueError as error:
        return Record(offset, length, str(error))


def _parse_record_fields(content: bytes) -> dict:
    version, headers, body = _split_message(content)
    if version not in _VERSIONS:
        raise ValueError("no WARC version line")
    record_type = headers.get("warc-type")
    for name in [
        *_REQUIRED_HEADERS,
        *["warc-target-uri"] * (record_type in _TYPES_WITH_TARGET),
    ]:
        if not headers.get(name):
            raise ValueError(f"missing header {name}")
    for name, pattern in _HEADER_PATTERNS.items():
        if not pattern.fullmatch(headers[name]):
            raise ValueError(f"malformed header {name}")
    if _parse_content_length(headers) != len(body) - len(
        _HEADER_TERMINATOR
    ) or not body.endswith(_HEADER_TERMINATOR):
        raise ValueError("content-length differs from the length of the block")

    payload = body[: -len(_HEADER_TERMINATOR)]
    http_headers = {}
    _verify_digest(headers.get("warc-block-digest"), payload)
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _split_message(payload)
    payload = None if record_type == "revisit" else payload
    return {
        "record_type": record_type,
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "payload_bytes": (
            _parse_content_length(http_headers) if payload is None else len(payload)
        ),
        "payload_digest": _verify_digest(headers.get("warc-payload-digest"), payload),
        "payload": payload,
    }


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers (keyed by lowercase name) and body."""
    head, _, body = message.partition(_HEADER_TERMINATOR)
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    return (
        start_line,
        {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        },
        body,
    )


def _parse_content_length(headers: Mapping[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def _verify_digest(digest_header: str | None, data: bytes | None) -> str | None:
    """Normalize a base32 or hex digest to hex, and verify it against ``data`` if provided."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data or b"").hexdigest()
    if len(expected) != len(actual) or "=" in expected:
        expected = base64.b32decode(
            expected + "=" * (-len(expected) % 8), casefold=True
        ).hex()
    if data is not None and expected != actual:
        raise ValueError("the digest differs from that of the data")
    return expected
