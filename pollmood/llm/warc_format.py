"""Read and write WARC (ISO 28500) web archives in which each record is a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and the payload is the block without any HTTP headers."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    fault: str | None


class _MalformedRecordError(Exception):
    """Raised when a gzip member does not contain exactly one complete record."""


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding the block digest and length and omitting headers set to None."""
    block_digest = format_digest(hashlib.sha1(block).digest())
    all_headers = headers | {
        "WARC-Block-Digest": block_digest,
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines that start with whitespace."""
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _decompress_member(stream: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the current gzip member, leaving the stream positioned just after it."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise _MalformedRecordError("truncated")
        try:
            yield decompressor.decompress(compressed)
        except zlib.error as error:
            raise _MalformedRecordError("bad_gzip") from error
    stream.seek(-len(decompressor.unused_data), 1)


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Return a member's headers and block. Decompression stops as soon as the member exceeds its declared length."""
    data = bytearray()
    while (header_end := data.find(_BLANK_LINE)) < 0:
        if len(data) > _MAX_HEADER_BYTES or (chunk := next(chunks, None)) is None:
            raise _MalformedRecordError("bad_header")
        data += chunk
    headers = _parse_headers(data[:header_end])
    length = headers.get("content-length", "")
    if not (data.startswith(b"WARC/") and length.isdecimal() and len(length) < 20):
        raise _MalformedRecordError("bad_header")
    start = header_end + len(_BLANK_LINE)
    end = start + int(length)
    while (
        len(data) <= end + len(_BLANK_LINE)
        and (chunk := next(chunks, None)) is not None
    ):
        data += chunk
    if data[end:] != _BLANK_LINE:
        raise _MalformedRecordError("wrong_length")
    return headers, bytes(memoryview(data)[start:end])


def _is_digest_mismatch(expected: str | None, data: bytes) -> bool:
    """Return whether a base32 or hex digest does not match the data. Missing digests and unknown algorithms pass."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") not in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )


def _validate_record(headers: dict[str, str], block: bytes) -> Record:
    raw_http_headers, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
    is_complete = headers.get("warc-type") != "revisit" and not {
        "warc-truncated",
        "warc-segment-number",
    } & {*headers}
    fault = None
    if _is_digest_mismatch(headers.get("warc-block-digest"), block):
        fault = "wrong_block_digest"
    elif is_complete and _is_digest_mismatch(
        headers.get("warc-payload-digest"), payload
    ):
        fault = "wrong_payload_digest"
    return Record(headers, _parse_headers(raw_http_headers), payload, fault)


def _seek_member(stream: BinaryIO, position: int) -> None:
    """Seek to the next gzip magic bytes at or after `position`, or to the end of the stream if there are none."""
    stream.seek(position)
    while len(data := stream.read(_READ_BYTES)) >= len(_GZIP_MAGIC):
        if (magic_offset := data.find(_GZIP_MAGIC)) >= 0:
            stream.seek(magic_offset - len(data), 1)
            return
        stream.seek(1 - len(_GZIP_MAGIC), 1)


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield the offset, length and record of each gzip member.

    Malformed data yields a record with only `fault` set, and reading resumes at the next member.
    """
    size = stream.seek(0, 2)
    stream.seek(0)
    while (offset := stream.tell()) < size:
        try:
            record = _validate_record(*_parse_member(_decompress_member(stream)))
        except _MalformedRecordError as error:
            record = Record({}, {}, None, str(error))
            _seek_member(stream, offset + 1)
        yield offset, stream.tell() - offset, record
