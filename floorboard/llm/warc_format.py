"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2
# Maximum size of a Spark value. A record that declares a greater length is treated as corrupt.
MAX_BLOCK_BYTES = 2**31 - 1

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class FramingError(ValueError):
    """Raised when the input is truncated or its framing is invalid."""


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record from its header fields and content block."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := archive.readline():
        if line == CRLF:
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("A record does not start with its version")
        header_lines = []
        while (line := archive.readline()) not in (CRLF, b""):
            header_lines.append(line)
        fields = _parse_header_fields(b"".join(header_lines))
        length = parse_count(fields.get("content-length"))
        if (
            length is None
            or length > MAX_BLOCK_BYTES
            or len(block := archive.read(length)) < length
        ):
            raise FramingError("A record lacks its length or ends before it")
        yield fields, block


def parse_count(value: str | None) -> int | None:
    """Parse a header value as a non-negative integer, returning None if missing or invalid."""
    return int(value) if value and value.isdecimal() and len(value) < 19 else None


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(response: bytes) -> bytes:
    """Return the HTTP response body, stripping any chunk framing, extensions and trailers."""
    header, separator, body = response.partition(BLANK_LINE)
    if not separator:
        raise FramingError("The HTTP header does not end")
    if (
        not _parse_header_fields(header)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return body
    chunks, offset = [], 0
    while match := _CHUNK_HEADER.match(body, offset):
        start = match.end()
        end = match.end() + int(match[1], 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[start:end])
        offset = end + len(CRLF)
    raise FramingError("The chunks do not add up to a whole body")


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def matches_digest(payload: bytes, expected: str | None) -> bool:
    """Verify a payload's SHA-1, in base32 or hex. Missing or non-SHA-1 digests pass unchecked."""
    if not expected or not expected.lower().startswith("sha1:"):
        return True
    sha1 = hashlib.sha1(payload).digest()
    return expected.lower() in (format_digest(sha1).lower(), f"sha1:{sha1.hex()}")


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in pairs
        if colon
    }
