"""Write pages to WARC archives, segmenting large records and deduplicating payloads."""

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorboard.llm.arrays import split_batches
from floorboard.llm.frames import materialize_lookup_table, text_or_empty
from floorboard.llm.warc_format import chunked, format_digest, record
from floorboard.llm.words import BATCH_BYTES
from floorboard.operators.joins import null_safe_join
from floorboard.sources.files import Folder

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]+")


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 256 << 20,
) -> None:
    """Write a capture of each page's ``html`` to ``.warc.gz`` files in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` is written
    as the response and the rest as revisit records. Responses use chunked transfer encoding, and
    content beyond ``segment_bytes`` goes into continuation records, possibly in the next file. Each
    file holds at most ``file_bytes`` of content.

    Null ``html`` becomes an empty payload. A null or empty ``url`` becomes ``about:blank``, and
    whitespace in URLs is percent-encoded. Duplicate rows are all written with the same record id. A
    page with no id is written as a response and never referenced. Empty input produces no records.
    Other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    originals = materialize_lookup_table(
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("lowest"))
        .filter("lowest < original")
        .drop("lowest"),
        "repeated-payloads",
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "payload", BATCH_BYTES):
            members = [
                _build_truncated_gzip_member(warc_record)
                for capture in batch.to_pylist()
                for warc_record in _serialize_capture(
                    capture, date, segment_bytes, chunk_bytes
                )
            ]
            yield pa.record_batch({"member": members})

    (
        null_safe_join(captures, originals, ["sha1"], "left")
        .mapInArrow(serialize, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("maxRecordsPerFile", max(file_bytes // segment_bytes, 1))
        .text(path, compression="none", lineSep="\0")
    )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def _build_truncated_gzip_member(content: bytes) -> bytes:
    """Compress a record into its own gzip member, omitting the trailing zero byte.

    Spark's text writer commits files safely on any storage system, but appends a separator to each
    row. A gzip member ends with the most significant byte of its uncompressed size, so a NUL
    separator can supply that byte. If it is nonzero, an empty member is appended to end in zero.
    """
    member = gzip.compress(content, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _make_record_id(page_id: int | None, sha1: bytes, segment: int = 1) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}.{sha1.hex()}.{segment}').urn}>"
    )


def _serialize_capture(
    capture: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    page_id = capture["page_id"]
    sha1 = capture["sha1"]
    original_id = capture["original"]
    url = _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), capture["url"] or "about:blank"
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, sha1),
        **common_fields,
        "WARC-Payload-Digest": format_digest(sha1),
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = page_id
        if original_id not in (None, page_id):
            fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE}
            yield record(
                fields | {"WARC-Refers-To": _make_record_id(original_id, sha1)},
                HTTP_RESPONSE_HEADER,
            )
            return

    block = HTTP_RESPONSE_HEADER + chunked(capture["payload"], chunk_bytes)
    if len(block) > segment_bytes:
        fields["WARC-Segment-Number"] = 1
    yield record(fields, block[:segment_bytes])
    for segment, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(page_id, sha1, segment),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment,
        }
        if start + segment_bytes >= len(block):
            continuation_fields["WARC-Segment-Total-Length"] = len(block)
        yield record(continuation_fields, block[start : start + segment_bytes])
