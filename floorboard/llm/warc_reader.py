"""Read WARC archives and reassemble segmented records.

Each file is parsed by one task, and unsegmented records are never shuffled. Segments can appear in
any file and in any order, so they are shuffled by origin record id.
"""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from floorboard.llm import warc_format
from floorboard.llm.arrays import split_batches
from floorboard.llm.warc_format import FramingError
from floorboard.llm.warc_writer import PAGE_ID_FIELD
from floorboard.llm.words import BATCH_BYTES
from floorboard.operators.joins import lookup_join

# Maps output columns to the WARC header fields they are read from.
HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": PAGE_ID_FIELD.lower(),
}
_METADATA_COLUMNS = ["archive", *HEADER_FIELDS]
_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in [*_METADATA_COLUMNS, "status"]),
        ("payload", pa.binary()),
    ]
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_RECORD_SCHEMA,
        ("origin_id", pa.string()),
        ("segment", pa.int64()),
        ("total", pa.int64()),
    ]
)
_GZIP_MAGIC = b"\x1f\x8b"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under ``path``, with one row per logical record.

    Returns ``archive``, the ``HEADER_FIELDS`` columns, ``payload`` (the decoded body for an HTTP
    response, null for a revisit) and ``status``, which is one of:

    - ``ok``;
    - ``missing_segment``, if segments are not numbered 1 to n with a total length on the last;
    - ``length_mismatch``, if the segment lengths do not sum to that total;
    - ``bad_framing``, if the HTTP header or chunked encoding is malformed;
    - ``digest_mismatch``, if the payload does not match its declared SHA-1;
    - ``damaged_archive``, on one extra row after the intact records of a truncated or corrupt file.

    Only ``ok`` rows have a payload. Identical segments are deduplicated, but duplicate unsegmented
    records are preserved. Each task loads a whole file into memory, so its stored size must be
    under 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    unsegmented = files.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    reassembled = _reassemble_segments(segments).mapInArrow(
        _decode_batches, unsegmented.schema
    )
    return unsegmented.unionByName(reassembled).withColumn(
        "page_id", F.col("page_id").try_cast("long")
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the record that stores each row's payload.

    A revisit resolves to the response it references, or null if missing. Other rows resolve to
    themselves.
    """
    originals = (
        records.where("record_type != 'revisit'")
        .groupBy(F.col("record_id").alias("holder"))
        .agg(F.max(F.struct(*columns)).alias("original"))
    )
    join_key = F.expr("if(record_type = 'revisit', refers_to, record_id)")
    keyed_records = records.select(
        F.struct("*").alias("record"), join_key.alias("holder")
    )
    resolved = F.col("record").withField("original", F.col("original")).alias("record")
    return (
        lookup_join(keyed_records, originals, ["holder"], "left")
        .select(resolved)
        .select("record.*")
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each origin record's segments in order, keeping the first segment's header."""
    parts = F.sort_array(F.collect_set(F.struct("segment", "total", "payload")))
    header = F.min(F.struct("segment", *_METADATA_COLUMNS))
    content = F.array_join(F.col("parts.payload").cast("array<string>"), "").cast(
        "binary"
    )
    expected_length = F.element_at("parts", -1)["total"]
    is_complete = F.col("parts.segment") == F.sequence(
        F.lit(1).cast("long"), F.size("parts")
    )
    status = (
        F.when(~is_complete | expected_length.isNull(), "missing_segment")
        .when(F.octet_length("payload") != expected_length, "length_mismatch")
        .otherwise("ok")
    )
    return (
        segments.groupBy("origin_id")
        .agg(parts.alias("parts"), header.alias("header"))
        .withColumn("payload", content)
        .select(
            *[f"header.{name}" for name in _METADATA_COLUMNS],
            status.alias("status"),
            "payload",
        )
    )


def _read_raw_records(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each physical record, with its undecoded content block as the payload."""
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            archive = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if archive.peek().startswith(_GZIP_MAGIC):
                archive = gzip.GzipFile(fileobj=archive, mode="rb")
            try:
                for fields, block in warc_format.parse_records(archive):
                    yield _record_to_row(path, fields, block)
            except (FramingError, EOFError, gzip.BadGzipFile, zlib.error):
                yield {"archive": path, "status": "damaged_archive"}


def _record_to_row(path: str, fields: dict[str, str], block: bytes) -> dict:
    row = {column: fields.get(field) for column, field in HEADER_FIELDS.items()}
    row.update(archive=path, status="ok", payload=block)
    if "warc-segment-number" in fields or row["record_type"] == "continuation":
        row.update(
            origin_id=fields.get("warc-segment-origin-id", row["record_id"]),
            segment=warc_format.parse_count(fields.get("warc-segment-number")),
            total=warc_format.parse_count(fields.get("warc-segment-total-length")),
        )
    return row


def _decode_record(row: dict) -> dict:
    if row["status"] != "ok" or row["record_type"] == "revisit":
        return {**row, "payload": None}
    payload = row["payload"]
    if (row["content_type"] or "").lower().startswith("application/http"):
        try:
            payload = warc_format.extract_http_payload(payload)
        except FramingError:
            return {**row, "status": "bad_framing", "payload": None}
    if not warc_format.matches_digest(payload, row["stated_digest"]):
        return {**row, "status": "digest_mismatch", "payload": None}
    return {**row, "payload": payload}


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += 1024 + len(row.get("payload") or b"")
        if estimated_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _read_unsegmented_records(
    files: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    unsegmented = (row for row in _read_raw_records(files) if "origin_id" not in row)
    return _to_record_batches(map(_decode_record, unsegmented), _RECORD_SCHEMA)


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (row for row in _read_raw_records(files) if "origin_id" in row), _SEGMENT_SCHEMA
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "payload", BATCH_BYTES):
        yield from _to_record_batches(
            map(_decode_record, batch.to_pylist()), _RECORD_SCHEMA
        )
