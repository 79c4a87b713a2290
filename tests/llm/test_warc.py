"""Tests that pages round-trip through WARC unchanged and corrupt records get an error status."""

import gzip
import hashlib
from random import Random

from floorboard.llm.warc_reader import read_warc, resolve_revisits
from floorboard.llm.warc_writer import write_warc
from tests.comparing import assert_same_rows
from tests.llm.prose import generate_text

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
BODY = HTTP_HEADERS + b"5;note=1\r\nhello\r\nA\r\n, archive!\r\n0\r\nTrailer: x\r\n\r\n"


def stored(record_type, record_id, block, *headers):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        *headers,
    ]
    lines += [
        "Content-Type:\r\n application/http",
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_segmented_records(record_id, total=len(BODY)):
    def make_continuation(number, block, *headers):
        segment_headers = (
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {number}",
        )
        return stored(
            "continuation", f"{record_id}-{number}", block, *segment_headers, *headers
        )

    return [
        stored("response", record_id, BODY[:20], "WARC-Segment-Number: 1"),
        *[make_continuation(2 + n, BODY[20 + 4 * n : 24 + 4 * n]) for n in range(10)],
        make_continuation(12, BODY[60:], f"WARC-Segment-Total-Length: {total}"),
    ]


def test_round_trip_over_many_small_files(spark, tmp_path, no_broadcasts):
    at_limit = "é" * 500
    below_limit = "x" * 999
    long_text = generate_text(Random(1), 20_000)
    payloads = [
        *[at_limit] * 3,
        below_limit,
        below_limit,
        None,
        "",
        long_text,
        long_text,
        "0\r\n\r\nWARC/1.1\r\n\0",
    ]
    pages = [*enumerate(payloads, 1), (1, at_limit), (None, at_limit)]
    rows = [
        (n, "http://a/ b\r\n" if n == 8 else None, html, "extra") for n, html in pages
    ]
    df = spark.createDataFrame(
        rows, "page_id long, url string, html string, payload string"
    )
    write_warc(
        df, str(tmp_path / "out"), segment_bytes=777, chunk_bytes=99, file_bytes=30_000
    )

    files = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(files) > 3
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    records = resolve_revisits(
        read_warc(spark, f"{tmp_path}/out"), "page_id", "payload"
    ).collect()
    original_ids = {1: 3, 2: 3, 8: 9}
    assert_same_rows(
        [(row.page_id, row.record_type, row.status, *row.original) for row in records],
        [
            (
                n,
                "revisit" if n in original_ids else "response",
                "ok",
                original_ids.get(n, n),
                html.encode(),
            )
            for n, html in ((n, html or "") for n, html in pages)
        ],
    )
    assert {row.url for row in records} == {"about:blank", "http://a/%20b%0D%0A"}


def test_reassembles_segments_across_files_and_flags_corrupt_records(spark, tmp_path):
    # The archives are synthetic, and most of their records are intentionally corrupt.
    wrong_digest = f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'other').hexdigest()}"
    records = [
        *make_segmented_records("whole"),
        *make_segmented_records("whole")[:3],
        *make_segmented_records("gap")[:4],
        *make_segmented_records("gap")[5:],
        *make_segmented_records("endless")[:-1],
        *make_segmented_records("headless")[1:],
        *make_segmented_records("short", total=len(BODY) + 1),
        stored("response", "chunks", HTTP_HEADERS + b"9\r\nhello\r\n0\r\n\r\n"),
        stored("response", "digest", BODY, wrong_digest),
        stored("response", "plain", b"HTTP/1.1 200 OK\r\n\r\n\xff\xfe"),
    ]
    Random(1).shuffle(records)
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(records[::2])))
    truncated = stored("response", "cut", BODY)[:-9]
    (tmp_path / "b.warc").write_bytes(b"".join(records[1::2]) + truncated)
    assert_same_rows(
        read_warc(spark, str(tmp_path))
        .select("record_id", "status", "payload")
        .collect(),
        [
            ("whole", "ok", b"hello, archive!"),
            ("gap", "missing_segment", None),
            ("endless", "missing_segment", None),
            ("headless-2", "missing_segment", None),
            ("short", "length_mismatch", None),
            ("chunks", "bad_framing", None),
            ("digest", "digest_mismatch", None),
            ("plain", "ok", b"\xff\xfe"),
            (None, "damaged_archive", None),
        ],
    )
