"""Tests for WARC I/O. All data is synthetic, and some archives are deliberately corrupt."""

import base64
import gzip
import hashlib

import pytest

from gatebook.llm import plans
from gatebook.llm.warc import (
    decode_chunked,
    read_archives,
    scan_records,
    write_archives,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_HEADERS = b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS + b"5\r\nhello\r\n6;note=x\r\n world\r\n0\r\nTrailer: 1\r\n\r\n"
)


def record(block: bytes, **fields: object) -> bytes:
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type:\r\n application/http\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_segments(
    record_id: str, total_length: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    """Split the response into twelve segments, so numeric and lexicographic order differ."""
    *parts, last = [
        CHUNKED_RESPONSE[start : start + 9]
        for start in range(0, len(CHUNKED_RESPONSE), 9)
    ]
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        record(parts[0], Type="response", Record_ID=record_id, Segment_Number=1),
        *(
            record(part, **continuation_fields, Segment_Number=n)
            for n, part in enumerate(parts[1:], start=2)
        ),
        record(
            last,
            **continuation_fields,
            Segment_Number=len(parts) + 1,
            Segment_Total_Length=total_length,
        ),
    ]


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    valid = make_segments("sound")
    incomplete = make_segments("gap")
    conflicting = record(
        b"different", Type="continuation", Segment_Origin_ID="twice", Segment_Number=2
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *valid[:3:-1],
                *incomplete[:4],
                *incomplete[5:],
                *make_segments("twice"),
                conflicting,
            ]
        )
        + b"".join(
            [
                *make_segments("headless")[1:],
                *make_segments("endless")[:-1],
                *make_segments("long", 999),
            ]
        )
    )
    gzip_members = [
        *valid[:6],
        record(HTTP_HEADERS + b"9\r\nshort\r\n", Type="response", Record_ID="frames"),
    ]
    gzip_members.append(
        record(CHUNKED_RESPONSE, Record_ID="digest", Payload_Digest=f"sha1:{'A' * 32}")
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_members)))
    (tmp_path / "c.warc").write_bytes(
        record(CHUNKED_RESPONSE, Record_ID="before") + valid[0][:-9]
    )

    records = read_archives(spark, str(tmp_path))
    assert_same_rows(
        records.select("record_id", "http_status", "payload", "problem"),
        [
            ("sound", 404, b"hello world", None),
            ("before", 404, b"hello world", None),
            ("gap", None, None, "missing_segment"),
            ("endless", None, None, "missing_segment"),
            (None, None, None, "missing_segment"),
            ("twice", None, None, "conflicting_segments"),
            ("long", None, None, "wrong_total_length"),
            ("frames", 404, None, "bad_chunking"),
            ("digest", 404, None, "wrong_digest"),
            (None, None, None, "damaged_file"),
        ],
    )


@pytest.mark.parametrize(
    ("body", "data"),
    [
        (b"0\r\n\r\n", b""),
        (b"A \r\n0\r\n\r\nabcde\n0\n", b"0\r\n\r\nabcde"),
        (b"1\r\na\r\n", None),
        (b"-1\r\n", None),
        (b"f" * 40 + b"\r\n", None),
    ],
)
def test_decode_chunked(body, data):
    assert decode_chunked(body) == data


def test_segmented_records_round_trip_across_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gatebook.llm.warc.FILE_BYTES", 10_000)
    rows = [
        (n, f"http://example.org/é {n}\r\nX: 1", generate_text(700 * n, n))
        for n in range(4)
    ]
    archive_dir = str(tmp_path / "archives")
    write_archives(table(spark, rows, PAGES_SCHEMA), archive_dir, segment_bytes=1000)
    assert scan_records(spark, archive_dir).select("file").distinct().count() > len(
        rows
    )
    escaped_url = "http://example.org/%C3%A9%20{}%0D%0AX:%201"
    assert_same_rows(
        read_archives(spark, archive_dir).select("url", "payload", "problem"),
        [(escaped_url.format(n), html.encode(), None) for n, _, html in rows],
    )


def test_archived_pages_handles_edge_case_rows(spark, tmp_path, as_at_scale):
    embedded_record = record(CHUNKED_RESPONSE, Type="response").decode()
    long_text = generate_text(300_000, 1)
    htmls = [
        long_text,
        None,
        "",
        embedded_record,
        long_text,
        "\x00😀\r\n\r\n",
        *["copy"] * 30,
    ]
    rows = [(page_id, None, html) for page_id, html in enumerate(htmls, start=-1)]
    pages = table(spark, [*rows, rows[0], (None, None, "no id")], PAGES_SCHEMA)
    pages.selectExpr("*", "1 AS payload").write.parquet(f"{tmp_path}/pages.parquet")

    first_id_by_payload, expected = {}, []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref, None))
    assert_same_rows(plans.archived_pages(spark, str(tmp_path)), expected)


def test_archived_pages_handles_empty_input(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert plans.archived_pages(spark, str(tmp_path)).count() == 0
