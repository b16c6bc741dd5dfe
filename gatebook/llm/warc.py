"""Read and write web archives (WARC 1.1, ISO 28500), including segmented records.

A long record may be split into a first segment and ``continuation`` records across any files. The
reader groups segments by origin id, sorts them by number and validates the declared total length.
Only then is the HTTP transfer encoding decoded, because its chunks can cross segment boundaries.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    element_at,
    first,
    get,
    length,
    lit,
    lpad,
    min_by,
    sha1,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gatebook.llm.arrays import Batches, slice_batches
from gatebook.llm.frames import (
    broadcast_if_small,
    interim_tables,
    deduplicate_by_id,
    store,
)
from gatebook.operators.joins import HotKeys, skew_join

SEGMENT_BYTES = 2**14
HTTP_CHUNK_BYTES = 2**12
# Cap the uncompressed file size, because each file is read by a single task.
FILE_BYTES = 2**27

_RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# The base-32 digits used by Spark's conv(), and the RFC 4648 alphabet they map to.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")
_SHA1_PATTERN = re.compile("sha1:[A-Z2-7]{32}")
_BATCH_BYTES = 2**22
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = SEGMENT_BYTES,
    min_revisit_bytes: int = 0,
    capture_time: datetime | None = None,
) -> None:
    """Write ``pages (page_id, url, html)`` as gzipped WARC files to a new ``output_dir``.

    Each page becomes a chunked HTTP response with its UTF-8 html as the payload, segmented if longer
    than ``segment_bytes``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the smallest id is stored and the others become ``revisit`` records. Spark's
    writer commits the files, so they are complete on any file system and after any retry; it names
    them ``*.txt.gz``.

    A null html is treated as empty and a null url as ``about:blank``. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the maximum html. Other columns are
    ignored. Empty input produces an archive with no records.
    """
    if segment_bytes < 1:
        raise ValueError(f"a segment must hold at least one byte, got {segment_bytes}")
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")
    date = (capture_time or datetime.now(timezone.utc)).astimezone(timezone.utc)
    serialize = partial(
        _serialize_batches,
        segment_bytes=segment_bytes,
        date=f"{date:%Y-%m-%dT%H:%M:%SZ}",
    )
    with interim_tables(pages.sparkSession) as materialize:
        dedup_candidates = pages.where(length("payload") >= min_revisit_bytes)
        digests = dedup_candidates.select(
            "page_id", unhex(sha2("payload", 256)).alias("digest")
        )
        digests = materialize(digests, "digests")
        originals = digests.groupBy("digest").agg(
            F.min("page_id").alias("original"), count("*")
        )
        originals = materialize(
            originals.toDF("digest", "original", "copies").where("copies > 1"), "firsts"
        )
        hot_keys = HotKeys(originals, ["digest"], weight="copies")
        duplicates = skew_join(
            digests, originals, ["digest"], hot=hot_keys, spread_by="page_id"
        )
        revisits = duplicates.where("page_id != original").select("page_id", "original")
        annotated_pages = pages.join(
            broadcast_if_small(materialize(revisits, "revisits")), "page_id", "left"
        )
        # The text writer emits each string's raw bytes unchanged and appends the line separator.
        records = annotated_pages.mapInArrow(serialize, "record binary").select(
            col("record").cast("string")
        )
        writer = records.write.option(
            "maxRecordsPerFile", max(1, FILE_BYTES // segment_bytes)
        )
        writer.text(output_dir, compression="gzip", lineSep=_RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under ``path``, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``url``, ``refers_to``, ``file``, ``headers``
    (keyed by lowercase name), ``http_status``, ``payload`` and ``problem``. The payload is the body
    with transfer encoding removed for HTTP records, and the entire block for all other records.

    Nothing is dropped silently. Invalid records have a null payload and a ``problem`` code:

    - ``damaged_file``: the rest of the file is unreadable. Earlier records are unaffected.
    - ``missing_segment``, ``conflicting_segments``, ``wrong_total_length``: see
      ``reassemble_segments``.
    - ``bad_chunking``: the chunked transfer encoding is malformed.
    - ``wrong_digest``: the payload does not match its declared SHA-1.
    """
    records = reassemble_segments(scan_records(spark, path))
    schema = "file string, headers map<string,string>, http_status int, payload binary"
    return records.mapInArrow(_decode_batches, f"{schema}, problem string").select(
        _get_warc_header("record-id").alias("record_id"),
        _get_warc_header("type").alias("record_type"),
        _get_warc_header("target-uri").alias("url"),
        _get_warc_header("refers-to").alias("refers_to"),
        "*",
    )


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, headers, block, problem)`` per physical record. Files must be under 2 GB."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(
        _parse_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Merge the segments of each record from ``scan_records``. Unsegmented rows are not shuffled.

    Segments are deduplicated before they are aggregated. ``problem`` is set to:

    - ``missing_segment`` unless the numbers run from 1 to a segment declaring the total length.
    - ``conflicting_segments`` if the same segment number has different blocks.
    - ``wrong_total_length`` if the merged block does not match the declared length.
    """
    is_segmented = _get_warc_header("segment-number").isNotNull()
    segments = records.where(is_segmented).select(
        coalesce(
            _get_warc_header("segment-origin-id"), _get_warc_header("record-id"), "file"
        ).alias("origin"),
        _get_warc_header("segment-number").try_cast("long").alias("number"),
        _get_warc_header("segment-total-length").try_cast("long").alias("total"),
        xxhash64("block").alias("content"),
        "*",
    )
    segments = segments.dropDuplicates(["origin", "number", "total", "content"])
    reassembled = segments.groupBy("origin").agg(
        min_by(struct("file", "headers"), struct("number")).alias("head"),
        sort_array(collect_list(struct("number", "total", "block"))).alias("parts"),
    )
    segment_numbers = array_distinct("parts.number")
    last_segment = element_at("parts", -1)
    is_complete = (
        (get(segment_numbers, 0) == 1)
        & (last_segment.number == F.size(segment_numbers))
        & last_segment.total.isNotNull()
    )
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    error_code = (
        when(~coalesce(is_complete, lit(False)), "missing_segment")
        .when(F.size("parts") != F.size(segment_numbers), "conflicting_segments")
        .when(length("block") != last_segment.total, "wrong_total_length")
    )
    reassembled = reassembled.withColumn("block", block).select(
        "head.*", "block", error_code.alias("problem")
    )
    return records.where(~is_segmented).unionByName(reassembled)


def resolve_revisits(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` of the record a revisit refers to, else null.

    ``records`` is materialized first, so select only the columns you need. Only revisits and their
    originals are joined, using a skew join to spread heavily revisited originals across tasks.
    """
    records = store(records.drop("original"), "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).groupBy(col("record_id").alias("refers_to"))
    originals = originals.agg(first(struct(*columns)).alias("original"))
    revisits = records.where(is_revisit)
    revisits = skew_join(
        revisits, originals, ["refers_to"], "left", spread_by="record_id"
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def base32_sha1(payload: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (substring(hex_digest, start, 10) for start in range(1, 40, 10))
        return concat(*(lpad(conv(group, 16, 32), 8, "0") for group in groups))

    digits = transform(array(sha1(payload)), hex_to_base32)[0]
    return translate(digits, _BASE32_DIGITS, _BASE32_ALPHABET)


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body (RFC 9112), ignoring extensions and trailers; None if malformed."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, position):
        size = int(header[1], 16)
        if size == 0:
            return b"".join(chunks)
        if size > len(body) or not (
            line_end := _LINE_END_PATTERN.match(body, header.end() + size)
        ):
            return None
        chunks.append(body[header.end() : line_end.start()])
        position = line_end.end()
    return None


def _get_warc_header(name: str) -> Column:
    return col("headers")[f"warc-{name}"]


def _sha1_digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def _serialize_batches(batches: Batches, segment_bytes: int, date: str) -> Batches:
    for pages in slice_batches(batches, "payload"):
        records_by_page = (
            _serialize_page(segment_bytes, date, **page) for page in pages.to_pylist()
        )
        yield pa.record_batch(
            {
                "record": [
                    record
                    for page_records in records_by_page
                    for record in page_records
                ]
            }
        )


def _serialize_page(
    segment_bytes: int,
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> Iterator[bytes]:
    digest = _sha1_digest(payload)

    def make_record_id(target_page_id: int, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{digest}/{target_page_id}/{segment_number}').urn}>"

    def serialize_record(
        record_type: str, segment_number: int, headers: dict, block: bytes
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(page_id, segment_number),
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", safe="%!#$&'()*+,/:;=?@[]"),
            **headers,
            "Content-Length": len(block),
        }
        header_lines = "".join(
            f"{name}: {value}\r\n" for name, value in headers.items()
        )
        return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block

    page_headers = {
        "Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is not None:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
        }
        yield serialize_record(
            "revisit", 1, page_headers | revisit_headers, _HTTP_RESPONSE_HEADER
        )
        return
    chunks = (
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in [*_split_bytes(payload, HTTP_CHUNK_BYTES), b""]
    )
    block = b"".join([_HTTP_RESPONSE_HEADER, *chunks])
    first_segment, *continuations = _split_bytes(block, segment_bytes)
    yield serialize_record(
        "response",
        1,
        page_headers | ({"WARC-Segment-Number": 1} if continuations else {}),
        first_segment,
    )
    for segment_number, segment in enumerate(continuations, start=2):
        headers = {
            "WARC-Segment-Origin-ID": make_record_id(page_id),
            "WARC-Segment-Number": segment_number,
        }
        if segment_number > len(continuations):
            headers["WARC-Segment-Total-Length"] = len(block)
        yield serialize_record("continuation", segment_number, headers, segment)


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _parse_files(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for files in batches:
        for path, content in zip(files["path"].to_pylist(), files["content"]):
            for headers, block, error_code in _parse_file(content.as_py()):
                rows.append((path, list(headers.items()), block, error_code))
                buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def _parse_file(content: bytes) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.strip():
                yield *_parse_record(line, stream), None
    except (EOFError, OSError, ValueError, zlib.error):
        yield {}, b"", "damaged_file"


def _parse_record(
    version_line: bytes, stream: BinaryIO
) -> tuple[dict[str, str], bytes]:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    headers = _parse_headers(stream)
    parts = []
    remaining_bytes = int(headers.get("content-length", ""))
    while remaining_bytes > 0 and (
        part := stream.read(min(remaining_bytes, _BATCH_BYTES))
    ):
        parts.append(part)
        remaining_bytes -= len(part)
    if remaining_bytes:
        raise EOFError("the block is not as long as declared")
    return headers, b"".join(parts)


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers up to the first blank line. An indented line continues the previous header."""
    headers, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            break
        if name and text[0] in " \t":
            headers[name] = f"{headers[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = (
                f"{headers[name]}, {value.strip()}"
                if name in headers
                else value.strip()
            )
    return headers


def _decode_batches(batches: Batches) -> Batches:
    for records in slice_batches(batches, "block"):
        rows = zip(
            *(records[name].to_pylist() for name in ("headers", "block", "problem"))
        )
        statuses, payloads, error_codes = zip(
            *(
                (None, None, error_code) if error_code else _extract_payload(dict(h), b)
                for h, b, error_code in rows
            )
        )
        yield pa.record_batch(
            {
                "file": records["file"],
                "headers": records["headers"],
                "http_status": pa.array(statuses, pa.int32()),
                "payload": pa.array(payloads, pa.binary()),
                "problem": pa.array(error_codes, pa.string()),
            }
        )


def _extract_payload(
    headers: dict[str, str], block: bytes
) -> tuple[int | None, bytes | None, str | None]:
    """Return the HTTP status, payload and error code of a complete record."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block, None
    status = (
        int(status_match[1])
        if (status_match := _HTTP_STATUS_PATTERN.match(block))
        else None
    )
    if headers.get("warc-type") == "revisit":
        return status, None, None
    header_end = _HEADER_END_PATTERN.search(block)
    body = payload = block[header_end.end() :]
    transfer_encoding = _parse_headers(
        block[: header_end.start()].split(b"\n")[1:]
    ).get("transfer-encoding", "")
    if (
        body
        and transfer_encoding.lower().endswith("chunked")
        and (payload := decode_chunked(body)) is None
    ):
        return status, None, "bad_chunking"
    # Some crawlers compute the digest over the raw, still-chunked body, so accept either.
    declared_digest = headers.get("warc-payload-digest", "")
    if _SHA1_PATTERN.fullmatch(declared_digest) and declared_digest not in map(
        _sha1_digest, (payload, body)
    ):
        return status, None, "wrong_digest"
    return status, payload, None
