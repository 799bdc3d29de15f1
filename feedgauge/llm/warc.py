"""Extract metadata and text records from web archives in the WARC format (ISO 28500).

Each response produces a ``metadata`` record that describes it in JSON and a ``conversion`` record with its plain text.
Both reference the response by ID, and the metadata record also references the conversion record.
"""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedgauge.llm.batches import Batches
from feedgauge.llm.html_text import Page, parse_html

Headers = list[tuple[str, str]]

RECORD_END = b"\r\n\r\n"
# Payloads that decompress beyond this limit are reported as undecodable, since they could exhaust a task's memory.
MAX_DECOMPRESSED_BYTES = 2**28
RECORDS_PER_BATCH = 500

DERIVATIVE_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in ("record_type", "record_id", "refers_to", "target_uri", "date")
        ),
        *(
            (name, pa.string())
            for name in ("block_digest", "source_payload_digest", "problem")
        ),
        ("content_length", pa.int64()),
        ("record", pa.binary()),
    ]
)

_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH_RE = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})\s*$", re.I | re.M
)
_CHUNK_HEADER_RE = re.compile(rb"\s*+([0-9A-Fa-f]{1,8})[^\n]*\n")
_CHARSET_RE = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)


def derive_records(records: DataFrame) -> DataFrame:
    """Build the derivatives of each WARC record in the binary ``record`` column, as `DERIVATIVE_SCHEMA` rows.

    Each output ``record`` is serialized and ready to write. It keeps the response's target URI and date, and the
    metadata record holds all WARC and HTTP headers in order, plus the digests. IDs are derived from the response, so
    reruns and task retries produce identical bytes. No shuffle is required.

    Non-text responses produce only metadata, and other record types are skipped. ``problem`` is ``digest_mismatch``
    if a declared digest is wrong, and ``undecodable`` if the payload cannot be decompressed. A null, empty or
    truncated record produces one row with ``problem`` set to ``malformed`` and all other columns null. An empty page
    produces an empty conversion record, long pages are not truncated, and records are not deduplicated. Empty input
    produces no rows, and other input columns are ignored.
    """

    def derive_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, RECORDS_PER_BATCH):
                raw_records = (
                    batch["record"].slice(start, RECORDS_PER_BATCH).to_pylist()
                )
                rows = [
                    row
                    for record in raw_records
                    for row in _extract_derivatives(record or b"")
                ]
                yield pa.RecordBatch.from_pylist(rows, DERIVATIVE_SCHEMA)

    return records.select(F.col("record").cast("binary")).mapInArrow(
        derive_batches, from_arrow_schema(DERIVATIVE_SCHEMA)
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under `path` into rows of ``file`` path and ``record`` bytes.

    A task loads each file into memory as stored and decompresses it incrementally, so files must be under 2 GiB.
    Bytes that do not form a complete record are emitted as separate rows, which `derive_records` reports as malformed.
    """

    def split_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for records in filter(
                    None, _split_records(memoryview(content.as_buffer()).cast("B"))
                ):
                    yield pa.record_batch(
                        {"file": [file_path] * len(records), "record": records}
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, record binary")


def write_warc(records: DataFrame, path: str) -> None:
    """Write each non-null ``record`` to gzipped WARC files, one per partition, in the new directory `path`."""
    body = F.substring("record", 1, F.length("record") - len(RECORD_END)).cast("string")
    records.dropna(subset=["record"]).select(body).write.text(
        path, compression="gzip", lineSep=RECORD_END.decode()
    )


def build_record(headers: Headers, block: bytes) -> bytes:
    """Serialize a WARC record, adding Content-Length and replacing line breaks in header values with spaces."""
    lines = [
        f"{name}: {value}".replace("\r", " ").replace("\n", " ")
        for name, value in headers
    ]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), RECORD_END, block, RECORD_END])


def parse_record(record: bytes) -> tuple[Headers, bytes] | None:
    """Parse a WARC record into its headers and block, or return None if it is malformed or truncated."""
    version, headers, body = _split_message(record)
    length = _headers_to_dict(headers).get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not re.fullmatch("[0-9]{1,18}", length)
        or len(body) < int(length)
    ):
        return None
    return headers, body[: int(length)]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<Base32>`` format used by web archives."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


class _Response(NamedTuple):
    """A parsed response record. Digests come from its headers, or are computed if missing."""

    headers: Headers
    status: str | None
    http_headers: Headers
    entity_length: int
    block_digest: str
    payload_digest: str
    page: Page | None
    problem: str | None

    def field(self, name: str) -> str | None:
        return _headers_to_dict(self.headers).get(f"warc-{name}")

    def id_of(self, record_type: str) -> str:
        """Return the deterministic ID of this response's derivative of type `record_type`."""
        name = f"{self.field('record-id')} {self.field('target-uri')} {self.block_digest} {record_type}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _extract_derivatives(record: bytes) -> list[dict]:
    if not (parsed := parse_record(record)):
        return [{"problem": "malformed"}]
    if _headers_to_dict(parsed[0]).get("warc-type") != "response":
        return []
    response = _parse_response(*parsed)
    if not response.page:
        return [
            _build_derivative(
                response,
                "metadata",
                "application/json",
                _build_metadata_envelope(response),
            )
        ]
    conversion = _build_derivative(
        response,
        "conversion",
        "text/plain; charset=utf-8",
        response.page.text.encode(errors="replace"),
    )
    return [
        _build_derivative(
            response,
            "metadata",
            "application/json",
            _build_metadata_envelope(response),
            conversion["record_id"],
        ),
        conversion,
    ]


def _parse_response(headers: Headers, block: bytes) -> _Response:
    warc_headers = _headers_to_dict(headers)
    status, http_headers, payload = (
        _split_message(block) if block.startswith(b"HTTP/") else (None, [], block)
    )
    content_headers = _headers_to_dict(http_headers) if status else warc_headers
    entity = (
        _decode_chunked(payload)
        if "chunked" in content_headers.get("transfer-encoding", "").lower()
        else payload
    )
    block_digest = warc_headers.get("warc-block-digest") or digest(block)
    payload_digest = warc_headers.get("warc-payload-digest") or digest(entity)
    digests_match = _digest_matches(block_digest, block) and (
        _digest_matches(payload_digest, entity)
        or _digest_matches(payload_digest, payload)
    )
    try:
        page, problem = _parse_payload(content_headers, entity), (
            None if digests_match else "digest_mismatch"
        )
    except (zlib.error, ValueError):
        page, problem = None, "undecodable"
    return _Response(
        headers,
        status,
        http_headers,
        len(entity),
        block_digest,
        payload_digest,
        page,
        problem,
    )


def _build_derivative(
    response: _Response,
    record_type: str,
    content_type: str,
    body: bytes,
    concurrent_to: str | None = None,
) -> dict:
    row = {
        "record_type": record_type,
        "record_id": response.id_of(record_type),
        "refers_to": response.field("record-id"),
        "target_uri": response.field("target-uri"),
        "date": response.field("date"),
        "block_digest": digest(body),
        "source_payload_digest": response.payload_digest,
        "problem": response.problem,
        "content_length": len(body),
    }
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": row["block_digest"],
        "Content-Type": content_type,
    }
    return {
        **row,
        "record": build_record(
            [(name, value) for name, value in headers.items() if value], body
        ),
    }


def _build_metadata_envelope(response: _Response) -> bytes:
    """Build the JSON block of the metadata record. Headers are lists of pairs, since names may repeat."""
    http_metadata = {
        "Status-Line": response.status,
        "Headers": response.http_headers,
        "Entity-Length": response.entity_length,
        "Entity-Digest": response.payload_digest,
    }
    if page := response.page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload = {
        "Block-Digest": response.block_digest,
        "HTTP-Response-Metadata": http_metadata,
    }
    return json.dumps(
        {
            "Envelope": {
                "WARC-Header-Metadata": response.headers,
                "Payload-Metadata": payload,
            }
        }
    ).encode()


def _parse_payload(headers: dict[str, str], entity: bytes) -> Page | None:
    """Decode a payload into a `Page`, or return None if it is neither HTML nor plain text."""
    content_type = headers.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return None
    if entity and headers.get("content-encoding", "identity").lower() not in (
        "identity",
        "",
    ):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        entity = decompressor.decompress(entity, MAX_DECOMPRESSED_BYTES)
        if not decompressor.eof:
            raise ValueError("The payload is cut off or too large.")
    charset_match = _CHARSET_RE.search(content_type) or _CHARSET_RE.search(
        entity[:1024].decode("latin-1")
    )
    try:
        text = entity.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = entity.decode("utf-8", "replace")
    text = text.removeprefix("\ufeff")
    return (
        Page(text, None, [], [])
        if content_type.startswith("text/plain")
        else parse_html(text)
    )


def _split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body."""
    header_bytes, *body_parts = _BLANK_LINE_RE.split(message, maxsplit=1)
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", header_bytes.decode("utf-8", "replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line.strip(),
        [(name.strip(), value.strip()) for name, _, value in fields],
        b"".join(body_parts),
    )


def _headers_to_dict(headers: Headers) -> dict[str, str]:
    return {name.lower(): value for name, value in headers}


def _digest_matches(expected: str, content: bytes) -> bool:
    """Check `content` against a Base32 or hexadecimal digest. Unknown algorithms pass without verification."""
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding. Some crawlers decode it but keep the header; such payloads are unchanged."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_RE.match(payload, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + size
        chunks.append(payload[chunk_header.end() : position])
    return payload


def _split_records(content: memoryview) -> Iterator[list[bytes]]:
    """Split a file into records, yielding the records completed by each decompressed chunk."""
    buffer = bytearray()
    for chunk in _iter_decompressed(content):
        buffer += chunk
        records, start = [], 0
        while separator := _BLANK_LINE_RE.search(buffer, start):
            length_match = buffer.startswith(
                b"WARC/", start
            ) and _CONTENT_LENGTH_RE.search(buffer, start, separator.start())
            end = (
                separator.end() + int(length_match[1]) + len(RECORD_END)
                if length_match
                else buffer.find(b"\nWARC/", start) + 1
            )
            if not start < end <= len(buffer):
                break
            records.append(bytes(buffer[start:end]))
            start = end
        buffer = buffer[start:] if start else buffer
        yield records
    yield [bytes(buffer)] if buffer.strip() else []


def _iter_decompressed(content: memoryview, chunk_size: int = 2**16) -> Iterator[bytes]:
    """Yield a file in chunks, decompressing all gzip members if it is gzipped. Corrupt gzip data raises an error."""
    chunks = (
        bytes(content[start : start + chunk_size])
        for start in range(0, len(content), chunk_size)
    )
    if content[:2] != b"\x1f\x8b":
        yield from chunks
        return
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    for chunk in chunks:
        parts = []
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            parts.append(decompressor.decompress(chunk))
            chunk = decompressor.unused_data
        yield b"".join(parts)
