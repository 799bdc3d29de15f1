"""The crawled pages in these tests are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib
import json
import random
import time

import pytest

from feedgauge.llm.html_text import parse_html
from feedgauge.llm.warc import (
    build_record,
    derive_records,
    digest,
    parse_record,
    read_warc,
    write_warc,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import get_query_plan, prose, with_conflicting_columns

PAGE = (
    '<!DOCTYPE html><head><meta name=author content="A &amp; B"><title>Café</title><style>p {}</style>'
    '<script>var end = "</p>";</script></head><!-- <p>hidden --><H1>One <b>big</b>  day</h1>'
    "<p title='a > b'>1 < 2<br>see <a href=\"/next?a=1&amp;b=2\">more</a>"
)
TEXT = "Café\nOne big day\n1 < 2\nsee more"


def response(
    name, payload, http_headers="Content-Type: text/html", kind="response", stated=None
):
    warc_headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:{name}>"),
        ("WARC-Date", "2023-07-01T10:00:00Z"),
        ("WARC-Target-URI", f"https://example.org/{name}"),
        ("WARC-Payload-Digest", stated or digest(payload)),
    ]
    return build_record(
        warc_headers, f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    )


def derive_from_raw_records(build, records):
    return derive_records(
        with_conflicting_columns(
            build.table([(record,) for record in records], "record binary")
        )
    )


def test_derived_records_reference_source_response_and_preserve_headers(build, capsys):
    source = response(
        "a", PAGE.encode(), "Content-Type: text/html\r\nVary: a,\r\n b\r\nVary: c"
    )
    derived = derive_from_raw_records(build, [source])
    (wat_headers, envelope), (wet_headers, text) = (
        parse_record(bytes(row.record)) for row in derived.collect()
    )

    wat_headers = dict(wat_headers)
    wet_headers = dict(wet_headers)
    for headers, kind, block in (
        (wat_headers, "metadata", envelope),
        (wet_headers, "conversion", text),
    ):
        assert (headers["WARC-Type"], headers["WARC-Refers-To"]) == (kind, "<urn:a>")
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "https://example.org/a",
            "2023-07-01T10:00:00Z",
        )
        assert (
            base64.b32decode(headers["WARC-Block-Digest"].removeprefix("sha1:"))
            == hashlib.sha1(block).digest()
        )
    assert (
        wat_headers["WARC-Concurrent-To"]
        == wet_headers["WARC-Record-ID"]
        != wat_headers["WARC-Record-ID"]
    )
    assert text.decode() == TEXT
    envelope = json.loads(envelope)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert list(map(tuple, envelope["WARC-Header-Metadata"])) == parse_record(source)[0]
    assert http["Headers"][1:] == [["Vary", "a, b"], ["Vary", "c"]] and http[
        "Entity-Digest"
    ] == digest(PAGE.encode())
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "author", "content": "A & B"}]},
        "Links": [{"path": "A@/href", "url": "/next?a=1&b=2", "text": "more"}],
    }
    assert "Exchange" not in get_query_plan(derived, capsys)


def test_edge_case_records(build):
    gzipped = gzip.compress(b"<p>packed")
    long_text = prose(0, 300_000)
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (gzipped[:5], gzipped[5:], b"")
    )
    records = [
        *[
            None,
            b"",
            b"not a record",
            response("cut", b"<p>cut off")[:-9],
            response("asked", b"", kind="request"),
        ],
        *[response("twice", b"")] * 2,
        response("long", long_text.encode()),
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response(
            "latin",
            "é <b>".encode("latin-1"),
            "content-type: text/plain; charset=ISO-8859-1",
        ),
        response("unknown", b"<meta charset=nothing>\xff"),
        response(
            "chunked",
            chunks,
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
            stated=digest(gzipped),
        ),
        response("damaged", gzipped[:-9], "Content-Encoding: gzip"),
        response("altered", b"new", stated=digest(b"old")),
    ]
    rows = derive_from_raw_records(build, records).collect()
    conversions = [row for row in rows if row.record_type == "conversion"]
    texts = [
        (row.refers_to, parse_record(bytes(row.record))[1].decode())
        for row in conversions
    ]
    expected = [("twice", "")] * 2 + [
        ("long", long_text),
        ("latin", "é <b>"),
        ("unknown", "�"),
        ("chunked", "packed"),
    ]
    assert texts == [
        (f"<urn:{name}>", text) for name, text in [*expected, ("altered", "new")]
    ]
    assert [
        (row.refers_to, row.problem)
        for row in rows
        if row.problem and row.record_type != "conversion"
    ] == [
        *[(None, "malformed")] * 4,
        ("<urn:damaged>", "undecodable"),
        ("<urn:altered>", "digest_mismatch"),
    ]
    assert [
        row.record_type
        for row in rows
        if row.refers_to in ("<urn:image>", "<urn:asked>")
    ] == ["metadata"]


def test_records_round_trip_through_plain_and_gzip_files(spark, build, tmp_path):
    nested = response("inner", b"\r\n\r\n")
    records = [
        response("a", PAGE.encode()),
        response("b", nested),
        response("c", random.Random(0).randbytes(300_000)),
    ]
    write_warc(
        build.table([(record,) for record in [*records, None]], "record binary"),
        f"{tmp_path}/crawl",
    )
    (tmp_path / "crawl" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "crawl" / "plain.warc").write_bytes(
        b"".join([b"noise\n", *records, records[0][:200]])
    )
    actual = [
        bytes(row.record) for row in read_warc(spark, f"{tmp_path}/crawl").collect()
    ]
    assert sorted(actual) == sorted([*records * 3, b"noise\n", records[0][:200]])


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<script>", "<a b=c ", "&#1", "1", " ", "="]
)
def test_malformed_html_parses_in_linear_time(unit):
    start_time = time.process_time()
    parse_html(f"&#{unit * 50_000}<a {unit * 50_000}")
    assert time.process_time() - start_time < 5


def test_empty_table_produces_no_derived_records(build):
    assert collect_sorted_rows(derive_from_raw_records(build, [])) == []
