"""All addresses, numbers and logins in these tests are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from feedgauge.llm import queries
from feedgauge.llm.pii import (
    BASE_KINDS,
    build_anchor_automaton,
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, get_query_plan, prose, with_conflicting_columns

ANCHORS = build_anchor_automaton()
CARD = "4111111111111111"
FRAGMENTS = [
    *"@@..  -+()a_09é\U0001f600٣\n",
    "a.b",
    "1.2",
    "255",
    "256",
    "0001",
    "+1 ",
    "555-0100",
    CARD,
    "4111 1111",
]


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(card_digits):
    return (
        sum(card_digits[::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def find_pii_with_regex(text):
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@example("@a.b@c.d x@a.b@c.d@e.f")
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_anchor_expansion_matches_full_text_regex(text):
    assert [
        span for span in find_spans(text, ANCHORS) if span.kind in BASE_KINDS
    ] == find_pii_with_regex(text)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("to zoë.müller@example.org.", "mailbox", "zoë.müller@example.org"),
        ("to ann [at] example [dot] org now", "mailbox", "ann [at] example [dot] org"),
        ("to ann(AT)example.org", "mailbox", "ann(AT)example.org"),
        ("at ftp://ann:pw!@host/path", "login", "ann:pw!"),
        ("call skype:ann.example.", "contact", "ann.example"),
        ("thanks @ann_example!", "handle", "@ann_example"),
        ("from 2001:db8::8a2e:370:7334.", "ipv6", "2001:db8::8a2e:370:7334"),
        ("at 12B Old Example Road, Aton", "street", "12B Old Example Road"),
        ("pay GB82 WEST 1234 5698 7654 32 now", "iban", "GB82 WEST 1234 5698 7654 32"),
        ("Phone: (020) 555-0100.", "local_phone", "(020) 555-0100"),
        ("ACCOUNT No.: 12-345678, thanks", "account", "12-345678"),
        ("passport number X1234567", "identity", "X1234567"),
        (f"12345 {CARD}", "adjoined_card", CARD),
        ("+1 (202) 555-0100 1234567890", "adjoined_phone", "+1 (202) 555-0100"),
    ],
)
def test_detects_additional_pii_kinds_from_context_and_uri_schemes(text, kind, value):
    assert (kind, value) in [
        (span.kind, text[span.start : span.end]) for span in find_spans(text, ANCHORS)
    ]


@pytest.mark.parametrize(
    "text",
    [
        prose(0, 2000),
        "Version 2.0.1 of 2023-06-30 12:30:45, see https://example.org:8080/a or std::vector at the hotel 1234567",
        "on account of 3 things; 4111111111111112; 1.2.3.256; GB83 WEST 1234 5698 7654 32; a @ b; the Road",
    ],
    ids=["prose", "technical", "near misses"],
)
def test_clean_text_has_no_spans(text):
    assert find_spans(text, ANCHORS) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "1 ", "a@", "a.", "+1", ":1", "://", "tel ", " Road", "@a.b"]
)
def test_repetitive_text_takes_linear_time(unit):
    start_time = time.process_time()
    find_spans(f"{unit * 50_000}@example.org", ANCHORS)
    assert time.process_time() - start_time < 5


def test_query_matches_full_text_regex(spark, small_dir, capsys):
    expected = []
    for row in queries.read_table(spark, small_dir, "documents").collect():
        spans = find_pii_with_regex(row.text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row.doc_id,
                *(sum(span[0] == kind for span in spans) for kind in PII_PATTERNS),
                digest,
            )
        )
    actual = queries.personal_data(spark, small_dir)
    assert_same_rows(actual.drop("spans"), expected)
    assert "Exchange" not in get_query_plan(actual, capsys)


def test_edge_case_rows_are_scanned_and_redacted(build):
    long_text = prose(1, 200_000)
    unchanged = [(1, None), (2, ""), (3, "clean")]
    rows = [
        *unchanged,
        (None, "\U0001f600 a@b.co"),
        *[(4, f"{CARD}@10.0.0.1")] * 2,
        (5, f"{long_text} +1 202 555 0100"),
    ]
    docs = with_conflicting_columns(documents(build, rows))
    assert [row.spans for row in find_personal_data(docs).collect()][:4] == [
        [],
        [],
        [],
        [("email", 2, 8)],
    ]
    expected = [
        *unchanged,
        (None, "\U0001f600 <EMAIL>"),
        *[(4, "<EMAIL>")] * 2,
        (5, f"{long_text} <PHONE>"),
    ]
    assert_same_rows(
        redact_personal_data(docs), with_conflicting_columns(documents(build, expected))
    )


def test_empty_table_has_no_pii(build):
    empty_docs = documents(build, [])
    assert (
        collect_sorted_rows(find_personal_data(empty_docs))
        == collect_sorted_rows(redact_personal_data(empty_docs))
        == []
    )
