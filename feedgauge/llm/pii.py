"""Detect and redact personally identifiable information (PII) by parsing around anchor strings.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URI schemes and keywords that precede an
identifier. Each anchor triggers the parsers for its PII kinds, which inspect only the surrounding text to find the
match boundaries and validate the match. No parser rescans a region, so the running time is linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import Batches, split_batches_by_bytes

# PII kinds that are detected by format alone.
BASE_KINDS = ("email", "ip", "card", "phone")

# Takes the text, the anchor offset and the end offset of the parser's previous scan. Returns (start, end, is_valid).
Parser = Callable[[str, int, int], tuple[int, int, bool]]


class Span(NamedTuple):
    """A PII match of a given `kind`, from code point offset `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, an array of `Span` sorted by start and then by `KINDS` order.

    Within a kind, matches are leftmost and non-overlapping, and substrings of a match that fails validation are not
    retried. Null and empty texts have no spans, and long texts are scanned in full. Rows are processed independently
    without a shuffle, so duplicate rows and null ids pass through. Empty input returns no rows, and other columns are
    ignored.
    """
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )

    def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        automaton = build_anchor_automaton()
        for batch in split_batches_by_bytes(batches):
            spans = [
                find_spans(text or "", automaton) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(span_type)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        scan_partition,
        "doc_id long, spans array<struct<kind: string, start: int, end: int>>",
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Return `docs` with the PII found by `find_personal_data` replaced by placeholders such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. If an ``n_chars`` column exists, it is updated
    for redacted texts. Rows without PII, including those with null text, are unchanged.
    """

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_anchor_automaton()
        for texts in batches:
            yield pa.array(
                [_redact_text(text.as_py() or "", automaton) for text in texts],
                pa.string(),
            )

    redacted = docs.select(
        F.struct("*").alias("row"),
        redact(F.col("text").cast("string")).alias("changed"),
    )
    row = F.col("row").withField("text", F.coalesce("changed", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("changed").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return redacted.select(row.alias("row")).select("row.*")


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor, in lower, upper and title case, to its length and PII kinds."""
    automaton = ahocorasick.Automaton()
    for kind, (anchors, _) in KINDS.items():
        for variant in {
            case(anchor)
            for anchor in anchors
            for case in (str.lower, str.upper, str.title)
        }:
            _, kinds = automaton.get(variant, (0, ()))
            automaton.add_word(variant, (len(variant), (*kinds, kind)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Find the PII spans in `text`. A span covered by an earlier one is dropped unless its kind is in `BASE_KINDS`."""
    candidates, scan_offsets = [], {}
    for last_idx, (length, kinds) in automaton.iter(text):
        at = last_idx - length + 1
        for kind in kinds:
            if at >= (floor := scan_offsets.get(kind, 0)):
                start, scan_offsets[kind], is_valid = KINDS[kind][1](text, at, floor)
                if is_valid:
                    candidates.append(Span(kind, start, scan_offsets[kind]))
    spans, max_end = [], 0
    for span in sorted(
        candidates, key=lambda span: (span.start, _KIND_PRIORITY[span.kind])
    ):
        if span.kind in BASE_KINDS or span.end > max_end:
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def _redact_text(text: str, automaton: ahocorasick.Automaton) -> str | None:
    """Return the redacted text, or None if no PII is found."""
    parts, cursor = [], 0
    for kind, start, end in find_spans(text, automaton):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _make_forward_parser(
    pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser that matches `pattern` at the anchor and reports only its last capture group, if it has one."""
    regex = re.compile(pattern)
    digits_regex = re.compile("[0-9]*")

    def parse(text: str, at: int, _: int) -> tuple[int, int, bool]:
        if match := regex.match(text, at):
            return *match.span(regex.groups), is_valid(match[regex.groups])
        return at, digits_regex.match(text, at).end(), False

    return parse


def _make_bidirectional_parser(
    is_prefix_char: Callable[[str], bool],
    pattern: str,
    is_valid: Callable[[str], bool] = bool,
) -> Parser:
    """Build a parser that matches `pattern` at the anchor, preceded by one or more `is_prefix_char` characters."""
    regex = re.compile(pattern)

    def parse(text: str, at: int, floor: int) -> tuple[int, int, bool]:
        start, match = at, regex.match(text, at)
        while match and start > floor and is_prefix_char(text[start - 1]):
            start -= 1
        return (
            (start, match.end(), is_valid(text[start : match.end()]))
            if start < at
            else (at, at, False)
        )

    return parse


def _parse_street_address(text: str, at: int, floor: int) -> tuple[int, int, bool]:
    """Parse a house number followed by capitalized words and a street suffix."""
    suffix = _STREET_SUFFIX_RE.match(text, at)
    prefix = suffix and _ADDRESS_PREFIX_RE.search(text, max(floor, at - 80), at)
    return (prefix.start(), suffix.end(), True) if prefix else (at, floor, False)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(_extract_digits(value)) >= 3 and len(value.partition(":")[0]) == 4


def _is_card_number(value: str) -> bool:
    """Return whether `value` has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(term // 10 + term % 10 for term in terms) % 10 == 0
    )


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    if not re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", compact):
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _make_keyword_rule(
    keywords: Sequence[str], value: str, is_valid: Callable[[str], bool]
) -> tuple[Sequence[str], Parser]:
    """Return the anchors and parser for a `value` pattern after one of `keywords`, as in "Account no.: 12345678"."""
    separator = r"(?:[ _-]?(?:number|num|no|nr|id)\b)?[ .:=#\"']{1,5}"
    return keywords, _make_forward_parser(
        rf"(?<![^\W_])(?i:(?:{'|'.join(keywords)}){separator})({value})(?!\w)", is_valid
    )


_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT_SPELLINGS = ("[at]", "(at)", "{at}", " [at", " (at", " {at")
_STREET_SUFFIXES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")
_STREET_SUFFIX_RE = re.compile(rf" (?:{'|'.join(_STREET_SUFFIXES)})\b")
_ADDRESS_PREFIX_RE = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]*){1,4}\Z")

# Maps each PII kind to its anchors and parser.
KINDS: dict[str, tuple[Sequence[str], Parser]] = {
    "email": (
        "@",
        _make_bidirectional_parser(
            lambda char: char in _EMAIL_LOCAL_PART_CHARS,
            r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ),
    ),
    "ip": (string.digits, _make_forward_parser(r"[0-9]++(?:\.[0-9]++){3}", _is_ipv4)),
    "card": (
        string.digits,
        _make_forward_parser(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    ),
    "phone": (
        "+",
        _make_forward_parser(
            r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_count_validator(9, 15)
        ),
    ),
    # Internationalized email addresses, and obfuscated ones that use forms such as "[at]" and "[dot]".
    "mailbox": (
        ("@", *_AT_SPELLINGS),
        _make_bidirectional_parser(
            lambda char: char in _EMAIL_LOCAL_PART_CHARS or char.isalnum(),
            r"(?i)(?:@| ?[\[({]at[\])}] ?)[\w-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[\w-]++)++",
        ),
    ),
    "login": (
        ("://",),
        _make_forward_parser(r"://([^\s/@:]{1,128}(?::[^\s/@]{0,256})?)(?=@[\w\[])"),
    ),
    "contact": (
        ("mailto:", "sip:", "xmpp:", "skype:", "callto:"),
        _make_forward_parser(r"(?<!\w)[A-Za-z]+:(\+?\w(?:[\w.%+@-]{0,253}\w)?)"),
    ),
    "handle": ("@", _make_forward_parser(r"(?<=[ (])@[A-Za-z]\w{2,29}+(?![(@]|\.\w)")),
    "ipv6": (
        ":",
        _make_bidirectional_parser(
            str.isalnum, r"(?::{1,2}[0-9A-Fa-f]{1,4}){1,7}(?!\w)", _is_ipv6
        ),
    ),
    "street": ([f" {suffix}" for suffix in _STREET_SUFFIXES], _parse_street_address),
    "iban": (
        string.digits,
        _make_bidirectional_parser(
            str.isupper,
            r"(?<=\b[A-Z]{2})[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
            _is_iban,
        ),
    ),
    "local_phone": _make_keyword_rule(
        ("telephone", "telefon", "tel", "phone", "mobile", "fax"),
        r"[(+]?[0-9][ ().0-9-]{5,20}[0-9]",
        _make_digit_count_validator(7, 15),
    ),
    "account": _make_keyword_rule(
        ("account", "acct", "konto", "compte", "cuenta"),
        r"[A-Z]{0,4}[0-9](?:[ -]?[0-9]){5,23}",
        _make_digit_count_validator(6, 24),
    ),
    "identity": _make_keyword_rule(
        ("ssn", "passport", "licence", "license", "dni"),
        r"[A-Z0-9][A-Z0-9-]{5,17}",
        _make_digit_count_validator(6, 14),
    ),
    # Phone and card numbers adjacent to other digits, where the combined match fails validation.
    "adjoined_phone": (
        "+",
        _make_forward_parser(
            r"\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,4}(?![0-9])",
            _make_digit_count_validator(9, 15),
        ),
    ),
    "adjoined_card": (
        string.digits,
        _make_forward_parser(
            r"(?<![\w.])(?:[0-9]{13,19}|[0-9]{4}(?:-[0-9]{4}){3})(?![0-9])",
            _is_card_number,
        ),
    ),
}
_KIND_PRIORITY = {kind: rank for rank, kind in enumerate(KINDS)}
