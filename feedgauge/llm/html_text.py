"""Extract the text, title, meta tags and links from a web page. Tolerates malformed HTML and runs in linear time."""

import re
from html import unescape
from typing import NamedTuple

_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_HIDDEN_CONTENT_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TAG_RE = re.compile(rf"<([/!?]?[A-Za-z][\w:-]*+)({_ATTRIBUTES_PATTERN})>?")
_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w:-])([\w:-]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S+))"""
)

# Elements whose opening and closing tags start a new line in the extracted text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th title tr ul".split()
)
# The attribute that holds the target URL for each link element.
_URL_ATTRIBUTE_BY_TAG = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
}


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Parse `html` into a `Page`. Visible text has one line per block, collapsed whitespace and decoded entities."""
    leading_text, *tokens = _TAG_RE.split(_HIDDEN_CONTENT_RE.sub("", html))
    blocks = [[leading_text]]
    title = None
    metas = []
    links = []
    for tag, attributes, text in zip(
        map(str.lower, tokens[::3]), tokens[1::3], tokens[2::3]
    ):
        if tag.lstrip("/") in _BLOCK_TAGS and blocks[-1]:
            blocks.append([])
        if text:
            blocks[-1].append(text)
        if tag in _URL_ATTRIBUTE_BY_TAG and (
            url := _parse_attributes(attributes).get(_URL_ATTRIBUTE_BY_TAG[tag])
        ):
            links.append(
                {
                    "path": f"{tag.upper()}@/{_URL_ATTRIBUTE_BY_TAG[tag]}",
                    "url": url,
                    "text": _normalize_text(text),
                }
            )
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag == "title" and title is None:
            title = _normalize_text(text)
    return Page(
        "\n".join(filter(None, (_normalize_text("".join(block)) for block in blocks))),
        title,
        metas,
        links,
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): _safe_unescape("".join(value))
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }


def _normalize_text(markup: str) -> str:
    return " ".join(_safe_unescape(markup).split())


def _safe_unescape(markup: str) -> str:
    try:
        return unescape(markup)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int conversion limit.
        return markup
