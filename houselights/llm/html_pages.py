"""Extract the visible text, title, meta tags and links from an HTML page.

Web pages are rarely well formed, so the parser scans tags instead of building a DOM tree. The patterns do not backtrack
and unclosed constructs extend to the end of the page, which keeps parsing time linear on adversarial input.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Elements that start a new line in the extracted text.
_BLOCK_TAGS = {
    "address",
    "article",
    "aside",
    "blockquote",
    "body",
    "br",
    "caption",
    "dd",
    "details",
    "div",
    "dl",
    "dt",
    "fieldset",
    "figcaption",
    "figure",
    "footer",
    "form",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "header",
    "hr",
    "li",
    "main",
    "nav",
    "ol",
    "option",
    "p",
    "pre",
    "section",
    "summary",
    "table",
    "td",
    "th",
    "tr",
    "ul",
}
_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
_TAG_NAME_END = r"(?![^\s/>])"
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
_COMMENT_OR_RAW_TEXT = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|title){_TAG_NAME_END}{_REST_OF_TAG}(.*?)(?:</\1{_TAG_NAME_END}[^>]*>?|\Z))",
    _FLAGS,
)
_LINK_OR_META_TAG = re.compile(
    rf"<(a|area|base|iframe|img|link|meta){_TAG_NAME_END}({_REST_OF_TAG})([^<]*)",
    _FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_TAG = re.compile(rf"<(?=[/!?a-zA-Z])/?([^\s/>]*+)(?:>|{_REST_OF_TAG})", re.ASCII)
# References this long are not valid code points, and Python raises an error when parsing very long integers.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}+;?")


class ParsedPage(NamedTuple):
    """A parsed page. ``text`` has one line per block; each link has its tag, unresolved URL and leading anchor text."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def _unescape(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _normalise_whitespace(text: str) -> str:
    text = _unescape(text).strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _extract_text_lines(markup: str) -> Iterator[str]:
    line, *parts = _TAG.split(markup)
    for tag, text_after in zip(parts[::2], parts[1::2]):
        if line and tag.lower() in _BLOCK_TAGS:
            yield _normalise_whitespace(line)
            line = text_after
        else:
            line += text_after
    yield _normalise_whitespace(line)


def parse_page(html: str) -> ParsedPage:
    """Parse an HTML page. Comments, scripts, styles, templates and the title are excluded from the text."""
    parts = _COMMENT_OR_RAW_TEXT.split(html)
    markup, metas, links = "".join(parts[::3]), [], []
    titles = (
        _normalise_whitespace(content)
        for name, content in zip(parts[1::3], parts[2::3])
        if name and name.lower() == "title"
    )
    for tag, raw_attributes, text_after in _LINK_OR_META_TAG.findall(markup):
        matches = _ATTRIBUTE.findall(raw_attributes)
        attributes = {
            name.lower(): _unescape(double_quoted or single_quoted or unquoted)
            for name, double_quoted, single_quoted, unquoted in matches
        }
        if tag.lower() == "meta":
            metas.append(attributes)
        elif url := attributes.get("href") or attributes.get("src"):
            links.append(
                {
                    "tag": tag.lower(),
                    "url": url,
                    "text": _normalise_whitespace(text_after) if tag in "aA" else "",
                }
            )
    return ParsedPage(
        "\n".join(filter(None, _extract_text_lines(markup))),
        next(titles, None),
        metas,
        links,
    )
