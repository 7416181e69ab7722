"""HTML parsing into a flat sequence of tags and text, in linear time even for malformed input."""

import html
import re
from collections.abc import Iterable, Iterator
from itertools import chain, zip_longest
from typing import NamedTuple

# Elements that do not interrupt the text around them. Every other tag ends a block.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+(?:>|\Z)"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/>)|(?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?"""
)


class Tag(NamedTuple):
    """A tag at ``position`` with the undecoded ``text`` that precedes it. Each page ends with an unnamed sentinel."""

    text: str
    position: int
    name: str
    closes: bool
    attributes: str


def iter_tags(page: str) -> Iterator[Tag]:
    """Yield a page's tags in order, skipping comments, scripts, styles and other elements with no visible text."""
    text_parts, end = [], 0
    for match in _MARKUP.finditer(page):
        start = match.start()
        text_parts.append(page[end:start])
        end = match.end()
        if name := match["name"]:
            yield Tag(
                "".join(text_parts),
                start,
                name.lower(),
                bool(match["closes"]),
                match["attributes"],
            )
            text_parts = []
    yield Tag("".join([*text_parts, page[end:]]), len(page), "", True, "")


def decode_entities(text: str) -> str:
    """Decode the HTML character references in ``text``."""
    if "&" not in text:
        return text
    if "&#" in text:
        # Truncate to stay within Python's int conversion limit; code points over eight digits are invalid anyway.
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return html.unescape(text)


def parse_attributes(attributes: str) -> dict[str, str]:
    """Map lowercase attribute names to undecoded values, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): double or single or bare
        for name, double, single, bare in reversed(_ATTRIBUTE.findall(attributes))
    }


def join_text_blocks(segments: Iterable[tuple[str, str | None]]) -> str:
    """Join (text, following tag name) pairs into newline-separated blocks, collapsing whitespace within each."""
    blocks, text_parts = [], []
    for text, name in chain(segments, [("", "body")]):
        if text:
            text_parts.append(decode_entities(text))
        if text_parts and name and name.lower() not in INLINE_TAGS:
            blocks.append(_collapse_whitespace("".join(text_parts)))
            text_parts = []
    return "\n".join(filter(None, blocks))


def _collapse_whitespace(text: str) -> str:
    """Trim and collapse whitespace. Space is the only printable whitespace, so most text can skip the split."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


class ParsedPage(NamedTuple):
    """A page's title, base URL, link targets and visible text."""

    title: str | None
    base: str | None
    links: list[str]
    text: str


def parse_page(page: str) -> ParsedPage:
    """Parse a page, ignoring element nesting. Uses a single regex split, which is faster than ``iter_tags``."""
    parts = _MARKUP.split(page)
    stride = _MARKUP.groups + 1
    texts, raw_names, contents, _, names, attributes = (
        parts[group::stride] for group in range(stride)
    )

    def extract_hrefs(*tag_names: str) -> list[str]:
        parsed = (
            parse_attributes(text)
            for name, text in zip(names, attributes)
            if name in tag_names and text != ">"
        )
        return [
            decode_entities(attrs["href"]).strip()
            for attrs in parsed
            if attrs.get("href")
        ]

    titles = (
        content or ""
        for name, content in zip(raw_names, contents)
        if name and name.lower() == "title"
    )
    title = next(
        (_collapse_whitespace(decode_entities(title)) for title in titles), None
    )
    base_url = next(iter(extract_hrefs("base", "Base", "BASE")), None)
    return ParsedPage(
        title,
        base_url,
        extract_hrefs("a", "A"),
        join_text_blocks(zip_longest(texts, names)),
    )
