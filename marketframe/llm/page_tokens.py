"""Tokenize a web page into word runs and tags, each classified into a kind that a model can weight."""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from marketframe.llm.markup import INLINE_TAGS, Tag, parse_attributes, iter_tags

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/>\Z""")

# Elements whose end tag may be omitted before a sibling with the same name.
_CLOSED_BY_SIBLING = frozenset("a dd dt li option p".split())

# Table elements that a new cell or row closes implicitly, along with any open descendants.
_IMPLIED_TABLE_END_TAGS = {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "table": (),
}

_BLOCK_KINDS = {
    **dict.fromkeys("p br blockquote pre".split(), "paragraph"),
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), "heading"),
    **dict.fromkeys(
        "ul ol li dl dt dd table caption thead tbody tr th td figure figcaption hr".split(),
        "item",
    ),
}

# Containers treated as menus when they hold only link text.
_MENU_TAGS = frozenset("div ol section table ul".split())

# Tags, roles, class or id keywords, and headings that indicate the boilerplate (page chrome) around an article.
_LANDMARKS = frozenset("aside footer header nav".split())
_BOILERPLATE_TAGS = _LANDMARKS | frozenset(
    "audio button canvas dialog form menu object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright discussion disqus foot footer gdpr header legal masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply responses share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*+((reader )?comments?|replies|responses|leave a \w+|related( \w+)?|most read|advertisement)[\W\d]*+",
    re.IGNORECASE,
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Ignore classes that describe a state or topic (e.g. "has-sidebar") or an article's own header.
_IGNORED_HINT_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|(?:article|entry|post|story)[-_]+header)"
)


class Token(NamedTuple):
    """A run of ``count`` words with its ``text``, or one tag with its ``name``."""

    kind: str
    count: int
    position: int
    text: str
    name: str

    @property
    def ends_block(self) -> bool:
        return bool(self.name) and self.name not in INLINE_TAGS


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element. ``words`` and ``prose`` (non-link words) are rolled up from its non-boilerplate children."""

    name: str
    parent: "_Element | None"
    block: str = ""
    in_link: bool = False
    hints: frozenset[str] = frozenset()
    table_part: str = ""
    words: int = 0
    prose: int = 0
    headline_words: int = 0
    in_article: bool = False
    has_main: bool = False
    is_chrome: bool = False
    is_menu: bool = False
    in_story: bool = False

    def count_for(self, ancestor: "_Element") -> None:
        ancestor.words += self.words
        ancestor.prose += self.prose
        ancestor.headline_words += self.headline_words
        ancestor.has_main |= self.has_main


def _get_boilerplate_hints(tag: Tag) -> frozenset[str]:
    hints = {tag.name} & _BOILERPLATE_TAGS
    if len(tag.attributes) > 1 and tag.name not in ("html", "body", "main"):
        attrs = parse_attributes(tag.attributes)
        if names := f"{attrs.get('class', '')} {attrs.get('id', '')}".strip():
            hints |= _BOILERPLATE_WORDS.intersection(
                map(str.lower, _NAME_WORD.findall(_IGNORED_HINT_PATTERN.sub("", names)))
            )
        hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        if hidden or attrs.get("role") in _BOILERPLATE_ROLES:
            hints.add("role")
    return frozenset(hints)


def _create_child_element(parent: _Element, tag: Tag) -> _Element:
    return _Element(
        tag.name,
        parent,
        block=parent.block if tag.name in INLINE_TAGS else tag.name,
        in_link=parent.in_link
        or (tag.name == "a" and "href" in tag.attributes.lower()),
        hints=_get_boilerplate_hints(tag),
        table_part=(
            tag.name if tag.name in _IMPLIED_TABLE_END_TAGS else parent.table_part
        ),
        in_article=parent.in_article or tag.name in ("article", "main"),
        has_main=tag.name == "main",
    )


def _accumulate_word_count(element: _Element, text: str) -> int:
    """Add the word count of ``text`` to the element's totals and return that count."""
    count = len(text.split())
    if element.block == "h1":
        element.headline_words += count
    elif count:
        element.words += count
        element.prose += 0 if element.in_link else count
        if _BLOCK_KINDS.get(
            element.name
        ) == "heading" and _BOILERPLATE_HEADING.fullmatch(text):
            element.parent.hints |= {"heading"}
    return count


def _build_element_tree(
    page: str,
) -> tuple[list[_Element], list[tuple[Tag, int, _Element, _Element]]]:
    """Return all elements, parents first, and (tag, preceding word count, text element, tag element) for each tag."""
    elements = [_Element("", None)]
    current, open_counts, tag_records = elements[0], Counter(), []

    def close_element(name: str) -> _Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for tag in iter_tags(page):
        name, text_element, tag_element = tag.name, current, current
        if tag.closes:
            tag_element = close_element(name) if open_counts[name] else current
        elif name not in _VOID_TAGS and not _SELF_CLOSED.search(tag.attributes[-3:]):
            if name == current.name and name in _CLOSED_BY_SIBLING:
                close_element(name)
            while current.table_part in _IMPLIED_TABLE_END_TAGS.get(name, ()):
                close_element(current.table_part)
            tag_element = current = _create_child_element(current, tag)
            elements.append(tag_element)
            open_counts[name] += 1
        tag_records.append(
            (
                tag,
                _accumulate_word_count(text_element, tag.text),
                text_element,
                tag_element,
            )
        )
    return elements, tag_records


def _has_boilerplate_hint(element: _Element) -> bool:
    """Check hints, exempting article headers with a headline. A lone heading hint needs a div or section without one."""
    if element.hints == {"header"}:
        return not (element.in_article and element.headline_words)
    if element.hints == {"heading"}:
        return element.name in ("div", "section") and not element.headline_words
    return bool(element.hints)


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Mark hinted elements as boilerplate, except a headline or main wrapper with more prose than the unhinted page."""
    root, flagged = elements[0], []
    for element in reversed(elements[1:]):
        if _has_boilerplate_hint(element):
            element.is_chrome = True
            flagged.append(element)
        else:
            element.count_for(element.parent)

    wrapper_candidates = (
        node
        for node in flagged
        if (node.headline_words or node.has_main) and node.name not in _LANDMARKS
    )
    wrapper = max(wrapper_candidates, key=lambda element: element.prose, default=root)
    if wrapper.prose > root.prose:
        _unmark_boilerplate(wrapper)
    for element in elements[1:]:
        element.is_chrome |= element.parent.is_chrome
        only_links = (
            element.name in _MENU_TAGS
            and element.words
            and not element.prose + element.headline_words
        )
        element.is_menu = element.parent.is_menu or bool(only_links)


def _unmark_boilerplate(wrapper: _Element) -> None:
    """Clear the boilerplate flag on an element and its ancestors, and add its word counts to each ancestor."""
    wrapper.is_chrome, ancestor = False, wrapper.parent
    while ancestor:
        ancestor.is_chrome = False
        wrapper.count_for(ancestor)
        ancestor = ancestor.parent


def _find_main_content(elements: list[_Element]) -> _Element | None:
    """Return the main content element indicated by the page structure, if any.

    Prefer the largest article that has a headline or over a third of the page's prose. Fall back to the smallest
    element above that threshold that has a headline or is the main element.
    """
    candidates = [
        element
        for element in elements[1:]
        if not element.is_chrome and element.name not in ("html", "body")
    ]
    prose_threshold = elements[0].prose / 3
    articles = [
        node
        for node in candidates
        if node.name == "article"
        and node.prose > (0 if node.headline_words else prose_threshold)
    ]
    if articles:
        return max(
            articles, key=lambda element: (bool(element.headline_words), element.prose)
        )
    fallbacks = [
        node
        for node in reversed(candidates)
        if node.prose > prose_threshold and (node.headline_words or node.name == "main")
    ]
    return min(fallbacks, key=lambda element: element.prose, default=None)


def _classify_word(element: _Element, main_content: _Element | None) -> str:
    if element.is_chrome or element.is_menu:
        return "chrome"
    if element.block == "h1":
        return "heading"
    if main_content and not element.in_story:
        return "outside"
    return "link" if element.in_link else _BLOCK_KINDS.get(element.block, "loose")


def _classify_tag(name: str, element: _Element, main_content: _Element | None) -> str:
    if name == "a":
        return "link"
    if (
        element.in_story
        and element is not main_content
        and main_content.name == "article"
    ):
        return "story"
    if element.is_chrome:
        return "chrome"
    return "inline" if name in INLINE_TAGS else _BLOCK_KINDS.get(name, "layout")


def tokenize_page(page: str, use_story: bool = True) -> list[Token]:
    """Tokenize a page. A boilerplate element counts as one tag, regardless of how much markup it contains.

    If ``use_story`` is false, tokens are classified as if the page had no main content element.
    """
    elements, tag_records = _build_element_tree(page)
    _mark_boilerplate(elements)
    main_content = _find_main_content(elements) if use_story else None
    for element in elements[1:]:
        element.in_story = element is main_content or element.parent.in_story
    tokens = []
    for tag, n_words, text_element, tag_element in tag_records:
        if tag.text:
            tokens.append(
                Token(
                    f"word:{_classify_word(text_element, main_content)}",
                    n_words,
                    tag.position - 1,
                    tag.text,
                    "",
                )
            )
        if not (
            tag_element.is_chrome
            and (
                tag.closes
                or tag_element is text_element
                or tag_element.parent.is_chrome
            )
        ):
            tokens.append(
                Token(
                    f"tag:{_classify_tag(tag.name, tag_element, main_content)}",
                    1,
                    tag.position,
                    "",
                    tag.name,
                )
            )
    return tokens
